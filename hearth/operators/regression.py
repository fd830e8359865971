"""Least squares over any number of rows, with one level of its own for every group."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.sources.storage import materialize

# Share of a column's spread that must be left once groups and the other columns are accounted for.
TOLERANCE = 1e-10


def _solve(spread: np.ndarray, scale: np.ndarray, together: np.ndarray) -> list[float] | None:
    own = np.diag(spread)
    if np.any(own <= TOLERANCE * scale):
        return None
    size = np.sqrt(own)
    related = spread / np.outer(size, size)
    if np.linalg.eigvalsh(related)[0] < TOLERANCE:
        return None
    return (np.linalg.solve(related, together / size) / size).tolist()


def grouped_levels(df: DataFrame, keys: Sequence[str], y: Column, xs: Sequence[Column]) -> DataFrame:
    """``[keys...], rows, level``: the fitted ``y`` of each group for a row with average ``xs``.

    Fits ``y = level of the group + slopes * xs`` over all rows by least squares. Taking each group's
    means away leaves the slopes unchanged, so one aggregate per group of its means and its sums of
    products is enough; only the totals of these, a few numbers for any input, reach the driver.
    ``level`` is null if the data leave the slopes ambiguous.
    """
    n = len(xs)
    named = df.select(*keys, y.cast("double").alias("__y"), *[x.cast("double").alias(f"__x{i}") for i, x in enumerate(xs)])
    names = [f"__x{i}" for i in range(n)]
    pairs = [(i, j) for i in range(n) for j in [*range(i, n), n]]
    column = [*names, "__y"]
    groups = named.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), *[F.avg(c).alias(c) for c in column],
        *[(F.covar_pop(column[i], column[j]) * F.count(F.lit(1))).alias(f"__s{i}_{j}") for i, j in pairs])
    groups = materialize(groups, "groups")
    totals = groups.agg(
        F.sum("rows").alias("rows"), *[F.sum(f"__s{i}_{j}").alias(f"__s{i}_{j}") for i, j in pairs],
        *[(F.sum(F.col(c) * F.col("rows")) / F.sum("rows")).alias(c) for c in names],
        *[F.sum(F.col(c) * F.col(c) * F.col("rows")).alias(f"__q{i}") for i, c in enumerate(names)]).first()
    slopes = None
    if totals["rows"] and None not in totals:
        spread, together = np.zeros((n, n)), np.zeros(n)
        for i, j in pairs:
            if j == n:
                together[i] = totals[f"__s{i}_{j}"]
            else:
                spread[i, j] = spread[j, i] = totals[f"__s{i}_{j}"]
        scale = np.diag(spread) + np.array([totals[f"__q{i}"] for i in range(n)])
        slopes = _solve(spread, scale, together)
    if slopes is None:
        return groups.select(*keys, "rows", F.lit(None).cast("double").alias("level"))
    level = F.col("__y")
    for name, slope in zip(names, slopes, strict=True):
        level = level + F.lit(slope) * (F.lit(totals[name]) - F.col(name))
    return groups.select(*keys, "rows", level.alias("level"))
