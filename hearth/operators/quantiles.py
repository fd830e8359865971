"""Exact interpolated quantiles that never hold a whole group's values in one task.

Spark's exact ``percentile`` keeps one buffer entry per distinct value of a group, and the
final merge of a group runs in one task, so a segment holding a large share of the rows (or a
table-wide quantile) needs all of its distinct values in one place. ``exact_quantiles`` gives
the same results with bounded work per task:

1. ``(group, value)`` multiplicities are counted with a map-side partial step and shuffled by
   group *and* value, so a hot group is spread over all reducers.
2. Per group, a ``percentile_approx`` sketch (bounded memory, rank error at most n / accuracy)
   brackets each target position with values a few rank-errors to either side.
3. Only the distinct values inside a bracket (about 4 n / accuracy of them) are ranked
   exactly, offset by the count of values below the bracket.
4. Groups with fewer than 4 x accuracy values skip the bracket and are ranked in full. For
   larger groups the sketch's guarantee (rank error at most n / accuracy) puts every target
   strictly inside its bracket; the job fails loudly rather than answer wrongly if it did not.

Positions follow Spark's ``percentile``: position ``(n - 1) * q`` between the sorted values,
linearly interpolated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.functions import col_of

# Bounds a sketch's memory, not the result: values inside a bracket are ranked exactly.
ACCURACY = 10_000

# Parts that every group's distinct values are spread over when they meet their targets.
PARTS = 32


def _join(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``on`` treating null keys as equal, keeping one copy of the key columns."""
    renamed = right.withColumnsRenamed({c: f"__r_{c}" for c in on})
    cond = [F.col(c).eqNullSafe(F.col(f"__r_{c}")) for c in on]
    out = left.join(renamed, cond, how)
    return out.drop(*[f"__r_{c}" for c in on]) if how not in ("left_semi", "left_anti") else out


def exact_quantiles(df: DataFrame, keys: Sequence[str], columns: Sequence[str],
                    qs: Sequence[float] = (0.5,), accuracy: int = ACCURACY) -> DataFrame:
    """``[keys...], column_name, q, value``: exact quantiles of each column per group.

    Groups are the distinct values of ``keys`` (all rows when ``keys`` is empty), nulls in a
    column are skipped, and a column without values in a group gives no row.
    """
    keys = list(keys)
    gk = [*keys, "column_name"]
    melted = (df.select(*[col_of(k) for k in keys], F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), col_of(c).cast("double").alias("__v"))
        for c in columns]))).where(F.col("__v").isNotNull()))
    return bracketed_quantiles(melted, gk, qs, accuracy)


def bracketed_quantiles(melted: DataFrame, gk: Sequence[str], qs: Sequence[float],
                        accuracy: int = ACCURACY) -> DataFrame:
    """The bracket-and-rank method over ``gk, column_name, __v`` rows (see the module notes)."""
    gk = list(gk)
    eps = 1.0 / accuracy
    points = []
    for q in qs:
        points += [max(0.0, q - 2 * eps), min(1.0, q + 2 * eps)]
    sketch = melted.groupBy(*gk).agg(F.count(F.lit(1)).alias("__n"),
                                     F.percentile_approx("__v", points, accuracy).alias("__b"))
    # Groups under 4 x accuracy values are ranked in full; larger ones only inside a bracket
    # of 2 x the sketch's rank error either side of each target.
    small = F.col("__n") < F.lit(4 * accuracy)
    targets = sketch.select(*gk, "__n", F.posexplode(F.array(*[
        F.struct(F.lit(q).alias("q"),
                 F.when(small, F.lit(float("-inf"))).otherwise(F.col("__b")[2 * i]).alias("__lo"),
                 F.when(small, F.lit(float("inf"))).otherwise(F.col("__b")[2 * i + 1]).alias("__hi"))
        for i, q in enumerate(qs)])).alias("__i", "__t")).select(*gk, "__n", "__t.*")
    counts = (melted.groupBy(*gk, "__v").agg(F.count(F.lit(1)).alias("__c"))
              .withColumn("__part", F.pmod(F.xxhash64("__v"), F.lit(PARTS)).cast("int")))
    # Each part of a group's values meets its own copy of the targets, so a hot group is
    # spread over many tasks.
    copies = targets.withColumn("__part", F.explode(F.array(*map(F.lit, range(PARTS)))))
    paired = _join(counts, copies, [*gk, "__part"])
    below = paired.groupBy(*gk, "q").agg(
        F.sum(F.when(F.col("__v") < F.col("__lo"), F.col("__c")).otherwise(0)).alias("__below"))
    inside = _join(paired.where(F.col("__v").between(F.col("__lo"), F.col("__hi"))),
                   below, [*gk, "q"])
    order = Window.partitionBy(*gk, "q").orderBy("__v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = inside.withColumn("__end", F.col("__below") + F.sum("__c").over(order))
    pos = (F.col("__n") - 1).cast("double") * F.col("q")
    lo_idx, hi_idx = F.floor(pos), F.ceil(pos)
    start = F.col("__end") - F.col("__c")
    picked = ranked.groupBy(*gk, "q").agg(
        F.first("__n").alias("__n"), F.first("__below").alias("__below"),
        F.max("__end").alias("__top"),
        F.max(F.when(start <= lo_idx, F.col("__v"))).alias("__vlo"),
        F.max(F.when(start <= hi_idx, F.col("__v"))).alias("__vhi"))
    ok = (F.col("__below") <= lo_idx) & (hi_idx < F.col("__top"))
    value = F.when(hi_idx == lo_idx, F.col("__vlo")).otherwise(
        (hi_idx - pos) * F.col("__vlo") + (pos - lo_idx) * F.col("__vhi"))
    checked = F.when(ok, value).otherwise(
        F.raise_error(F.lit("quantile bracket missed its target rank")))
    return picked.select(*gk, "q", checked.alias("value"))


def exact_medians(df: DataFrame, keys: Sequence[str], columns: Sequence[str],
                  accuracy: int = ACCURACY) -> DataFrame:
    """One row per group with the exact median of each column, named after the column."""
    found = exact_quantiles(df, keys, columns, (0.5,), accuracy)
    return found.groupBy(*[col_of(k) for k in keys]).pivot("column_name", list(columns)).agg(
        F.first("value"))


def quantile_struct(df: DataFrame, columns: Sequence[str], qs: Sequence[float],
                    accuracy: int = ACCURACY):
    """Scalar subquery: a struct by column of the array of its table-wide quantiles ``qs``.

    A column without values gives null.
    """
    found = exact_quantiles(df, [], columns, qs, accuracy)
    per_column = found.groupBy("column_name").agg(
        F.array_sort(F.collect_list(F.struct("q", "value")))["value"].alias("values"))
    return per_column.select(F.struct(*[
        F.max(F.when(F.col("column_name") == c, F.col("values"))).alias(c) for c in columns
    ])).scalar()
