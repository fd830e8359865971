"""Order-dependent deduplication.

Feeds re-send a listing in later monthly files, so the row that survives is the last one
in load order. Both operators are a ranking window over the key. For ``row_number() == 1``
Spark plans a partial ``WindowGroupLimit`` before the shuffle, so every map task keeps at
most one row per key: a hot key, including the single group formed by all null keys,
reaches the reducer as at most one row per map task rather than as all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.sources.tables import LOAD_ORDER


def _order(order: Sequence[str | Column], descending: bool) -> list[Column]:
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    return [c.desc() if descending else c.asc() for c in cols]


def dedup_keep_last(df: DataFrame, keys: Sequence[str] = ("ListingKey",),
                    order: Sequence[str | Column] = LOAD_ORDER) -> DataFrame:
    """The last whole row for each key in ``order``; null keys form one group.

    Rows that tie on ``order`` (identical copies of one delivered line) are interchangeable.
    """
    w = Window.partitionBy(*keys).orderBy(*_order(order, descending=True))
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def find_duplicates(df: DataFrame, keys: Sequence[str] = ("ListingKey",),
                    order: Sequence[str] = LOAD_ORDER) -> DataFrame:
    """Every row after the first for its key in ``order``; null keys form one group.

    Rows that tie on ``order`` must be identical copies. The first position of each key, and how many
    copies lie there, come from an aggregate of the key and order columns alone. Whole rows are joined
    to it once; only first rows with copies are grouped again, to return all but one of them. The null
    keys of a single key column, often the largest group, are compared with one scalar where they lie.
    """
    pos = F.struct(*[F.col(c) for c in order])

    def firsts(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys, *order).agg(F.count(F.lit(1)).alias("__copies"))

    least = F.min(F.struct(pos.alias("pos"), F.col("__copies").alias("copies")))
    first = (firsts(df).groupBy(*keys).agg(least.alias("__first"), F.sum("__copies").alias("__rows"))
             .where(F.col("__rows") > 1).drop("__rows")
             .withColumnsRenamed({k: f"__key_{k}" for k in keys}))
    cond = [F.col(k).eqNullSafe(F.col(f"__key_{k}")) for k in keys]
    keyed = df
    if len(keys) == 1:
        keyed = df.where(F.col(keys[0]).isNotNull())
        cond = [F.col(keys[0]) == F.col(f"__key_{keys[0]}")]
    joined = keyed.join(first, cond, "inner").drop(*[f"__key_{k}" for k in keys])
    if len(keys) == 1:
        unkeyed = df.where(F.col(keys[0]).isNull())
        joined = joined.unionByName(
            unkeyed.withColumn("__first", firsts(unkeyed).agg(least).scalar()))
    later = joined.where(pos > F.col("__first.pos")).drop("__first")
    cols = df.columns
    # No position is below the first one. An equality would become a join key, with a shuffle of its own.
    at_first = (joined.where((pos <= F.col("__first.pos")) & (F.col("__first.copies") > 1))
                .groupBy(*keys)
                .agg(F.first(F.struct(*[F.col(c) for c in cols])).alias("__row"),
                     F.count(F.lit(1)).alias("__copies"))
                .where(F.col("__copies") > 1)
                .select(F.explode(F.array_repeat("__row", (F.col("__copies") - 1).cast("int")))
                        .alias("__row"))
                .select("__row.*"))
    return later.select(*cols).unionByName(at_first)
