"""Set operations: stacking feeds by column name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL aligned by column name; absent columns are null, duplicates are kept."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def union_feeds(listing: DataFrame, sold: DataFrame, rank_col: str = "feed_rank") -> DataFrame:
    """Listing rows, then sold rows, with ``rank_col`` (1 listing, 2 sold) leading the load order.

    Ordering by ``(rank_col, SourceFile, SourceLine)`` puts every sold row after every listing
    row, so keeping the last row per key lets a sale beat its listing.
    """
    return union_by_name([listing.withColumn(rank_col, F.lit(1)),
                          sold.withColumn(rank_col, F.lit(2))])


def number_load_order(df: DataFrame, rank_col: str = "feed_rank",
                      out_col: str = "load_rank", chunk_lines: int = 65_536) -> DataFrame:
    """Number rows 1..N in ``(rank_col, SourceFile, SourceLine)`` order without a global sort.

    Lines are cut into chunks of ``chunk_lines`` consecutive line numbers of one file. Chunk
    sizes come from an aggregate with a map-side partial step; their running offsets are a
    window over one row per chunk (N / chunk_lines rows); rows are then numbered inside their
    chunk. A file of any size is therefore spread over many tasks. Identical copies of one
    line take adjacent numbers in arbitrary order.
    """
    keyed = df.withColumn("__chunk", F.floor(F.col("SourceLine") / F.lit(chunk_lines)))
    keys = [rank_col, "SourceFile", "__chunk"]
    sizes = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(*keys, (F.sum("__n").over(
        Window.orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1))).alias("__offset"))
    # One row per chunk: adaptive execution broadcasts it once its real size is known.
    offsets = offsets.fillna(0, subset=["__offset"])
    within = Window.partitionBy(*keys).orderBy("SourceLine")
    return (keyed.join(offsets, keys)
            .withColumn(out_col, F.col("__offset") + F.row_number().over(within))
            .select(*[F.col(f"`{c}`") for c in df.columns], out_col))
