"""Medians over moving windows of months, answered from one stored summary per month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Size of a quantile sketch. Up to this many values it is exact; beyond that ranks are off by well
# under one percent.
SKETCH_SIZE = 4096


def monthly_sketches(df: DataFrame, keys: Sequence[str], month: str, columns: Sequence[str]) -> DataFrame:
    """``[keys...], <month>, rows`` and one mergeable quantile sketch per column, a few KB each."""
    sketches = [F.kll_sketch_agg_double(F.col(c).cast("double"), F.lit(SKETCH_SIZE)).alias(c) for c in columns]
    return df.groupBy(*keys, month).agg(F.count(F.lit(1)).alias("rows"), *sketches)


def rolling_medians(summaries: DataFrame, keys: Sequence[str], month: str, columns: Sequence[str],
                    months: int = 12) -> DataFrame:
    """``[keys...], <month>, rows`` and the median of each column over windows of ``months`` months.

    ``month`` is a ``yyyy-MM`` label, the window's last month. Windows end in every month from the
    earliest to the latest one of the summaries, where they hold any rows. Each summary is handed to
    the windows that it lies in and merged there; the rows behind it aren't read again.
    """
    first = F.to_date(F.concat(month, F.lit("-01")))
    last = summaries.select(F.max(first)).scalar()
    ends = F.sequence(first, F.least(F.add_months(first, months - 1), last), F.expr("interval 1 month"))
    spread = summaries.withColumn("__end", F.explode(ends))
    merged = spread.groupBy(*keys, "__end").agg(F.sum("rows").alias("rows"), *[F.kll_merge_agg_double(c).alias(c) for c in columns])
    return merged.select(*keys, F.date_format("__end", "yyyy-MM").alias(month), "rows",
                         *[F.kll_sketch_get_quantile_double(c, F.lit(0.5)).alias(c) for c in columns])
