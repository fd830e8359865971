"""Time until an event, with rows that have not had it yet counted as unfinished."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def survival_curve(df: DataFrame, keys: Sequence[str], time: str, happened: Column) -> DataFrame:
    """``[keys...], <time>, at_risk, events, remaining`` for each time at which an event happened.

    ``at_risk`` counts the group's rows that lasted at least that long, ``remaining`` is the product
    of ``1 - events / at_risk`` so far (the Kaplan-Meier estimate). Rows are first counted per group
    and time, so windows only run over distinct times.
    """
    counted = df.groupBy(*keys, time).agg(F.count(F.lit(1)).alias("__rows"), F.count_if(happened).alias("events"))
    order = Window.partitionBy(*keys).orderBy(time)
    later = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    risk = counted.withColumn("at_risk", F.sum("__rows").over(later)).where(F.col("events") > 0)
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    left = F.product(1 - F.col("events") / F.col("at_risk")).over(so_far)
    return risk.select(*keys, time, "at_risk", "events", left.alias("remaining"))
