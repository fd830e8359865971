"""As-of join: attach to each row the latest reading at or before its day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def daily_readings(readings: DataFrame, date: str, value: str) -> DataFrame:
    """``day, <date>, <value>``: for every day from the first reading to the last, the one in force.

    Null readings don't count. One row per day of the series, however many rows will look it up.
    """
    known = readings.where(F.col(value).isNotNull()).groupBy(date).agg(F.max(value).alias(value))
    # One series with at most one reading a day, so its order fits one task.
    until = F.date_sub(F.lead(date).over(Window.orderBy(date)), 1)
    return known.withColumn("__until", F.coalesce(until, F.col(date))).select(
        F.explode(F.sequence(date, "__until")).alias("day"), date, value)


def join_as_of(df: DataFrame, day: Column, readings: DataFrame, date: str, value: str) -> DataFrame:
    """Add ``date`` and ``value`` of the latest non-null reading on or before ``day``.

    Both are null for a null day and for days before the first reading. The last reading stays in
    force for ever, so later days look up its own day. An equality join on days: no range join, and
    no sorting of ``df``.
    """
    daily = daily_readings(readings.select(date, value), date, value)
    last = readings.where(F.col(value).isNotNull()).select(F.max(date)).scalar()
    keyed = df.withColumn("__day", F.when(day.isNotNull(), F.least(day.cast("date"), last)))
    return keyed.join(daily.withColumnRenamed("day", "__day"), "__day", "left").drop("__day")
