"""Projection, filtering and gap-filling steps.

Operators take the column names and thresholds they act on as arguments; the property
specific defaults live in the module constants and in the jobs under ``hearth.plans``.
Steps that act on optional columns skip the ones a table lacks.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.functions import col_of, flag, parse_iso_date, parse_iso_datetime, strict
from hearth.operators.quantiles import quantile_struct

# Date columns of both feeds; the status-change column also carries a time of day.
DATE_COLUMNS = ("ListingContractDate", "PurchaseContractDate", "CloseDate")
DATETIME_COLUMNS = ("ContractStatusChangeDate",)

# Optional features and the default a missing value takes.
ZERO_FILL = ("GarageSpaces", "ParkingTotal", "FireplacesTotal")
FALSE_FILL = ("PoolPrivateYN", "ViewYN", "CoolingYN", "HeatingYN")
UNKNOWN_FILL = ("ArchitectureStyle", "Heating", "Cooling", "WaterSource")
MEDIAN_FILL = ("LotSizeArea", "YearBuilt")

# Fields each feed cannot do without.
REQUIRED = {
    "sold": ("ListingKey", "ClosePrice", "CloseDate", "City"),
    "listing": ("ListingKey", "ListPrice", "City"),
}

# Columns that must be non-negative in both feeds; the positive price is feed-specific.
NON_NEGATIVE = ("DaysOnMarket", "BedroomsTotal", "BathroomsTotalInteger")
PRICE_COLUMN = {"sold": "ClosePrice", "listing": "ListPrice"}


def present(df: DataFrame, names: Iterable[str]) -> list[str]:
    """The given names that exist in ``df``, in the given order."""
    have = set(df.columns)
    return [n for n in names if n in have]


def filter_property_type(df: DataFrame, value: str = "Residential",
                         column: str = "PropertyType") -> DataFrame:
    """Rows whose property type equals ``value`` exactly; case and spaces count, null is dropped."""
    return df.where(col_of(column) == F.lit(value))


def sparse_column_report(df: DataFrame, min_fraction: float = 0.1,
                         columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: ``column_name, non_null, total, kept``.

    A column is kept when its non-null count is at least ``min_fraction`` of the rows, so a
    column exactly 90% missing survives the default. All counts come from one aggregate.
    """
    names = list(columns) if columns is not None else df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("__total"),
        *[F.count(col_of(c)).alias(f"__c{i}") for i, c in enumerate(names)],
    )
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(f"__c{i}").alias("non_null"))
             for i, c in enumerate(names)]
    return (counts
            .select(F.col("__total").alias("total"), F.inline(F.array(*pairs)))
            .select("column_name", "non_null", "total",
                    (F.col("non_null") >= F.lit(min_fraction) * F.col("total")).alias("kept")))


def sparse_columns(df: DataFrame, min_fraction: float = 0.1) -> list[str]:
    """Names of the columns ``drop_sparse_columns`` would remove.

    Runs one aggregate job and brings back a single row of counts.
    """
    row = df.agg(F.count(F.lit(1)).alias("__total"),
                 *[F.count(col_of(c)).alias(f"__c{i}") for i, c in enumerate(df.columns)]).first()
    total = row["__total"]
    return [c for i, c in enumerate(df.columns) if row[f"__c{i}"] < min_fraction * total]


def drop_sparse_columns(df: DataFrame, min_fraction: float = 0.1,
                        protect: Sequence[str] = ()) -> DataFrame:
    """Drop columns with fewer than ``min_fraction`` x rows non-null values.

    The decision depends on the data, so one aggregate runs before the plan continues.
    Columns listed in ``protect`` are never dropped.
    """
    drop = [c for c in sparse_columns(df, min_fraction) if c not in set(protect)]
    return df.drop(*drop) if drop else df


def audit_columns(df: DataFrame, min_fraction: float = 0.1,
                  date_columns: Sequence[str] = DATE_COLUMNS,
                  datetime_columns: Sequence[str] = DATETIME_COLUMNS) -> list[str]:
    """Names of the sparse columns of ``df``, after checking that all of its date text parses.

    One aggregate over the rows as they came, so a bad date fails the job even on a row that a
    later step would drop, and a task that runs twice is counted once.
    """
    bad = {c: F.count_if(col_of(c).isNotNull() & parse(col_of(c)).isNull())
           for names, parse in ((date_columns, parse_iso_date), (datetime_columns, parse_iso_datetime))
           for c in present(df, names)}
    row = df.agg(F.count(F.lit(1)).alias("__total"),
                 *[F.count(col_of(c)).alias(f"__c{i}") for i, c in enumerate(df.columns)],
                 *[n.alias(f"__bad_{c}") for c, n in bad.items()]).first()
    wrong = {c: row[f"__bad_{c}"] for c in bad if row[f"__bad_{c}"]}
    if wrong:
        raise ValueError(f"unparseable date text, rows by column: {wrong}")
    return [c for i, c in enumerate(df.columns) if row[f"__c{i}"] < min_fraction * row["__total"]]


def drop_repeated_columns(df: DataFrame, suffix: str = "_1") -> DataFrame:
    """Drop the copies of a repeated header, named with ``suffix``, without comparing values."""
    drop = [c for c in df.columns if c.endswith(suffix)]
    return df.drop(*drop) if drop else df


def select_existing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Project the wanted columns that exist, in the wanted order."""
    return df.select(*[col_of(c) for c in present(df, columns)])


def _parse_dates(df: DataFrame, fail_on_bad_text: bool,
                 date_columns: Sequence[str], datetime_columns: Sequence[str]) -> DataFrame:
    replacements: dict[str, Column] = {}
    for name, parser in ([(c, parse_iso_date) for c in present(df, date_columns)]
                         + [(c, parse_iso_datetime) for c in present(df, datetime_columns)]):
        text = col_of(name)
        parsed = parser(text)
        replacements[name] = strict(parsed, text, name) if fail_on_bad_text else parsed
    return df.withColumns(replacements) if replacements else df


def parse_dates_strict(df: DataFrame, date_columns: Sequence[str] = DATE_COLUMNS,
                       datetime_columns: Sequence[str] = DATETIME_COLUMNS) -> DataFrame:
    """Parse ISO date texts into ``timestamp_ntz``; any unparseable non-null text fails the job."""
    return _parse_dates(df, True, date_columns, datetime_columns)


def parse_dates_coerce(df: DataFrame, date_columns: Sequence[str] = DATE_COLUMNS,
                       datetime_columns: Sequence[str] = DATETIME_COLUMNS) -> DataFrame:
    """As ``parse_dates_strict``, but unparseable text becomes null."""
    return _parse_dates(df, False, date_columns, datetime_columns)


def drop_missing_required(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any listed column; empty strings count as present."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & col_of(c).isNotNull()
    return df.where(cond)


def _fill(df: DataFrame, columns: Sequence[str], default: Column) -> DataFrame:
    names = present(df, columns)
    if not names:
        return df
    return df.withColumns({c: F.coalesce(col_of(c), default.cast(df.schema[c].dataType))
                           for c in names})


def fill_zero(df: DataFrame, columns: Sequence[str] = ZERO_FILL) -> DataFrame:
    """Null becomes 0 in the given columns that exist."""
    return _fill(df, columns, F.lit(0))


def fill_false(df: DataFrame, columns: Sequence[str] = FALSE_FILL) -> DataFrame:
    """Null becomes false in the given boolean columns that exist."""
    return _fill(df, columns, F.lit(False))


def fill_unknown(df: DataFrame, columns: Sequence[str] = UNKNOWN_FILL,
                 value: str = "Unknown") -> DataFrame:
    """Null becomes ``value`` in the given text columns that exist."""
    return _fill(df, columns, F.lit(value))


def fill_feature_defaults(df: DataFrame) -> DataFrame:
    """Zero, false and ``Unknown`` defaults for the optional property features."""
    return fill_unknown(fill_false(fill_zero(df)))


def medians(df: DataFrame, columns: Sequence[str]) -> Column:
    """Scalar subquery: a struct holding the exact median of each column, by column name."""
    q = F.col("__q")
    found = quantile_struct(df, columns, (0.5,))
    return df.sparkSession.range(1).select(found.alias("__q")).select(
        F.struct(*[q[c][0].alias(c) for c in columns])).scalar()


def fill_median(df: DataFrame, columns: Sequence[str] = MEDIAN_FILL) -> DataFrame:
    """Null becomes the exact table-wide median of the column (may end in .5).

    The medians are one uncorrelated scalar subquery over ``df``: Spark runs the aggregate
    once and inlines its single row, so the plan stays lazy and nothing reaches the driver.
    """
    names = present(df, columns)
    if not names:
        return df
    out = df.withColumn("__medians", medians(df, names))
    return out.withColumns({c: F.coalesce(col_of(c).cast("double"), F.col("__medians")[c])
                            for c in names}).drop("__medians")


def filter_valid_numeric(df: DataFrame, positive: Sequence[str],
                         non_negative: Sequence[str] = NON_NEGATIVE) -> DataFrame:
    """Keep rows whose ``positive`` columns are > 0 and ``non_negative`` columns are >= 0.

    A null fails the test.
    """
    cond = F.lit(True)
    for c in positive:
        cond = cond & flag(col_of(c) > 0)
    for c in non_negative:
        cond = cond & flag(col_of(c) >= 0)
    return df.where(cond)


def filter_ranges_null_tolerant(df: DataFrame, lon_min: float = -124.0,
                                lon_max: float = -114.0) -> DataFrame:
    """Range rules that let nulls through.

    ``LivingArea`` null or > 0; ``Latitude`` null or ``Longitude`` within [lon_min, lon_max]
    (a non-null latitude with a null longitude fails); ``DaysOnMarket`` null or >= 0.
    """
    area = F.col("LivingArea")
    lat = F.col("Latitude")
    lon = F.col("Longitude")
    dom = F.col("DaysOnMarket")
    return df.where(
        (area.isNull() | flag(area > 0))
        & (lat.isNull() | flag(lon.between(lon_min, lon_max)))
        & (dom.isNull() | flag(dom >= 0))
    )
