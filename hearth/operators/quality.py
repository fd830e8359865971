"""Data-quality rules: two-valued flags, flag filters and violation counts.

Each flag is a plain ``BooleanType`` column that is never null: a comparison involving a
missing value counts as false, so a row with an unknown date is not reported as violating
a timeline rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.functions import col_of, flag, parse_iso_date

# State names that count as California, exact text.
STATE_NAMES = ("CA", "California")
# Postal codes starting with this text count as California.
ZIP_PREFIX = "9"

# Flag sets that must be all false for a row to pass, and the one that must be true.
SOLD_RULES = ("listing_after_close_flag", "purchase_after_close_flag", "negative_timeline_flag",
              "missing_coords", "sentinel_coords", "cal_coords")
LISTING_RULES = ("contract_before_listing_flag", "negative_timeline_flag", "missing_coords",
                 "sentinel_coords", "cal_coords")
IN_STATE = "is_california"


def as_date(df: DataFrame, name: str) -> Column:
    """The column as a comparable timestamp: parsed if it is still ISO text."""
    c = col_of(name)
    return parse_iso_date(c) if dict(df.dtypes)[name] == "string" else c


def flag_sold_timeline(df: DataFrame, listing_vs: str = "close",
                       name: str = "listing_after_close_flag") -> DataFrame:
    """``listing_after_close_flag`` and ``purchase_after_close_flag``.

    ``listing_vs='close'`` compares the listing date with the close date; ``'contract'``
    compares it with the purchase contract date, under the same flag name.
    """
    listed = as_date(df, "ListingContractDate")
    contract = as_date(df, "PurchaseContractDate")
    closed = as_date(df, "CloseDate")
    other = closed if listing_vs == "close" else contract
    return df.withColumns({
        name: flag(listed > other),
        "purchase_after_close_flag": flag(contract > closed),
    })


def timeline_flags(df: DataFrame) -> DataFrame:
    """Both variants of the listing-date rule plus the purchase-after-close rule."""
    listed = as_date(df, "ListingContractDate")
    contract = as_date(df, "PurchaseContractDate")
    closed = as_date(df, "CloseDate")
    return df.withColumns({
        "listing_after_close_flag": flag(listed > closed),
        "listing_after_contract_flag": flag(listed > contract),
        "purchase_after_close_flag": flag(contract > closed),
    })


def flag_contract_before_listing(df: DataFrame) -> DataFrame:
    """``contract_before_listing_flag``: the purchase contract exists and predates the listing."""
    listed = as_date(df, "ListingContractDate")
    contract = as_date(df, "PurchaseContractDate")
    return df.withColumn("contract_before_listing_flag", flag(contract < listed))


def flag_negative_days(df: DataFrame, column: str = "DaysOnMarket") -> DataFrame:
    """``negative_timeline_flag``: days on market below zero."""
    return df.withColumn("negative_timeline_flag", flag(col_of(column) < 0))


def flag_coordinates(df: DataFrame) -> DataFrame:
    """``missing_coords``, ``sentinel_coords`` (a zero side) and ``cal_coords``.

    ``cal_coords`` is true for a positive, hence invalid, longitude in this region.
    """
    lat, lon = F.col("Latitude"), F.col("Longitude")
    return df.withColumns({
        "missing_coords": lat.isNull() | lon.isNull(),
        "sentinel_coords": flag(lat == 0) | flag(lon == 0),
        "cal_coords": flag(lon > 0),
    })


def flag_in_state(df: DataFrame, names: Sequence[str] = STATE_NAMES,
                  zip_prefix: str = ZIP_PREFIX) -> DataFrame:
    """``is_california``: the state text is one of ``names`` or the postal code starts with
    ``zip_prefix``, even when the state names another state."""
    state = F.col("StateOrProvince")
    postal = F.col("PostalCode").cast("string")
    return df.withColumn(IN_STATE,
                         flag(state.isin(*names)) | flag(postal.startswith(zip_prefix)))


def sold_quality_flags(df: DataFrame, listing_vs: str = "close") -> DataFrame:
    """All sold-feed rule flags, in publication order."""
    out = flag_sold_timeline(df, listing_vs)
    return flag_in_state(flag_coordinates(flag_negative_days(out)))


def listing_quality_flags(df: DataFrame) -> DataFrame:
    """All listing-feed rule flags, in publication order."""
    out = flag_contract_before_listing(df)
    return flag_in_state(flag_coordinates(flag_negative_days(out)))


def filter_by_flags(df: DataFrame, must_be_false: Sequence[str],
                    must_be_true: Sequence[str] = (IN_STATE,)) -> DataFrame:
    """Rows whose ``must_be_false`` flags are all false and ``must_be_true`` flags all true.

    The flag columns stay in the output.
    """
    cond = F.lit(True)
    for c in must_be_false:
        cond = cond & ~F.col(c)
    for c in must_be_true:
        cond = cond & F.col(c)
    return df.where(cond)


def flag_counts(df: DataFrame, rules: dict[str, Column], group: str | None = None) -> DataFrame:
    """Rows violating each rule: ``[group,] rule, violations, rows``.

    ``rules`` maps a rule name to a boolean column that is true on violation. All counts
    come from one aggregate with a map-side partial step, whatever the number of rules.
    """
    aggs = [F.count(F.lit(1)).alias("rows")] + [
        F.count_if(flag(cond)).alias(f"__r{i}") for i, cond in enumerate(rules.values())]
    keys = [group] if group else []
    counts = df.groupBy(*keys).agg(*aggs)
    pairs = [F.struct(F.lit(r).alias("rule"), F.col(f"__r{i}").alias("violations"))
             for i, r in enumerate(rules)]
    return (counts.select(*keys, "rows", F.inline(F.array(*pairs)))
            .select(*keys, "rule", "violations", "rows"))
