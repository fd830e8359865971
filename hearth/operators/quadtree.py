"""Map cells that split into four until none holds more than a given number of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.sources.storage import materialize

MOST_ROWS, MOST_SPLITS = 100, 24


def _line(value: Column, low: float, span: float, splits: int) -> Column:
    """Number of the finest strip that holds ``value``; the last strip takes the upper bound too."""
    strips = 1 << splits
    near = F.floor((value - low) * (strips / span)).cast("long")
    # Edges are exact binary fractions, but the division may round across one.
    edge = lambda k: F.lit(low) + k * F.lit(span / strips)
    exact = F.when(edge(near) > value, near - 1).when(edge(near + 1) <= value, near + 1).otherwise(near)
    return F.least(F.greatest(exact, F.lit(0)), F.lit(strips - 1))


def split_cells(df: DataFrame, most_rows: int = MOST_ROWS, most_splits: int = MOST_SPLITS) -> DataFrame:
    """Add ``south, west, north, east`` of each row's cell; rows off the map are left out.

    ``df`` has ``Latitude`` and ``Longitude``. The whole map is one cell at first; one with more than
    ``most_rows`` rows splits at its middle, at most ``most_splits`` times in a row. Cells hold their
    south and west edges. Rows are counted once per finest cell and added up for all larger ones in
    one aggregate. As every cell around an overfull one is overfull too, each row finds the depth of
    its own cell by halving: a handful of equality joins instead of one pass for each split.
    """
    on_map = F.col("Latitude").between(-90, 90) & F.col("Longitude").between(-180, 180)
    placed = df.where(on_map).withColumns({"__y": _line(F.col("Latitude"), -90.0, 180.0, most_splits),
                                           "__x": _line(F.col("Longitude"), -180.0, 360.0, most_splits)})
    placed = materialize(placed, "placed")

    def at(depth: Column, line: str) -> Column:
        return F.call_function("shiftright", F.col(line), (F.lit(most_splits) - depth).cast("int"))

    finest = placed.groupBy("__y", "__x").agg(F.count(F.lit(1)).alias("__n"))
    levels = finest.withColumn("__depth", F.explode(F.sequence(F.lit(0), F.lit(most_splits - 1))))
    full = levels.groupBy("__depth", at(F.col("__depth"), "__y").alias("__cy"), at(F.col("__depth"), "__x").alias("__cx")).agg(
        F.sum("__n").alias("__n")).where(F.col("__n") > most_rows).select("__depth", "__cy", "__cx", F.lit(True).alias("__full"))
    full = materialize(full, "full-cells")
    # The cell's depth is the first one that isn't overfull: it lies from __low to __high.
    found = finest.select("__y", "__x", F.lit(0).alias("__low"), F.lit(most_splits).alias("__high"))
    for _ in range(most_splits.bit_length()):
        middle = F.floor((F.col("__low") + F.col("__high")) / 2).cast("int")
        tried = found.withColumn("__depth", middle)
        tried = tried.withColumns({"__cy": at(F.col("__depth"), "__y"), "__cx": at(F.col("__depth"), "__x")})
        tried = tried.join(full, ["__depth", "__cy", "__cx"], "left")
        searching = F.col("__low") < F.col("__high")
        found = tried.select("__y", "__x",
                             F.when(searching & F.col("__full").isNotNull(), F.col("__depth") + 1).otherwise(F.col("__low")).alias("__low"),
                             F.when(searching & F.col("__full").isNull(), F.col("__depth")).otherwise(F.col("__high")).alias("__high"))
    cells = placed.join(found.select("__y", "__x", F.col("__low").alias("__depth")), ["__y", "__x"])
    strips = F.pow(F.lit(2.0), F.col("__depth"))
    cy, cx = at(F.col("__depth"), "__y"), at(F.col("__depth"), "__x")
    return cells.select(*df.columns, (cy * (180 / strips) - 90).alias("south"), (cx * (360 / strips) - 180).alias("west"),
                        ((cy + 1) * (180 / strips) - 90).alias("north"), ((cx + 1) * (360 / strips) - 180).alias("east"))
