"""Sinks: CSV tables for BI tools and replaceable Parquet tables.

Spark writes a table as a folder of part files, one per task, so a large table is written in
parallel. Each part of a CSV table starts with the header row, so every file is a complete
header-first CSV and a BI tool can read the folder as one table. ``single_file=True`` gathers
the rows into one task to produce exactly one file; use it only for tables known to be small.
"""

from __future__ import annotations

import logging
import os
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.sources.storage import materialize, new_path

log = logging.getLogger(__name__)

CSV_OPTIONS = {"header": "true", "escape": '"', "quote": '"', "quoteAll": "false",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "encoding": "UTF-8", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
               "dateFormat": "yyyy-MM-dd"}

# Property of a published view that names the table it shows.
PUBLISHED = "hearth.published"


def csv_ready(df: DataFrame) -> DataFrame:
    """Durations become whole-second counts so the CSV holds plain numbers."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.DayTimeIntervalType):
            cols.append(F.col(f"`{f.name}`").cast("long").alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    return df.select(*cols)


def write_csv_table(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Write ``df`` to the new folder ``path`` as UTF-8 CSV with a header row and no index.

    The folder must not exist yet; nothing already stored is replaced.
    """
    out = csv_ready(df)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("error").options(**CSV_OPTIONS).csv(path)
    return path


def publish(df: DataFrame, name: str) -> DataFrame:
    """Write a job's final rows as a CSV table in a fresh shared folder and return them.

    The rows are computed once: the CSV table and the caller read the same stored copy.
    """
    rows = materialize(df, name)
    path = write_csv_table(rows, new_path(df.sparkSession, f"{name}-csv"))
    log.info("%s written to %s", name, path)
    return rows


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table written by ``write_csv_table`` back with its schema."""
    return (spark.read.options(**CSV_OPTIONS).option("multiLine", "true")
            .schema(schema).csv(path))


def point_name_at(spark: SparkSession, name: str, path: str, schema: T.StructType) -> None:
    """Let the catalog name ``name`` stand for the CSV table at ``path``.

    The name is a view, replaced in one step; the tables it stood for before stay where they are,
    registered as ``<name>_<id>``. A table or view of that name made by anything else is an error.
    """
    if spark.catalog.tableExists(name):
        held = spark.sql(f"SHOW TBLPROPERTIES {name}").where(F.col("key") == PUBLISHED).count()
        if not held:
            raise ValueError(f"{name} exists and was not published by this library")
    stored = f"{name}_{uuid.uuid4().hex}"
    spark.catalog.createTable(stored, path, "csv", schema, **CSV_OPTIONS, multiLine="true")
    spark.sql(f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ('{PUBLISHED}' = '{stored}') AS SELECT * FROM {stored}")


def replace_table(df: DataFrame, root: str, version: int | None = None) -> int:
    """Write ``df`` as version ``version`` of the table under ``root`` and commit it.

    Each write goes to a fresh folder ``root/data/<version>-<id>``; only once it is complete
    is a marker appended under ``root/commits/v=<version>`` naming it. Readers take the
    highest committed version, so a failed write leaves the previous table in place, and a
    replayed version (a batch run again after a failure) simply commits an identical copy.
    Nothing already written is ever removed. Versions default to the time in nanoseconds.
    """
    version = time.time_ns() if version is None else version
    name = f"{version}-{uuid.uuid4().hex}"
    df.write.mode("error").parquet(os.path.join(root, "data", name), compression="zstd")
    marker = df.sparkSession.createDataFrame([(name,)], "folder string")
    marker.write.mode("append").parquet(os.path.join(root, "commits", f"v={version}"))
    return version


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if the path does not exist.

    Any other failure is raised: an unreadable table must not pass for an empty one.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _commits(spark: SparkSession, root: str) -> DataFrame | None:
    return read_if_present(spark, os.path.join(root, "commits"))


def current_version(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """The highest committed version of a table written by ``replace_table``."""
    commits = _commits(spark, root)
    if commits is None:
        return None
    if before is not None:
        commits = commits.where(F.col("v") < before)
    row = commits.agg(F.max("v")).first()
    return row[0] if row else None


def version_table(spark: SparkSession, root: str, version: int) -> DataFrame:
    """The rows of one committed version."""
    folder = (_commits(spark, root).where(F.col("v") == version)
              .agg(F.max("folder")).first()[0])
    return spark.read.parquet(os.path.join(root, "data", folder))


def current_table(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """The current version of a table written by ``replace_table`` (or the last one committed
    before version ``before``), or None if there is none."""
    version = current_version(spark, root, before)
    return None if version is None else version_table(spark, root, version)
