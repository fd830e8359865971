"""Shared working storage for intermediate tables.

Multi-pass jobs (statistics, then the rows that use them) write their expensive shared stage
once as a Parquet table in the cluster's shared checkpoint folder and read it back, which cuts
the lineage: later passes prune columns and push filters into that table instead of repeating
the scan and shuffle that produced it, and a lost executor only costs re-reading files.
"""

from __future__ import annotations

import functools
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
#: Whether Spark deletes a query's shuffle files as soon as the query ends.
CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Most bytes of rows that travel to a Python worker at once.
BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


@functools.cache
def _scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="hearth-work-")


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session that names none gets one scratch folder per process. On a cluster the setting
    is required, as executors can't see each other's own folders.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        if not spark.conf.get("spark.master", "").startswith("local"):
            raise ValueError(f"{CHECKPOINT_CONF} must name a folder that all executors share")
        path = _scratch_dir()
    return path


def new_path(spark: SparkSession, name: str, folder: str | None = None) -> str:
    """A fresh, unused location under ``folder``, or else under the shared folder."""
    return os.path.join(folder or work_dir(spark), f"hearth-{name}-{uuid.uuid4().hex}")


def materialize(df: DataFrame, name: str = "stage", codec: str = "snappy") -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and return a reader over it.

    Later passes read the table, so the shuffle files behind it go at once. Otherwise a job of many
    stages would hold those of all stages on disk until the driver next collects garbage. ``codec``
    compresses the table; ``zstd`` suits wide tables of long texts.
    """
    spark = df.sparkSession
    path = new_path(spark, name)
    before = {CLEANUP_CONF: spark.conf.get(CLEANUP_CONF, "false"), BATCH_CONF: spark.conf.get(BATCH_CONF)}
    spark.conf.set(CLEANUP_CONF, "true")
    spark.conf.set(BATCH_CONF, str(BATCH_BYTES))
    try:
        df.write.mode("error").parquet(path, compression=codec)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    return spark.read.parquet(path)
