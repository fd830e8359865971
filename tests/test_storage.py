"""Working tables between the stages of a job."""

from __future__ import annotations

import time

import pyarrow as pa
from pyspark.sql import functions as F

from hearth.sources import sinks
from hearth.sources.storage import BATCH_BYTES, BATCH_CONF, materialize


def shuffle_files(spark):
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for name in (files.apply(i).getName() for i in range(files.size())) if name.startswith("shuffle_")}


def test_a_written_stage_leaves_no_shuffle_files(spark):
    before = shuffle_files(spark)
    kept = materialize(spark.range(1000).repartition(4, "id"))
    end = time.monotonic() + 10
    while shuffle_files(spark) - before and time.monotonic() < end:
        time.sleep(0.2)
    assert not shuffle_files(spark) - before
    assert kept.count() == 1000


def test_workers_get_wide_rows_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    wide = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("x"), 10_000).alias("text"))
    before = spark.conf.get(BATCH_CONF)
    found = [row.size for row in materialize(wide.mapInArrow(sizes, "size long")).collect()]
    assert sum(found) >= 30_000_000 and max(found) <= 2 * BATCH_BYTES
    assert spark.conf.get(BATCH_CONF) == before


def test_table_versions_are_stored_compactly(spark, tmp_path):
    """Every batch writes its whole table again, so the stronger compression is used."""
    sinks.replace_table(spark.range(5), str(tmp_path), version=1)
    table = sinks.current_table(spark, str(tmp_path))
    assert all(name.endswith(".zstd.parquet") for name in table.inputFiles())
    assert table.count() == 5
