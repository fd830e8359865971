"""Structured Streaming jobs that keep results current as extract files land.

Every job reads a landing folder with Spark's file stream source, whose checkpoint records
which files were already taken, so a stopped job resumes where it left off and no file is
processed twice. Sinks never remove what they wrote: a batch replayed after a failure either
commits an identical new version of a keyed table or appends rows that readers drop as
duplicates.

* ``ingest_landed_files``: CSV extract files -> parsed records (append), bad files ->
  quarantine with the reason, plus a manifest that refuses a file path seen before.
* ``maintain_latest``: feed rows -> a table holding the last row per listing key in load
  order (``SourceFile``, ``SourceLine``), whatever order the files arrive in.
* ``maintain_sold_by_subtype``: the same keyed table for residential sales, with the
  per-subtype sales summary recomputed from it after every batch.
* ``enrich_month_rate_stream``: stateless enrichment of sold rows with the month's rate,
  appended through the exactly-once file sink.
* ``count_rule_violations_stream``: running violation counts per feed and rule, kept in the
  streaming state store and republished in full after every batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.operators import dedup, enrich, segments
from hearth.plans import sold as sold_jobs
from hearth.plans.feeds import violation_rules
from hearth.sources import extracts, sinks
from hearth.sources.tables import LOAD_ORDER


def _run(writer, checkpoint: str) -> None:
    """Process everything that has landed, then stop (the job is restartable)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ----------------------------------------------------------------------------- extracts

def _lines_of(files: DataFrame) -> DataFrame:
    """``file_path, line_no, line`` from whole-file texts."""
    body = F.regexp_replace("value", r"\r?\n$", "")
    return (files.select("file_path", F.posexplode(F.split(body, r"\r?\n")).alias("pos", "line"))
            .select("file_path", (F.col("pos") + 1).cast("int").alias("line_no"), "line"))


def ingest_landed_files(spark: SparkSession, landing: str, out_dir: str, checkpoint: str,
                        pattern: str = "CRMLS*.csv") -> None:
    """Parse every landed CSV extract once: records to ``out_dir/records``, bad files to
    ``out_dir/quarantine`` and taken file paths to ``out_dir/manifest``, appending only."""
    root = os.path.abspath(landing).rstrip("/") + "/"
    stream = (spark.readStream.format("text").option("wholetext", "true")
              .option("recursiveFileLookup", "true").option("pathGlobFilter", pattern)
              .load(landing)
              .select(F.regexp_replace(F.col("_metadata.file_path"), r"^.*?\Q" + root + r"\E", "")
                      .alias("file_path"), "value"))
    records_dir = os.path.join(out_dir, "records")
    quarantine_dir = os.path.join(out_dir, "quarantine")
    manifest_dir = os.path.join(out_dir, "manifest")

    def batch(files: DataFrame, batch_id: int) -> None:
        session = files.sparkSession
        # A path taken by an earlier batch is refused, even if it lands again.
        taken = sinks.read_if_present(session, manifest_dir)
        if taken is not None:
            seen = taken.where(F.col("batch_id") != batch_id).select("file_path")
            files = files.join(seen, "file_path", "left_anti")
        parsed = extracts.parse_extract_lines(_lines_of(files))
        tag = f"batch_id={batch_id}"
        # Appends only: a replayed batch adds identical rows, which readers drop.
        parsed.records.write.mode("append").parquet(os.path.join(records_dir, tag))
        (parsed.bad_files.withColumn("reason", F.when(
            F.col("first_bad_record").isNotNull(), F.lit("record longer than header"))
            .otherwise(F.lit("unclosed quote at end of file")))
         .write.mode("append").parquet(os.path.join(quarantine_dir, tag)))
        (files.select("file_path").distinct()
         .write.mode("append").parquet(os.path.join(manifest_dir, tag)))

    _run(stream.writeStream.foreachBatch(batch), checkpoint)


def landed_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """The ingested records aligned into one string column per header name.

    A record written twice (by a replayed batch) is kept once.
    """
    records = (spark.read.parquet(os.path.join(out_dir, "records"))
               .drop("batch_id").dropDuplicates(["file_path", "record_no"]))
    names = {r[0] for r in records.select(F.explode(F.map_keys("fields"))).distinct().collect()}
    known = [c for c in extracts.CANONICAL_COLUMNS if c in names]
    columns = known + sorted(names - set(known))
    return records.select("file_path", "feed", "record_no",
                          *[F.col("fields")[n].alias(n) for n in columns])


# ------------------------------------------------------------------------ keyed tables

def merge_latest(current: DataFrame | None, batch: DataFrame,
                 keys: tuple[str, ...] = ("ListingKey",)) -> DataFrame:
    """Last row per key in load order over the current table and a batch of new rows.

    Idempotent: merging the same rows again changes nothing, so a replayed batch is safe.
    """
    rows = batch if current is None else current.unionByName(batch, allowMissingColumns=True)
    return dedup.dedup_keep_last(rows, keys=list(keys), order=LOAD_ORDER)


def _before(spark: SparkSession, table: str, batch_id: int) -> DataFrame | None:
    """The table as committed by the batches before ``batch_id`` (a replay rereads it)."""
    return sinks.current_table(spark, table, before=batch_id)


def maintain_latest(spark: SparkSession, landing: str, schema: T.StructType, table: str,
                    checkpoint: str, residential_only: bool = False) -> None:
    """Upsert landed feed rows into ``table``, keeping the last row per listing key."""
    stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(landing)

    def batch(rows: DataFrame, batch_id: int) -> None:
        if residential_only:
            rows = rows.where(F.col("PropertyType") == "Residential")
        merged = merge_latest(_before(rows.sparkSession, table, batch_id), rows)
        sinks.replace_table(merged, table, version=batch_id)

    _run(stream.writeStream.foreachBatch(batch), checkpoint)


def maintain_sold_by_subtype(spark: SparkSession, landing: str, schema: T.StructType,
                             rates: DataFrame, state: str, summary: str, checkpoint: str) -> None:
    """Keep the per-subtype sales summary current as sold files land.

    The last residential row per listing is kept in ``state``; after each batch the cleaning
    rules and the summary run over that table and replace ``summary``.
    """
    stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(landing)

    def batch(rows: DataFrame, batch_id: int) -> None:
        session = rows.sparkSession
        residential = rows.where(F.col("PropertyType") == "Residential")
        previous = _before(session, state, batch_id)
        sinks.replace_table(merge_latest(previous, residential), state, version=batch_id)
        latest = sinks.current_table(session, state)
        cleaned = sold_jobs.flag_sold(sold_jobs.prepare_sold(latest, rates), "close")
        sinks.replace_table(segments.sold_by_subtype(cleaned), summary, version=batch_id)

    _run(stream.writeStream.foreachBatch(batch), checkpoint)


# ----------------------------------------------------------------------- stateless/agg

def enrich_month_rate_stream(spark: SparkSession, landing: str, schema: T.StructType,
                             rates: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Append each landed sold row with its close month's mortgage rate."""
    stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(landing)
    monthly = enrich.monthly_rate_avg(enrich.load_rate_series(rates))
    keyed = stream.select(F.lit("sold").alias("feed"), "ListingKey", "SourceFile", "SourceLine",
                          enrich.month_of(stream, "CloseDate").alias(enrich.MONTH))
    out = keyed.join(monthly, enrich.MONTH, "left").select(*keyed.columns, enrich.RATE)
    _run(out.writeStream.format("parquet").option("path", out_dir).outputMode("append"),
         checkpoint)


def count_rule_violations_stream(spark: SparkSession, landing: str, schema: T.StructType,
                                 feed: str, table: str, checkpoint: str) -> None:
    """Running per-rule violation counts of one feed, republished in full after each batch.

    The counts live in the streaming state store (restored from the checkpoint on restart),
    so a file is counted exactly once however often the job stops.
    """
    stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(landing)
    flagged, rules = violation_rules(stream, feed)
    names = list(rules)
    totals = flagged.groupBy().agg(F.count(F.lit(1)).alias("rows"), *[
        F.count_if(F.coalesce(cond, F.lit(False))).alias(f"__r{i}")
        for i, cond in enumerate(rules.values())])

    def batch(result: DataFrame, batch_id: int) -> None:
        pairs = [F.struct(F.lit(r).alias("rule"), F.col(f"__r{i}").alias("violations"))
                 for i, r in enumerate(names)]
        rows = (result.select("rows", F.inline(F.array(*pairs)))
                .select(F.lit(feed).alias("feed"), "rule", "violations", "rows"))
        sinks.replace_table(rows, table, version=batch_id)

    _run(totals.writeStream.outputMode("complete").foreachBatch(batch), checkpoint)
