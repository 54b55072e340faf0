"""Streaming log jobs: keep the registry current, split logs per service, count statuses.

Log lines arrive as files of ``file_path, line_no, value`` rows.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.functions import logs as L
from rivulet.operators import logs as ops
from rivulet.operators import registry as reg
from rivulet.plans.logs import read_registry, split_lines
from rivulet.sources import fs
from rivulet.streaming.common import append_updates, read_latest, wait, with_trigger

log = logging.getLogger(__name__)

BATCH_COUNTS_SCHEMA = "batch_id bigint, categorized bigint, uncategorized bigint, parse_error bigint"

SPLIT_SCHEMA = "file_path string, line_no bigint, value string, category string, day string, hour string"


def _publish_batch(registry_root: str, seed: DataFrame | None):
    """foreachBatch body: merge a batch's services into the registry, publishing only on change."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            counts = batch.agg(*[F.count_if(F.col("status") == s).alias(s) for s in L.STATUSES]).first()
            current = read_registry(spark, registry_root)
            new = ops.distinct_categories(batch)
            if seed is not None:
                new = reg.merge_names(new, seed)
            new = new.join(current, "category", "left_anti")
            if not new.isEmpty():
                version = fs.next_version(spark, registry_root)
                reg.merge_names(current, new).coalesce(1).write.parquet(f"{registry_root}/{version}")
            log.info("registry batch %d: categorized=%d uncategorized=%d parse_error=%d", batch_id,
                     counts[L.CATEGORIZED], counts[L.UNCATEGORIZED], counts[L.PARSE_ERROR])
            report = spark.createDataFrame(
                [(batch_id, counts[L.CATEGORIZED], counts[L.UNCATEGORIZED], counts[L.PARSE_ERROR])],
                BATCH_COUNTS_SCHEMA)
            report.write.mode("append").parquet(f"{registry_root}/_batch_counts")
        finally:
            batch.unpersist()

    return publish


def start_registry_stream(lines: DataFrame, registry_root: str, checkpoint: str, existing: DataFrame | None = None,
                          trigger: str | None = None) -> StreamingQuery:
    """Publish a new registry version after each micro-batch that adds service names.

    ``existing`` names are added if the registry lacks them. Versions are
    numbered above all earlier ones, so batch jobs and restarted streams may
    take turns on one registry. The per-status counts
    of every batch are logged and appended to ``<registry_root>/_batch_counts``
    (see :func:`read_batch_counts`).
    """
    classified = ops.classify_lines(lines).select("status", "category")
    w = (classified.writeStream.foreachBatch(_publish_batch(registry_root, existing))
         .option("checkpointLocation", checkpoint))
    return with_trigger(w, trigger).start()


def read_batch_counts(spark: SparkSession, registry_root: str) -> DataFrame:
    """Per-batch status counts of the registry stream (a replayed batch reports once)."""
    path = f"{registry_root}/_batch_counts"
    if not fs.exists(spark, path):
        return spark.createDataFrame([], BATCH_COUNTS_SCHEMA)
    return spark.read.schema(BATCH_COUNTS_SCHEMA).parquet(path).dropDuplicates(["batch_id"])


def start_split_stream(lines: DataFrame, registry: DataFrame, output_dir: str, checkpoint: str,
                       trigger: str | None = None, files_per_folder: int = 8) -> StreamingQuery:
    """Route registered services' lines into ``category=/day=/hour=`` folders as they arrive.

    The registry is read once: on the first start it is written as a snapshot
    next to the checkpoint, and every micro-batch (and every restart) joins
    against that snapshot as a static side. The file sink commits each batch
    atomically through its log, so a restart writes no line twice and readers
    of the folder see only committed files.
    """
    spark = lines.sparkSession
    snapshot = f"{checkpoint.rstrip('/')}-registry"
    if not fs.exists(spark, f"{snapshot}/_SUCCESS"):
        registry.select("category").distinct().coalesce(1).write.parquet(snapshot)
    fixed = spark.read.schema("category string").parquet(snapshot)
    rows = split_lines(ops.classify_lines(lines), fixed)
    shard = F.pmod(F.xxhash64("file_path", "line_no"), F.lit(files_per_folder))
    out = rows.repartition("category", "day", "hour", shard)
    w = (out.writeStream.outputMode("append").format("parquet").partitionBy("category", "day", "hour")
         .option("path", output_dir).option("checkpointLocation", checkpoint))
    return with_trigger(w, trigger).start()


def read_split(spark: SparkSession, output_dir: str) -> DataFrame:
    """Lines written by the split stream, read back through the sink's commit log."""
    return spark.read.schema(SPLIT_SCHEMA).parquet(output_dir).select(
        "category", "day", "hour", "file_path", "line_no", "value")


def start_status_count_stream(lines: DataFrame, results: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Running ``hour, status, num_lines`` counts, appended per batch to a results table.

    The hour comes from the file path, so no line is ever late; the state
    holds one row per hour and status.
    """
    counts = (ops.classify_lines(lines)
              .groupBy(L.hour_of_path(F.col("file_path")).alias("hour"), "status")
              .agg(F.count("*").alias("num_lines")))
    w = (counts.writeStream.outputMode("update")
         .foreachBatch(lambda df, batch_id: append_updates(df, batch_id, results))
         .option("checkpointLocation", checkpoint))
    return with_trigger(w, trigger).start()


def read_status_counts(spark: SparkSession, results: str) -> DataFrame:
    """The current per-hour status counts of the status-count stream."""
    return read_latest(spark, results, "hour string, status string, num_lines bigint", ["hour", "status"], ["num_lines"])


def run(*queries: StreamingQuery) -> None:
    """Wait for streaming queries started with an available-now trigger; re-raise a failure."""
    wait(*queries)
