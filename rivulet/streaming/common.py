"""Shared pieces of the streaming jobs: triggers, waiting, and the results-table pattern.

Running aggregates (counts per hour, per word) are kept in Spark's state
store. Each micro-batch emits only the keys it changed (``update`` mode), and
a ``foreachBatch`` sink appends them to a Parquet results table together with
the batch id. Reading the table keeps the newest row per key, so the table is
current after every batch, and a batch replayed after a failure writes the
same rows again without changing what readers see.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rivulet.sources.versions import read_slots, write_slots


def with_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """``None`` or ``"available_now"`` processes what is there and stops; otherwise a processing-time interval."""
    if trigger in (None, "available_now"):
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def wait(*queries: StreamingQuery) -> None:
    """Wait for queries started with an available-now trigger; re-raise a failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def append_updates(updates: DataFrame, batch_id: int, path: str) -> None:
    """Append one micro-batch of updated keys with its batch id."""
    updates.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)


def read_latest(spark: SparkSession, path: str, schema: str, keys: list[str], values: list[str]) -> DataFrame:
    """The newest row per key of a results table written by :func:`append_updates`."""
    table = spark.read.schema(f"{schema}, batch_id bigint").parquet(path)
    newest = F.max_by(F.struct(*values), F.col("batch_id"))
    return table.groupBy(*keys).agg(newest.alias("_v")).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def write_batch(rows: DataFrame, root: str, batch_id: int) -> None:
    """Put one micro-batch into a slot table, in place of what an earlier try of the same batch wrote."""
    number = F.lit(batch_id).cast("bigint").alias("batch")
    write_slots(rows.select("*", number), root, rows.sparkSession.range(1).select(number), [])


def merge_finished(spark: SparkSession, root: str, schema: str, combine: Callable[[DataFrame], DataFrame]) -> None:
    """Put the rows of finished batches together by ``combine``, to keep reads short.

    The newest batch is left as it is: after a failure the stream may write it again. Readers see the
    same table throughout.
    """
    rows = read_slots(spark, root, schema, "batch bigint")
    finished = rows.where(F.col("batch") < rows.agg(F.max("batch")).first()[0])
    last = finished.agg(F.max("batch")).first()[0]
    if last is not None:
        merged = combine(finished).withColumn("batch", F.lit(last).cast("bigint"))
        write_slots(merged, root, finished.select("batch"), [])
