"""The hourly per-URL table kept current from archive files as they arrive, in any order and however late.

A micro-batch adds the sum and count of its own reviews per hour and URL. A mean of such partial sums
is exact, so no file is read again and no hour is ever closed. Each batch replaces what an earlier
try of the same batch wrote, so a restart merges no file twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.operators.archive import in_slots
from rivulet.session import use_utc
from rivulet.sources.versions import read_slots
from rivulet.streaming.common import merge_finished, with_trigger, write_batch

PARTIAL_SCHEMA = "date timestamp, url string, num_reviews bigint, total_score double, batch bigint"


def partial_stats(archive: DataFrame) -> DataFrame:
    """``date, url, num_reviews, total_score`` of archived reviews, to be added to those of other files."""
    return in_slots(archive).groupBy("date", "url").agg(F.count("*").alias("num_reviews"), F.sum("score").alias("total_score"))


def merged(partials: DataFrame) -> DataFrame:
    """The sums over all partial statistics."""
    return partials.groupBy("date", "url").agg(F.sum("num_reviews").alias("num_reviews"), F.sum("total_score").alias("total_score"))


def start_hourly_stream(archive: DataFrame, root: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Merge a stream of archive rows into the table at ``root``; a table belongs to one checkpoint."""
    use_utc(archive.sparkSession)

    def merge(batch: DataFrame, batch_id: int) -> None:
        write_batch(partial_stats(batch), root, batch_id)

    return with_trigger(archive.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint), trigger).start()


def merge_batches(spark: SparkSession, root: str) -> None:
    """Put the partial sums of finished batches together, to keep reads short; readers see the same table throughout."""
    merge_finished(spark, root, PARTIAL_SCHEMA, merged)


def read_hourly_stats(spark: SparkSession, root: str) -> DataFrame:
    """``date, url, num_reviews, total_score, avg_score`` over every archive file merged so far."""
    use_utc(spark)
    rows = merged(read_slots(spark, root, PARTIAL_SCHEMA, "batch bigint"))
    return rows.select("date", "url", "num_reviews", "total_score", (F.col("total_score") / F.col("num_reviews")).alias("avg_score"))
