"""The streaming review job: every message is parsed once and feeds archive, quarantine and statistics.

Two queries run on the message stream (``message_id, publish_time, payload``), each with its own
checkpoint:

* intake parses each message and writes it to one sink: valid reviews below ``outcome=archived``, in
  ``day=/hhmm=`` folders of their 900-second window, with files by volume; the others below
  ``outcome=rejected``, with the reason. A micro-batch appears in both at once or not at all.
* statistics reads what intake has committed: reviews, each message id once, are counted per URL in
  tumbling windows of publish time, and a window is appended once it closes.

Event time is the broker's publish time. Only the statistics have a watermark: its delay bounds how
late a review may be counted, and their de-duplication state. Archive and quarantine keep no state
and lose no message, however late; redelivered copies are removed when they are read.

A watermark moves with the messages, so the last windows of a stream that falls silent would stay
open. Heartbeats close them: while intake is idle, all that was published has been read, and the time
of the heartbeat counts as the newest publish time (see :class:`Heartbeats`).
"""

from __future__ import annotations

import time
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from rivulet.operators import reviews as R
from rivulet.operators.archive import hourly_stats
from rivulet.schemas import ARCHIVE_OUTPUT
from rivulet.session import use_utc
from rivulet.sources import fs
from rivulet.sources.archive import scan_archive
from rivulet.sources.versions import publish_view, write_slots
from rivulet.streaming.common import wait, with_trigger

STATS_SCHEMA = ("window_start timestamp, window_end timestamp, url string, num_reviews bigint, "
                "score double, first_date timestamp, last_date timestamp")
INTAKE_SCHEMA = ("message_id bigint, publish_time timestamp, url string, score double, post_time bigint, "
                 "processing_time bigint, payload binary, reason string, outcome string, day string, hhmm string")
HEARTBEAT_SCHEMA = "publish_time timestamp"


@dataclass
class ReviewStreamPaths:
    """Output and checkpoint folders of the streaming review job."""

    stats: str
    messages: str
    heartbeats: str
    checkpoints: str

    @classmethod
    def under(cls, root: str) -> "ReviewStreamPaths":
        return cls(f"{root}/stats", f"{root}/messages", f"{root}/heartbeats", f"{root}/_checkpoints")

    @property
    def archive(self) -> str:
        return f"{self.messages}/outcome=archived"

    @property
    def quarantine(self) -> str:
        return f"{self.messages}/outcome=rejected"


def job_clock_seconds():
    """The job's clock in whole seconds (fixed per micro-batch)."""
    return F.unix_seconds(F.current_timestamp())


def intake_frame(messages: DataFrame, archive_seconds: int, shards: int | None = None) -> DataFrame:
    """Parsed messages with the folder each belongs in, spread over the tasks that write them.

    A window goes to as many tasks as its measured size needs (Spark's advisory partition size), or
    to ``shards`` if given.
    Only rejected messages keep their payload. They are few, so a day's share a folder.
    """
    day, hhmm = R.archive_folder(F.col("publish_time"), archive_seconds)
    valid = F.col("reason").isNull()
    rows = R.decode_messages(messages).select(
        "message_id", "publish_time", "url", "score", "post_time", job_clock_seconds().alias("processing_time"),
        F.when(~valid, F.col("payload")).alias("payload"), "reason",
        F.when(valid, "archived").otherwise("rejected").alias("outcome"),
        day, F.when(valid, hhmm).otherwise("all").alias("hhmm"))
    folder = ["outcome", "day", "hhmm"]
    if shards is None:
        return rows.hint("rebalance", *[F.col(c) for c in folder])
    return rows.repartition(*folder, F.pmod(F.xxhash64("message_id"), F.lit(shards)))


def stats_frame(reviews: DataFrame, heartbeats: DataFrame, window_seconds: int, delay: str) -> DataFrame:
    """Window statistics of archived reviews, each message id once; heartbeats only move the watermark."""
    reviews = reviews.select("message_id", "publish_time", "url", "score", "processing_time")
    rows = reviews.unionByName(heartbeats, allowMissingColumns=True).withWatermark("publish_time", delay)
    rows = rows.dropDuplicates(["message_id", "publish_time"]).where("message_id IS NOT NULL")
    return R.window_stats(rows, F.col("publish_time"), window_seconds, processing_time=F.timestamp_seconds("processing_time"))


def add_heartbeat(spark: SparkSession, paths: ReviewStreamPaths, at: datetime) -> None:
    """Record that every message published before ``at`` has been taken in."""
    spark.createDataFrame([(at,)], HEARTBEAT_SCHEMA).coalesce(1).write.mode("append").parquet(paths.heartbeats)


class Heartbeats(StreamingQueryListener):
    """Adds a heartbeat whenever the intake query has been idle, at most once every ``interval`` seconds.

    A job that works off a backlog is not idle, so no heartbeat runs ahead of messages still to be read.
    """

    def __init__(self, spark: SparkSession, paths: ReviewStreamPaths, intake: StreamingQuery, interval: float = 60.0):
        self.spark, self.paths, self.intake, self.interval = spark, paths, intake.id, interval
        self.last = time.monotonic()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        if str(event.id) == str(self.intake) and time.monotonic() - self.last >= self.interval:
            self.last = time.monotonic()
            add_heartbeat(self.spark, self.paths, datetime.fromisoformat(event.timestamp.replace("Z", "+00:00")))

    def onQueryTerminated(self, event) -> None:
        if str(event.id) == str(self.intake):
            self.spark.streams.removeListener(self)


def start_review_stream(
    messages: DataFrame,
    paths: ReviewStreamPaths,
    window_seconds: int = 300,
    archive_seconds: int = 900,
    delay: str = "30 minutes",
    shards: int | None = None,
    max_records_per_file: int = 5_000_000,
    trigger: str | None = None,
    stats: bool = True,
    heartbeat_seconds: float = 60.0,
) -> list[StreamingQuery]:
    """Start intake and statistics on a message stream.

    A busy window is cut into more files than a quiet one, by its size in each micro-batch, unless
    ``shards`` fixes their number. A file holds at most ``max_records_per_file`` rows. With an available-now trigger the statistics start when intake has read everything,
    and there are no heartbeats.
    """
    spark = messages.sparkSession
    use_utc(spark)
    w = (intake_frame(messages, archive_seconds, shards).writeStream.outputMode("append")
         .format("parquet").partitionBy("outcome", "day", "hhmm")
         .option("maxRecordsPerFile", str(max_records_per_file))
         .option("path", paths.messages).option("checkpointLocation", f"{paths.checkpoints}/intake"))
    started = [with_trigger(w, trigger).start()]
    if trigger in (None, "available_now"):
        wait(*started)
    elif stats:
        spark.streams.addListener(Heartbeats(spark, paths, started[0], heartbeat_seconds))
    if stats:
        if not fs.exists(spark, paths.heartbeats):
            add_heartbeat(spark, paths, datetime.fromtimestamp(0, timezone.utc))
        archived = spark.readStream.schema(INTAKE_SCHEMA).parquet(paths.messages).where("outcome = 'archived'")
        beats = spark.readStream.schema(HEARTBEAT_SCHEMA).parquet(paths.heartbeats)
        w = (stats_frame(archived, beats, window_seconds, delay).writeStream.outputMode("append").format("parquet")
             .option("path", paths.stats).option("checkpointLocation", f"{paths.checkpoints}/stats"))
        started.append(with_trigger(w, trigger).start())
    return started


def run_review_stream(messages: DataFrame, paths: ReviewStreamPaths, **options) -> None:
    """Process everything available on the stream and stop."""
    wait(*start_review_stream(messages, paths, trigger="available_now", **options))


def read_stats(spark: SparkSession, path: str) -> DataFrame:
    """Window statistics as committed by the stream (the sink's commit log is honoured)."""
    return spark.read.schema(STATS_SCHEMA).parquet(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Archived reviews, each message once, with ``day`` and ``hhmm`` read as strings."""
    return each_once(spark.read.schema(ARCHIVE_OUTPUT).parquet(path))


def each_once(rows: DataFrame) -> DataFrame:
    """Archived rows without the copies that redeliveries left."""
    return rows.groupBy("message_id", "day", "hhmm", "url", "score", "post_time").agg(
        F.min("processing_time").alias("processing_time"))


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Rejected messages with their reasons, each message once."""
    schema = "message_id bigint, publish_time timestamp, payload binary, reason string"
    return spark.read.schema(schema).parquet(path).distinct()


WINDOW_COLUMNS = ["window_start", "window_end", "url", "num_reviews", "score", "first_date", "last_date"]
HOURLY_COLUMNS = ["date", "url", "num_reviews", "avg_score"]


def run_load_tables(messages: DataFrame, root: str, window_table: str, hourly_table: str, window_seconds: int = 300) -> None:
    """Take in the messages of a stream and bring two named tables up to date: window and hourly statistics.

    Archive and quarantine are those of the streaming job, so later runs read new messages only. Both
    tables are computed from the archive, every window and hour complete, whatever order messages
    came in; a rerun replaces their rows. The names are created on first use.
    """
    spark, paths = messages.sparkSession, ReviewStreamPaths.under(root)
    run_review_stream(messages, paths, stats=False)

    # Copies of a message share all but the time they were parsed at.
    intake = spark.read.schema(INTAKE_SCHEMA).parquet(paths.messages).where("outcome = 'archived'")
    reviews = intake.groupBy("message_id", "publish_time", "url", "score").agg(F.min("processing_time").alias("processing_time"))
    windows = R.window_stats(reviews, F.col("publish_time"), window_seconds, processing_time=F.timestamp_seconds("processing_time"))
    days = windows.withColumn("day", F.to_date("window_start"))
    write_slots(days, f"{root}/{window_table}", days.select("day"), [])
    publish_view(spark, window_table, f"{root}/{window_table}", WINDOW_COLUMNS, "day")

    hours = hourly_stats(scan_archive(spark, paths.archive)).select(*HOURLY_COLUMNS)
    write_slots(hours, f"{root}/{hourly_table}", hours.select("date"), [])
    publish_view(spark, hourly_table, f"{root}/{hourly_table}", HOURLY_COLUMNS, "date")
