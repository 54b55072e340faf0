"""Alerts for URLs whose reviews stop coming, raised while the silence lasts and closed when it ends.

What is kept are spells: a URL, a first and a last publish time, with no pause above the limit in
between. Spells may overlap, so messages can arrive late, twice or in any order, and each micro-batch
just adds its own. A silence is a pause between spells, or from a URL's last one to the newest
publish time of all messages.

After every batch the silences are compared with the alerts told so far, and only the changes are
told: an alert is raised, closed, or withdrawn when a late message shows that there was no such
silence. A batch tried again after a failure replaces what its earlier try wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.operators.reviews import decode_messages
from rivulet.session import use_utc
from rivulet.sources.versions import read_slots
from rivulet.streaming.common import merge_finished, with_trigger, write_batch

SPELL_SCHEMA = "url string, first timestamp, last timestamp, batch bigint"
ALERT_SCHEMA = "url string, silent_from timestamp, resumed_at timestamp, withdrawn boolean, batch bigint"
KEY = ["url", "silent_from"]


def _seconds(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


def spells(messages: DataFrame, limit: int) -> DataFrame:
    """``url, first, last`` of valid messages per URL and stretch of ``limit`` seconds; of others under a null URL.

    Two times in one stretch are never more than the limit apart, so a busy URL is summed up before
    the shuffle.
    """
    url = F.when(F.col("reason").isNull(), F.col("url")).alias("url")
    stretch = F.floor(F.unix_micros("publish_time") / F.lit(limit * 1_000_000))
    rows = decode_messages(messages).select(url, "publish_time", stretch.alias("stretch"))
    return rows.groupBy("url", "stretch").agg(F.min("publish_time").alias("first"), F.max("publish_time").alias("last")).drop("stretch")


def joined(found: DataFrame, limit: int) -> DataFrame:
    """The same spells with those not more than ``limit`` seconds apart put together."""
    order = Window.partitionBy("url").orderBy("first", "last")
    before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    rows = found.select("url", "first", "last", (_seconds(before, F.col("first")) > limit).cast("int").alias("new"))
    rows = rows.withColumn("spell", F.sum(F.coalesce("new", F.lit(0))).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return rows.groupBy("url", "spell").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("spell")


def silences(found: DataFrame, limit: int) -> DataFrame:
    """``url, silent_from, resumed_at``: pauses above ``limit`` seconds; ``resumed_at`` is null while one lasts."""
    end = found.select(F.max("last")).scalar()
    rows = joined(found.where("url IS NOT NULL"), limit)
    rows = rows.select("url", F.col("last").alias("silent_from"), F.lead("first").over(Window.partitionBy("url").orderBy("first")).alias("resumed_at"))
    return rows.where(F.col("resumed_at").isNotNull() | (_seconds(F.col("silent_from"), end) > limit))


def newest(alerts: DataFrame) -> DataFrame:
    """What was told last about each silence."""
    last = F.max_by(F.struct("resumed_at", "withdrawn"), "batch").alias("last")
    return alerts.groupBy(*KEY).agg(last).select(*KEY, "last.*")


def changes(found: DataFrame, told: DataFrame) -> DataFrame:
    """What is new in the silences ``found`` against the alerts ``told`` before."""
    told = newest(told).where("NOT withdrawn").select(*KEY, F.struct("resumed_at").alias("told"))
    both = found.select(*KEY, F.struct("resumed_at").alias("found")).join(told, KEY, "full")
    return both.where(~F.col("found").eqNullSafe(F.col("told"))).select(
        *KEY, "found.resumed_at", F.col("found").isNull().alias("withdrawn"))


def _spells(spark: SparkSession, root: str) -> DataFrame:
    return read_slots(spark, f"{root}/spells", SPELL_SCHEMA, "batch bigint")


def _alerts(spark: SparkSession, root: str) -> DataFrame:
    return read_slots(spark, f"{root}/alerts", ALERT_SCHEMA, "batch bigint")


def start_silence_alerts(
    messages: DataFrame, root: str, checkpoint: str, limit: int = 1800, trigger: str | None = None, merge_every: int = 100
) -> StreamingQuery:
    """Keep the alerts at ``root`` current from a message stream; a root belongs to one checkpoint and limit.

    With a processing-time trigger a clock runs beside the messages. In a batch without any message
    all that was published has been read, so its time counts as the newest publish time: alerts are
    raised even if nothing arrives. While a backlog is worked off the clock is ignored.
    """
    spark = messages.sparkSession
    use_utc(spark)
    rows = messages.select("message_id", "publish_time", "payload", F.lit(False).alias("tick"))
    if trigger not in (None, "available_now"):
        clock = spark.readStream.format("rate").option("rowsPerSecond", "1").load()
        ticks = clock.select(F.col("timestamp").alias("publish_time"), F.lit(True).alias("tick"))
        rows = rows.unionByName(ticks, allowMissingColumns=True)

    def step(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if batch_id % merge_every == merge_every - 1:
            merge_finished(session, f"{root}/spells", SPELL_SCHEMA, lambda found: joined(found, limit))
            merge_finished(session, f"{root}/alerts", ALERT_SCHEMA, newest)
        idle = batch.where("NOT tick").isEmpty()
        write_batch(spells(batch.where(F.col("tick") == F.lit(idle)), limit), f"{root}/spells", batch_id)
        told = _alerts(session, root).where(F.col("batch") < batch_id)
        write_batch(changes(silences(_spells(session, root), limit), told), f"{root}/alerts", batch_id)

    return with_trigger(rows.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint), trigger).start()


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """``url, silent_from, resumed_at, silence_s`` of every alert that holds; a silence that lasts is measured to the newest message."""
    use_utc(spark)
    end = _spells(spark, root).select(F.max("last")).scalar()
    held = newest(_alerts(spark, root)).where("NOT withdrawn")
    return held.select(*KEY, "resumed_at", _seconds(F.col("silent_from"), F.coalesce("resumed_at", end)).alias("silence_s"))
