"""Review-message operators: decode, validate, de-duplicate, and window statistics.

Messages carry ``message_id, publish_time, payload``. Redeliveries share the
message id (and are copies), so each id counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions import reviews as R
from rivulet.functions.time import day_label, hhmm_label, hour_start, seconds_between
from rivulet.operators.order import newest_before, numbered


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add ``reason`` (null for a valid review) and the typed ``url, score, post_time``.

    The decoded fields come out of ``inline`` (a generator), so a later
    filter on ``reason`` runs on its output instead of being pushed below it
    and parsing the payload again.
    """
    return messages.select("*", F.inline(F.array(R.decoded_review(F.col("payload")))))


def valid_reviews(decoded: DataFrame) -> DataFrame:
    """Valid messages as ``message_id, publish_time, url, score, post_time`` (copies kept)."""
    return decoded.where(F.col("reason").isNull()).select("message_id", "publish_time", "url", "score", "post_time")


def once_per_message(df: DataFrame) -> DataFrame:
    """One row per ``message_id``.

    Rows sharing a message id are copies of one delivery, so removing repeated
    rows leaves one per id; as a distinct on all columns this is a hash
    aggregate that combines copies map-side, with no sort. Validation runs
    first, so only the small typed columns cross the shuffle, not the payloads.
    """
    return df.distinct()


def rejected(decoded: DataFrame) -> DataFrame:
    """Invalid messages, once per id: ``message_id, publish_time, payload, reason``."""
    return once_per_message(
        decoded.where(F.col("reason").isNotNull()).select("message_id", "publish_time", "payload", "reason"))


def recovered(rejects: DataFrame) -> DataFrame:
    """Rejected messages that do hold a review, with numbers sent as text: ``message_id, publish_time, url, score, post_time``."""
    found = rejects.where(F.col("reason") == R.WRONG_TYPE).select(
        "message_id", "publish_time", F.inline(F.array(R.recovered_review(F.col("payload")))))
    return once_per_message(found.where("url IS NOT NULL"))


def archive_folder(publish_time: Column, seconds: int) -> list[Column]:
    """``day`` and ``hhmm`` of the archive window that a publish time falls in."""
    start = F.window(publish_time, f"{seconds} seconds").start
    return [day_label(start).alias("day"), hhmm_label(start).alias("hhmm")]


def redelivered(messages: DataFrame) -> DataFrame:
    """Ids delivered more than once, with their publish time and delivery count."""
    return (
        messages.groupBy("message_id")
        .agg(F.min("publish_time").alias("publish_time"), F.count("*").alias("deliveries"))
        .where(F.col("deliveries") >= 2)
    )


def delivery_lag(reviews: DataFrame, late_after_s: float = 60.0) -> DataFrame:
    """Per UTC hour of publish time: messages, mean and largest lag, and lags above a limit."""
    # Numbers, not timestamps: a post time may be any long.
    micros = F.unix_micros("publish_time").cast("decimal(38,0)") - F.col("post_time").cast("decimal(20,0)") * 1000
    lag = micros.cast("double") / F.lit(1_000_000.0)
    return (
        reviews.select(hour_start(F.col("publish_time")).alias("hour"), lag.alias("lag"))
        .groupBy("hour")
        .agg(
            F.count("*").alias("num_messages"),
            F.avg("lag").alias("avg_lag_s"),
            F.max("lag").alias("max_lag_s"),
            F.count_if(F.col("lag") > F.lit(late_after_s)).alias("num_late"),
        )
    )


def window_stats(reviews: DataFrame, event_time: Column, seconds: int, processing_time: Column | None = None) -> DataFrame:
    """Per-URL count and mean score in epoch-aligned tumbling windows of event time.

    With ``processing_time`` (a timestamp column) the earliest and latest are
    added as ``first_date`` and ``last_date``. The same code runs in batch and
    on a stream.
    """
    aggs = [F.count("*").alias("num_reviews"), F.avg("score").alias("score")]
    if processing_time is not None:
        aggs += [F.min("_pt").alias("first_date"), F.max("_pt").alias("last_date")]
    cols = [F.window(event_time, f"{seconds} seconds").alias("_w"), F.col("url"), F.col("score")]
    if processing_time is not None:
        cols.append(processing_time.alias("_pt"))
    grouped = reviews.select(*cols).groupBy("_w", "url").agg(*aggs)
    out = [F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), "url", "num_reviews", "score"]
    if processing_time is not None:
        out += ["first_date", "last_date"]
    return grouped.select(*out)


def reason_counts(rejects: DataFrame) -> DataFrame:
    """``reason, num_messages`` over rejected messages (one per id)."""
    return rejects.groupBy("reason").agg(F.count("*").alias("num_messages"))


def arrival_lateness(messages: DataFrame, block_rows: int = 100_000) -> DataFrame:
    """How far behind the newest publish time seen so far each delivery arrives.

    Arrival order is file order, then row order within a file
    (``_metadata.file_path``, ``_metadata.row_index``). A delivery's lateness
    is the largest publish time among earlier deliveries minus its own (zero
    when none is later): the watermark delay a stream needs so the delivery
    is not dropped when each row is its own micro-batch.

    The running maximum is a parallel prefix: rows are cut into blocks of
    ``block_rows`` consecutive rows; a window inside each block (bounded
    size) gives the running maximum within the block, and a window over the
    per-block maxima (one row per block) gives everything before the block.
    Returns ``publish_time, lateness_s`` per delivery.
    """
    rows = messages.select(
        "publish_time",
        F.col("_metadata.file_path").alias("_f"),
        F.col("_metadata.row_index").alias("_i"),
    ).withColumn("_b", F.floor(F.col("_i") / F.lit(block_rows)))
    before = Window.unboundedPreceding
    blocks = rows.groupBy("_f", "_b").agg(F.max("publish_time").alias("_bm"))
    prior = blocks.select(
        "_f", "_b", F.max("_bm").over(Window.orderBy("_f", "_b").rowsBetween(before, -1)).alias("_pm"))
    within = Window.partitionBy("_f", "_b").orderBy("_i").rowsBetween(before, -1)
    seen = rows.withColumn("_wm", F.max("publish_time").over(within)).join(prior, ["_f", "_b"])
    newest = F.greatest(F.col("_wm"), F.col("_pm"))
    lateness = F.when(newest > F.col("publish_time"), seconds_between(newest, F.col("publish_time"))).otherwise(0.0)
    return seen.select("publish_time", lateness.alias("lateness_s"))


def lateness_by_hour(lateness: DataFrame) -> DataFrame:
    """Per UTC hour of publish time: deliveries, deliveries behind the newest seen, largest lateness."""
    return lateness.groupBy(hour_start(F.col("publish_time")).alias("hour")).agg(
        F.count("*").alias("num_deliveries"),
        F.count_if(F.col("lateness_s") > 0).alias("num_out_of_order"),
        F.max("lateness_s").alias("max_lateness_s"),
    )


def late_drops(deliveries: DataFrame, messages: DataFrame, batch_size: int, delays: list[int], window_seconds: int) -> DataFrame:
    """Valid reviews that window statistics would lose as late, by window and watermark delay in seconds.

    Replays a stream that takes ``batch_size`` deliveries at a time, in order of ``delivered_at`` and
    ``delivery_id``. A batch's watermark is the newest publish time in the batches before it, minus the
    delay. A review is lost if its window ended by the watermark of the batch that first
    delivers it. Only windows with losses are returned: ``window_start, delay_s, num_messages,
    num_dropped``. Deliveries of unknown messages fill batches and do nothing else.
    """
    known = once_per_message(decode_messages(messages).select(
        "message_id", "publish_time", F.col("reason").isNull().alias("valid")))
    taken = numbered(deliveries.select("message_id", "delivered_at", "delivery_id"), ["delivered_at", "delivery_id"])
    taken = taken.select("message_id", F.floor(F.col("number") / batch_size).alias("batch")).join(known, "message_id", "left")
    batches = newest_before(taken.groupBy("batch").agg(F.max("publish_time").alias("publish_time")), "batch", "publish_time")

    first = taken.where("valid").groupBy("message_id", "publish_time").agg(F.min("batch").alias("batch"))
    window = F.window("publish_time", f"{window_seconds} seconds")
    first = first.select("batch", window.alias("window")).join(batches.select("batch", "newest"), "batch")
    late = [F.count_if(F.col("window.end") <= F.col("newest") - F.make_dt_interval(secs=F.lit(d))) for d in delays]
    losses = [F.struct(F.lit(d).cast("long").alias("delay_s"), n.alias("num_dropped")) for d, n in zip(delays, late)]
    counted = first.groupBy("window").agg(F.count("*").alias("num_messages"), F.array(*losses).alias("losses"))
    counted = counted.select(F.col("window.start").alias("window_start"), "num_messages", F.inline("losses"))
    return counted.where("num_dropped > 0").select("window_start", "delay_s", "num_messages", "num_dropped")
