"""Operators over the review archive (``archive_day, file_name, url, score, post_time, processing_time``).

Rows with a null URL or score are not reviews and are skipped by the
statistics; repeated rows count each time, as the archive stores them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.reviews import review_message
from rivulet.functions.time import hour_of_millis, hour_slot, hour_start
from rivulet.operators.reviews import window_stats


def scored(archive: DataFrame) -> DataFrame:
    """Archive rows that are reviews: URL and score both present."""
    return archive.where(F.col("url").isNotNull() & F.col("score").isNotNull())


def slot_of(archive_day: Column, post_time: Column) -> Column:
    """A row's hour slot: its archive day at 00:00 UTC plus the UTC hour of its post time.

    The post time's own date is not compared, so a review posted late on one
    day and archived under the next counts in the next day's slot.
    """
    return hour_slot(archive_day, hour_of_millis(post_time))


def in_slots(archive: DataFrame) -> DataFrame:
    """Reviews with the hour slot (``date``) they count in."""
    slot = slot_of(F.col("archive_day"), F.col("post_time"))
    return scored(archive).where(F.col("post_time").isNotNull()).select(slot.alias("date"), "url", "score")


def hourly_stats(archive: DataFrame) -> DataFrame:
    """``date, url, num_reviews, avg_score`` per hour slot and URL (partial then final aggregate)."""
    return (
        in_slots(archive).groupBy("date", "url")
        .agg(F.count("*").alias("num_reviews"), F.avg("score").alias("avg_score"))
    )


def one_hour(archive: DataFrame, day: str, hour: int) -> DataFrame:
    """``url, num_reviews, avg_score, date`` for one archive day and UTC hour of post time."""
    if not isinstance(hour, int) or not 0 <= hour <= 23:
        raise ValueError(f"hour must be an integer from 0 to 23, got {hour!r}")
    rows = scored(archive.where(F.col("archive_day") == F.lit(day))).where(hour_of_millis(F.col("post_time")) == hour)
    return rows.groupBy("url").agg(F.count("*").alias("num_reviews"), F.avg("score").alias("avg_score")).select(
        "url", "num_reviews", "avg_score", hour_slot(F.lit(day), F.lit(hour)).alias("date"))


def totals_and_counts(archive: DataFrame) -> DataFrame:
    """Total score and row count per slot and URL, computed separately and joined by key.

    Both sides are aggregated on the same keys, so the full outer join reuses
    their hash partitioning without another shuffle.
    """
    rows = scored(archive).where(F.col("post_time").isNotNull()).select(
        slot_of(F.col("archive_day"), F.col("post_time")).alias("date"), "url", "score")
    totals = rows.groupBy("date", "url").agg(F.sum("score").alias("total_score"))
    counts = rows.groupBy("date", "url").agg(F.count("*").alias("num_reviews"))
    joined = totals.join(counts, ["date", "url"], "full_outer")
    return joined.select(
        "date", "url", "total_score", "num_reviews",
        (F.col("total_score") / F.col("num_reviews")).alias("avg_score"))


def window_backfill(archive: DataFrame, seconds: int = 300) -> DataFrame:
    """Window statistics rebuilt from the archive, with post time as event time."""
    rows = scored(archive).where(F.col("post_time").isNotNull())
    return window_stats(rows, F.timestamp_millis(F.col("post_time")), seconds,
                        processing_time=F.timestamp_seconds(F.col("processing_time")))


def distinct_rows(archive: DataFrame) -> DataFrame:
    """Archive rows without repeats (two nulls compare equal)."""
    return archive.distinct()


def file_inventory(archive: DataFrame) -> DataFrame:
    """Per archive day and file: rows (all, repeats included), distinct non-null URLs and post-time range."""
    return archive.groupBy("archive_day", "file_name").agg(
        F.count("*").alias("num_rows"),
        F.count_distinct("url").alias("num_urls"),
        F.min("post_time").alias("min_post_time"),
        F.max("post_time").alias("max_post_time"),
    )


def window_start_of_file(archive_day: Column, file_name: Column) -> Column:
    """The archive window a file holds: its day folder plus the ``HHMM`` of ``reviews-HHMM.NN``."""
    hhmm = F.regexp_extract(file_name, r"^reviews-(\d{4})\.", 1)
    return F.when(hhmm != "", F.try_to_timestamp(F.concat(archive_day, hhmm), F.lit("yyyyMMddHHmm")))


def compare_with_messages(archive: DataFrame, sent: DataFrame, seconds: int = 900) -> DataFrame:
    """Windows and URLs where archive and valid messages do not hold the same reviews, with both counts.

    Reviews equal in window, URL, score and post time count once on a side.
    One union is aggregated twice, so neither side is joined.
    """
    review = ["window_start", "url", "score", "post_time"]
    window = F.window("publish_time", f"{seconds} seconds")["start"]
    stored = scored(archive).where(F.col("post_time").isNotNull())
    named = window_start_of_file(F.col("archive_day"), F.col("file_name"))
    both = sent.withColumn("window_start", window).select(*review, F.lit(1).alias("sent"), F.lit(0).alias("kept")).unionByName(
        stored.withColumn("window_start", named).select(*review, F.lit(0).alias("sent"), F.lit(1).alias("kept")))
    each = both.groupBy(*review).agg(F.max("sent").alias("sent"), F.max("kept").alias("kept"))
    return each.groupBy("window_start", "url").agg(
        F.sum("sent").alias("num_sent"),
        F.sum("kept").alias("num_archived"),
        F.count_if(F.col("kept") == 0).alias("num_missing"),
        F.count_if(F.col("sent") == 0).alias("num_unexpected"),
    ).where("num_missing > 0 OR num_unexpected > 0")


def window_gaps(archive: DataFrame, seconds: int = 900) -> DataFrame:
    """Expected window starts between the first and last archived window that hold no file.

    The expected starts are generated from the two bounds (their number grows
    with the time span, not with the rows) and anti-joined with the starts
    present.
    """
    starts = archive.select(window_start_of_file(F.col("archive_day"), F.col("file_name")).alias("window_start")) \
        .where(F.col("window_start").isNotNull()).distinct()
    first, last = starts.select(F.min("window_start")).scalar(), starts.select(F.max("window_start")).scalar()
    step = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(seconds))
    expected = archive.sparkSession.range(1).select(F.explode(F.sequence(first, last, step)).alias("window_start"))
    return expected.join(starts, "window_start", "left_anti").select(
        "window_start", F.date_format("window_start", "yyyyMMdd").alias("day"))


def score_histogram(archive: DataFrame) -> DataFrame:
    """Reviews per URL and score value; scores outside the usual range keep their own rows."""
    return scored(archive).groupBy("url", "score").agg(F.count("*").alias("num_reviews"))


def daily_summary(archive: DataFrame) -> DataFrame:
    """Per archive day and URL: review count, mean, lowest and highest score."""
    return scored(archive).groupBy(F.col("archive_day").alias("day"), "url").agg(
        F.count("*").alias("num_reviews"), F.avg("score").alias("avg_score"),
        F.min("score").alias("min_score"), F.max("score").alias("max_score"))


def url_summary(archive: DataFrame) -> DataFrame:
    """Per URL: review count, mean score, and first and last post time (millisecond timestamps)."""
    return scored(archive).groupBy("url").agg(
        F.count("*").alias("num_reviews"), F.avg("score").alias("avg_score"),
        F.timestamp_millis(F.min("post_time")).alias("first_post"),
        F.timestamp_millis(F.max("post_time")).alias("last_post"))


def score_quantiles(archive: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile per archive day and URL.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    ``1/accuracy``) and always returns a score present in the group.
    """
    q = F.percentile_approx("score", F.array(F.lit(0.5), F.lit(0.9)), accuracy)
    return (
        scored(archive).groupBy(F.col("archive_day").alias("day"), "url")
        .agg(F.count("*").alias("num_reviews"), q.alias("_q"))
        .select("day", "url", "num_reviews", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def day_mismatch(archive: DataFrame) -> DataFrame:
    """Rows stored under a different day folder than the UTC day they were posted."""
    post_day = F.date_format(F.timestamp_millis(F.col("post_time")), "yyyyMMdd")
    return (
        archive.where(F.col("post_time").isNotNull())
        .select("archive_day", post_day.alias("post_day"))
        .where(F.col("archive_day") != F.col("post_day"))
        .groupBy("archive_day", "post_day").agg(F.count("*").alias("num_rows"))
    )


def processing_lag(archive: DataFrame) -> DataFrame:
    """Per UTC hour of processing time: rows, mean and largest lag, and negative lags."""
    lag = F.col("processing_time") - F.col("post_time") / F.lit(1000.0)
    return (
        archive.where(F.col("post_time").isNotNull())
        .select(hour_start(F.timestamp_seconds(F.col("processing_time"))).alias("hour"), lag.alias("lag"))
        .groupBy("hour")
        .agg(F.count("*").alias("num_reviews"), F.avg("lag").alias("avg_lag_s"),
             F.max("lag").alias("max_lag_s"), F.count_if(F.col("lag") < 0).alias("num_negative"))
    )


def as_messages(archive: DataFrame) -> DataFrame:
    """Each complete archive row as a UTF-8 JSON review message (``payload``)."""
    rows = archive.where(F.col("url").isNotNull() & F.col("score").isNotNull() & F.col("post_time").isNotNull())
    return rows.select(review_message(F.col("url"), F.col("score"), F.col("post_time")).alias("payload"))


def top_urls(archive: DataFrame, n: int = 26) -> DataFrame:
    """The ``n`` most frequent non-null URLs (ties by text) with their index ``0..n-1``."""
    ranked = (
        archive.where(F.col("url").isNotNull()).groupBy("url").agg(F.count("*").alias("_c"))
        .orderBy(F.col("_c").desc(), F.col("url")).limit(n)
    )
    return ranked.select("url", (F.row_number().over(Window.orderBy(F.col("_c").desc(), F.col("url"))) - 1).alias("idx"))


def synthetic_reviews(urls: DataFrame, n: int, seed: int, start_ms: int, end_ms: int) -> DataFrame:
    """``n`` reviews with URL, half-step score and post time drawn uniformly and independently.

    Each draw is a 64-bit hash of ``(seed, id, draw)``, so the same
    parameters give identical rows however the job is partitioned. The URL
    list (at most a few dozen rows) is broadcast.
    """
    if end_ms <= start_ms:
        raise ValueError("end must be after start")
    spark = urls.sparkSession
    n_urls = urls.select(F.count("*")).scalar()

    def draw(k: int) -> Column:
        return F.xxhash64(F.lit(seed).cast("bigint"), F.col("id"), F.lit(k))

    gen = spark.range(n).select(
        "id",
        F.when(n_urls > 0, F.pmod(draw(1), F.greatest(n_urls, F.lit(1)))).alias("idx"),
        ((F.pmod(draw(2), F.lit(10)) + 1) / F.lit(2.0)).alias("score"),
        (F.lit(start_ms) + F.pmod(draw(3), F.lit(end_ms - start_ms))).alias("post_time"),
    )
    return gen.join(F.broadcast(urls), "idx").select("id", "url", "score", "post_time")



def compaction_layout(archive: DataFrame, target_bytes: int, row_bytes: int) -> DataFrame:
    """Assign every row a file of its day so that each day is cut into files near ``target_bytes``.

    Per-day row counts (one row per day) give the number of files per day;
    each row then draws its file from a hash of its own values, so files of
    one day get similar sizes and the same input always gives the same layout.
    ``_file`` numbers all files of all days ``0..total-1``.
    """
    per_day = archive.groupBy("archive_day").agg(F.count("*").alias("_rows"))
    files = F.greatest(F.lit(1), F.ceil(F.col("_rows") * F.lit(row_bytes) / F.lit(target_bytes))).cast("bigint")
    first = F.sum("_files").over(Window.orderBy("archive_day").rowsBetween(Window.unboundedPreceding, -1))
    plan = per_day.select("archive_day", files.alias("_files")).withColumn(
        "_first", F.coalesce(first, F.lit(0)).cast("bigint"))
    h = F.xxhash64(*[F.col(c) for c in archive.columns])
    return archive.join(plan, "archive_day").withColumn(
        "_file", F.col("_first") + F.pmod(h, F.col("_files"))).drop("_files", "_first")


def normalized_url(url: Column) -> Column:
    """A URL without surrounding white space or one trailing slash, lower-cased."""
    trimmed = F.regexp_replace(url, r"(?U)^\s+|\s+$", "")
    return F.lower(F.regexp_replace(trimmed, "/$", ""))


def url_variants(archive: DataFrame) -> DataFrame:
    """URL spellings that collapse to the same normalized URL, with the reviews of each spelling.

    Counted per spelling first (one row per distinct URL), so the window over
    the normalized form sees a small frame.
    """
    per_url = scored(archive).groupBy("url").agg(F.count("*").alias("num_reviews"))
    keyed = per_url.withColumn("normalized", normalized_url(F.col("url")))
    shared = F.count("*").over(Window.partitionBy("normalized"))
    return keyed.withColumn("_n", shared).where(F.col("_n") >= 2).select("normalized", "url", "num_reviews")


def score_shifts(archive: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Per archive day and URL, the day's mean score against that of all earlier days.

    ``z`` is their difference over its standard error, from the variance of all scores up to the day;
    null where these are all equal. Reviews are summed up by day first, so the window over a URL's
    days sees one row a day. Squares are taken around the mean of the URL's first day, which keeps
    them exact for scores far from zero, and no row depends on later days.
    """
    days = scored(archive).groupBy("archive_day", "url").agg(
        F.count("*").alias("n"), F.sum("score").alias("total"), F.avg("score").alias("mean"), F.var_pop("score").alias("var"),
        F.min("score").alias("low"), F.max("score").alias("high"))
    order = Window.partitionBy("url").orderBy("archive_day")
    so_far, earlier = (order.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1))
    days = days.withColumn("off", F.col("mean") - F.first("mean").over(so_far))
    days = days.select(
        "archive_day", "url", "n", "mean",
        F.sum("n").over(earlier).alias("m"),
        (F.sum("total").over(earlier) / F.sum("n").over(earlier)).alias("earlier_mean"),
        (F.sum(F.col("n") * (F.col("var") + F.col("off") * F.col("off"))).over(so_far) / F.sum("n").over(so_far)).alias("square"),
        (F.sum(F.col("n") * F.col("off")).over(so_far) / F.sum("n").over(so_far)).alias("shift"),
        (F.min("low").over(so_far) < F.max("high").over(so_far)).alias("varied"),
    ).where("m IS NOT NULL")
    error = F.sqrt((F.col("square") - F.col("shift") * F.col("shift")) * (1 / F.col("n") + 1 / F.col("m")))
    z = F.when(F.col("varied"), F.round(F.try_divide(F.col("mean") - F.col("earlier_mean"), error), 6))
    return days.select(
        F.col("archive_day").alias("day"), "url", F.col("n").alias("num_reviews"), F.col("mean").alias("avg_score"),
        F.col("earlier_mean").alias("earlier_avg_score"), z.alias("z"),
        F.coalesce(F.abs(z) > F.lit(threshold), F.lit(False)).alias("shifted"))
