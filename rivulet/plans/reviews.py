"""Review jobs over the message table, the archive and the hourly table.

``review_messages`` holds broker messages (``message_id, publish_time,
payload``); ``review_archive`` the parsed reviews as archived by the stream;
``url_hourly_stats`` the hourly table loaded so far.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.time import hour_slot, hour_start
from rivulet.operators import archive as A
from rivulet.operators import hourly as H
from rivulet.operators import reviews as R
from rivulet.operators.anomalies import slot_anomalies
from rivulet.schemas import REVIEW_ARCHIVE
from rivulet.session import new_run_dir, use_utc
from rivulet.sources.archive import scan_archive_day
from rivulet.sources.tables import read_table
from rivulet.sources.versions import add_rows, read_rows, read_slots, write_slots

DEFAULT_DAY = "20250306"
DEFAULT_HOUR = 9


def _messages(spark, tables_dir):
    use_utc(spark)
    return read_table(spark, tables_dir, "review_messages")


def _archive(spark, tables_dir):
    use_utc(spark)
    return read_table(spark, tables_dir, "review_archive")


def reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid reviews, one per message id."""
    return R.once_per_message(R.valid_reviews(R.decode_messages(_messages(spark, tables_dir))))


# --- message table ------------------------------------------------------------

def parse_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``message_id, publish_time, url, score, post_time`` for every valid message, once per id."""
    return reviews(spark, tables_dir)


def review_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``message_id, publish_time, payload, reason`` for every invalid message, once per id."""
    return R.rejected(R.decode_messages(_messages(spark, tables_dir)))


def replay_rejected_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews recovered from rejected messages whose numbers were sent as text, archived and read back."""
    root = new_run_dir(spark, "replay_rejected_reviews")
    run_replay_rejects(spark, review_rejects(spark, tables_dir), root)
    return read_replayed(spark, root).select("message_id", "publish_time", "url", "score", "post_time")


def redelivered_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message ids the broker delivered more than once, with their publish time and delivery count."""
    use_utc(spark)
    return R.redelivered(read_table(spark, tables_dir, "review_messages").select("message_id", "publish_time"))


def message_delivery_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour of publish time, the delay between a review's post time and its publish time."""
    return R.delivery_lag(reviews(spark, tables_dir))


def daily_url_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-URL count and mean score in UTC-day tumbling windows of publish time."""
    return R.window_stats(reviews(spark, tables_dir), F.col("publish_time"), 86_400)


def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected messages per reason (each message id once)."""
    return R.reason_counts(review_rejects(spark, tables_dir))


def message_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour of publish time, how far deliveries arrive behind the newest publish time already seen.

    ``max_lateness_s`` over all hours is the smallest watermark delay with
    which the streaming job drops no delivery when the table is read in order.
    """
    use_utc(spark)
    return R.lateness_by_hour(R.arrival_lateness(read_table(spark, tables_dir, "review_messages")))


def late_review_drops(spark: SparkSession, tables_dir: str, batch_size: int = 100,
                      delays: tuple[int, ...] = (0, 300, 1800, 7200), seconds: int = 300) -> DataFrame:
    """Reviews that a stream fed by ``review_deliveries`` would lose as late, per window and watermark delay.

    The smallest delay without a row loses nothing.
    """
    deliveries, messages = read_table(spark, tables_dir, "review_deliveries"), _messages(spark, tables_dir)
    return R.late_drops(deliveries, messages, batch_size, list(delays), seconds)


def window_url_stats(spark: SparkSession, tables_dir: str, seconds: int = 300) -> DataFrame:
    """Per-URL count and mean score in tumbling windows of publish time, over the whole message table.

    The batch counterpart of the streaming statistics: every window is
    complete, including the newest ones a stream holds back.
    """
    return R.window_stats(reviews(spark, tables_dir), F.col("publish_time"), seconds)


def review_rate_anomalies(spark: SparkSession, tables_dir: str, threshold: float = 3.0) -> DataFrame:
    """URL-hours whose review count departs from the URL's usual hourly count."""
    counts = reviews(spark, tables_dir).groupBy("url", hour_start(F.col("publish_time")).alias("hour")) \
        .agg(F.count("*").alias("num_reviews"))
    hours = read_table(spark, tables_dir, "review_messages").select(hour_start(F.col("publish_time")).alias("hour"))
    first, last = hours.select(F.min("hour")).scalar(), hours.select(F.max("hour")).scalar()
    return slot_anomalies(counts, "url", "hour", "num_reviews", first, last, 3600, threshold)


def run_review_rejects(spark: SparkSession, messages: DataFrame, quarantine_dir: str) -> dict[str, int]:
    """Write rejected messages to a quarantine folder (Parquet) and return counts per reason."""
    from rivulet.functions.reviews import REASONS

    obs = Observation("review_rejects")
    rejects = R.rejected(R.decode_messages(messages))
    rejects.observe(obs, *[F.count_if(F.col("reason") == r).alias(r) for r in REASONS]) \
        .write.parquet(quarantine_dir)
    return dict(obs.get)


REPLAYED_SCHEMA = ("message_id bigint, publish_time timestamp, url string, score double, post_time bigint, "
                   "processing_time bigint, day string, hhmm string")


def read_replayed(spark: SparkSession, root: str) -> DataFrame:
    """Recovered reviews with the archive folder (``day``, ``hhmm``) of each; also the record of what was replayed."""
    use_utc(spark)
    return read_rows(spark, root, REPLAYED_SCHEMA)


def run_replay_rejects(spark: SparkSession, rejects: DataFrame, root: str, archive_seconds: int = 900) -> int:
    """Archive what rejected messages can be recovered, each once, and return how many were added.

    ``rejects`` is a quarantine (``message_id, publish_time, payload, reason``) and stays as it is. Reviews
    go to ``day=/hhmm=`` folders of their publish time. Those archived are themselves the record of
    what was replayed, so a run that fails has replayed nothing, and a rerun adds only what is
    missing. One replay at a time may write to ``root``.
    """
    use_utc(spark)
    new = R.recovered(rejects).join(read_replayed(spark, root).select("message_id"), "message_id", "left_anti")
    folder = R.archive_folder(F.col("publish_time"), archive_seconds)
    new = new.select("*", F.unix_seconds(F.current_timestamp()).alias("processing_time"), *folder)
    added = add_rows(new.repartition("day", "hhmm"), root, ["day", "hhmm"])
    return spark.read.schema(REPLAYED_SCHEMA).parquet(added).count()


# --- archive ---------------------------------------------------------------------

def batch_reviews(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY, hour: int = DEFAULT_HOUR) -> DataFrame:
    """One hour's per-URL count and mean score from one archive day."""
    return A.one_hour(_archive(spark, tables_dir), day, hour)


def hourly_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly per-URL statistics for every slot of the archive, in one job."""
    return A.hourly_stats(_archive(spark, tables_dir)).select("date", "url", "num_reviews", "avg_score")


def cogroup_totals_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per slot and URL, total score and count computed separately and joined by key; the mean equals the hourly statistics."""
    return A.totals_and_counts(_archive(spark, tables_dir))


def window_stats_backfill(spark: SparkSession, tables_dir: str, seconds: int = 300) -> DataFrame:
    """The 300-second window statistics rebuilt from the archive (post time as event time) for periods the stream missed."""
    return A.window_backfill(_archive(spark, tables_dir), seconds)


def dedup_review_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive rows without the repeats that redeliveries stored twice."""
    return A.distinct_rows(_archive(spark, tables_dir))


def archive_file_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archive day and file: rows, distinct URLs and post-time range."""
    return A.file_inventory(_archive(spark, tables_dir))


def archive_gaps(spark: SparkSession, tables_dir: str, seconds: int = 900) -> DataFrame:
    """900-second archive windows with no file between the first and last archived window."""
    return A.window_gaps(_archive(spark, tables_dir), seconds)


def url_score_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distribution of review scores per URL over the whole archive."""
    return A.score_histogram(_archive(spark, tables_dir))


def daily_url_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archive day and URL: review count, mean, lowest and highest score."""
    return A.daily_summary(_archive(spark, tables_dir))


def url_score_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per URL over the whole archive: count, mean score, first and last post time."""
    return A.url_summary(_archive(spark, tables_dir))


def url_score_shifts(spark: SparkSession, tables_dir: str, threshold: float = 3.0) -> DataFrame:
    """Days on which a URL's mean score departs from its earlier level, to notice a change in how it is received."""
    return A.score_shifts(_archive(spark, tables_dir), threshold)


def approx_url_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of score per archive day and URL (bounded sketch per group)."""
    return A.score_quantiles(_archive(spark, tables_dir))


def midnight_slot_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived reviews stored under another day than their UTC post day; the hourly jobs count them in the folder's day."""
    return A.day_mismatch(_archive(spark, tables_dir))


def review_processing_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour of processing time, the delay between posting a review and the archive job processing it."""
    return A.processing_lag(_archive(spark, tables_dir))


def url_variant_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spellings of one URL differing by case, surrounding spaces or a trailing slash, with their review counts."""
    return A.url_variants(_archive(spark, tables_dir))


def publish_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive rows back as UTF-8 JSON review messages (``payload``), for replay into a message sink."""
    return A.as_messages(_archive(spark, tables_dir))


def _epoch_ms(iso_day: str) -> int:
    return int(datetime.fromisoformat(iso_day).replace(tzinfo=timezone.utc).timestamp() * 1000)


def generate_reviews(spark: SparkSession, tables_dir: str, n: int = 1_000_000, seed: int = 7,
                     start: str = "2025-03-03", end: str = "2025-03-10") -> DataFrame:
    """Seeded synthetic reviews over the archive's 26 most frequent URLs, for load tests."""
    urls = A.top_urls(_archive(spark, tables_dir), 26)
    return A.synthetic_reviews(urls, n, seed, _epoch_ms(start), _epoch_ms(end))


# --- hourly table ---------------------------------------------------------------

def dedup_hourly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly table without rows that reruns appended twice."""
    use_utc(spark)
    return H.distinct_rows(read_table(spark, tables_dir, "url_hourly_stats"))


def hourly_stats_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded hourly rows compared with a recomputation from the archive: missing, extra, conflicting or different pairs."""
    use_utc(spark)
    slots = A.in_slots(_archive(spark, tables_dir)).select("date")
    return H.reconcile(read_table(spark, tables_dir, "url_hourly_stats"), hourly_backfill(spark, tables_dir), slots)


def hourly_stats_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly table after replacing every slot that the recomputation covers."""
    use_utc(spark)
    return H.upsert(read_table(spark, tables_dir, "url_hourly_stats"), hourly_backfill(spark, tables_dir))


def archive_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive windows and URLs where reviews were lost, or stored without a message."""
    use_utc(spark)
    return A.compare_with_messages(_archive(spark, tables_dir), parse_reviews(spark, tables_dir))


# --- jobs that write ----------------------------------------------------------------

HOURLY_TABLE_SCHEMA = "url string, num_reviews bigint, avg_score double, date timestamp"


def read_hourly_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The hourly table: for every slot, the rows of the newest run that covered it."""
    use_utc(spark)
    return read_slots(spark, table_path, HOURLY_TABLE_SCHEMA, "date timestamp").select(*H.COLUMNS)


def write_slot_versions(spark: SparkSession, table_path: str, rows: DataFrame, covered: DataFrame | None = None) -> str:
    """Replace the slots in ``covered`` (``date``; by default those of ``rows``) at once; creates the table if needed."""
    covered = rows if covered is None else covered
    return write_slots(rows.select(*H.COLUMNS), table_path, covered.select("date"), [])


def run_batch_reviews(spark: SparkSession, archive_root: str, table_path: str, day: str, hour: int,
                      append: bool = False, partitioned: bool = True) -> int:
    """Load one hour's statistics into the hourly table and return the number of rows written.

    Reads only the day's folder: a pruned ``day=<yyyyMMdd>`` partition, or
    with ``partitioned=False`` the ``<yyyyMMdd>/`` folder of suffix-less files. By default the new rows replace the slot's earlier rows, so reruns do
    not duplicate and an hour that has become empty loses its rows;
    ``append=True`` keeps the earlier rows and adds the new ones.
    """
    use_utc(spark)
    archive = scan_archive_day(spark, archive_root, day, partitioned=partitioned)
    rows = A.one_hour(archive, day, hour)
    slot = hour_slot(F.lit(day), F.lit(hour))
    if append:
        earlier = read_hourly_table(spark, table_path).where(F.col("date") == slot)
        rows = earlier.unionByName(rows)
    obs = Observation("batch_reviews")
    write_slot_versions(spark, table_path, rows.observe(obs, F.count("*").alias("rows")), spark.range(1).select(slot.alias("date")))
    return int(obs.get["rows"])


def run_hourly_upsert(spark: SparkSession, table_path: str, new: DataFrame) -> str:
    """Replace every slot that ``new`` covers with a new version; creates the table if needed."""
    use_utc(spark)
    return write_slot_versions(spark, table_path, new)


def run_hourly_backfill(spark: SparkSession, archive: DataFrame, table_path: str) -> str:
    """Write the statistics of every archive slot into the hourly table (new slot versions)."""
    use_utc(spark)
    return write_slot_versions(spark, table_path, A.hourly_stats(archive))


def run_dedup_hourly_table(spark: SparkSession, table_path: str) -> str:
    """Replace every slot of the hourly table with its rows without repeats, as one new version."""
    return write_slot_versions(spark, table_path, H.distinct_rows(read_hourly_table(spark, table_path)))


def run_publish_reviews(spark: SparkSession, archive: DataFrame, output_dir: str) -> None:
    """Write each complete archive row as one JSON message per line (UTF-8 text files).

    Messages never contain a raw line break (JSON escapes it), so every line
    is one message; any message sink can take the ``payload`` column instead.
    """
    A.as_messages(archive).select(F.decode("payload", "UTF-8").alias("value")).write.text(output_dir)


def run_compact_archive(spark: SparkSession, archive: DataFrame, root: str, target_bytes: int = 128 * 1024 * 1024,
                        row_bytes: int = 48) -> str:
    """Replace the days of ``archive`` by ``archive_day=`` folders of files near ``target_bytes``.

    ``row_bytes`` is the expected compressed size of one row. Rows are range
    partitioned on their assigned file, so each task writes about one file.
    Days change over at once, and days not in ``archive`` stay as they are
    (see :func:`read_compacted_archive`). Returns the new version's folder.
    """
    laid_out = A.compaction_layout(archive, target_bytes, row_bytes)
    last = laid_out.select(F.max("_file")).first()[0]
    total = 1 if last is None else int(last) + 1
    return write_slots(laid_out.repartitionByRange(total, "_file").drop("_file"), root,
                       archive.select("archive_day"), ["archive_day"])


def read_compacted_archive(spark: SparkSession, root: str) -> DataFrame:
    """Every day as last rewritten by :func:`run_compact_archive` or :func:`run_dedup_archive`."""
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in REVIEW_ARCHIVE)
    return read_slots(spark, root, columns, "archive_day string").select(*REVIEW_ARCHIVE.fieldNames())


def read_archive_version(spark: SparkSession, version: str) -> DataFrame:
    """Rows of an archive version, ``archive_day`` read back as a string."""
    return spark.read.schema(REVIEW_ARCHIVE).parquet(version).select(*REVIEW_ARCHIVE.fieldNames())


def run_dedup_archive(spark: SparkSession, archive: DataFrame, root: str) -> str:
    """Replace the days of ``archive`` by their rows without repeats; returns the new version's folder."""
    return write_slots(A.distinct_rows(archive).repartition("archive_day", "file_name"), root,
                       archive.select("archive_day"), ["archive_day"])


def compact_review_archive(spark: SparkSession, tables_dir: str, target_bytes: int = 128 * 1024 * 1024) -> DataFrame:
    """The archive rewritten into few large files per day, read back from the published version."""
    root = new_run_dir(spark, "compact_review_archive")
    run_compact_archive(spark, _archive(spark, tables_dir), root, target_bytes)
    return read_compacted_archive(spark, root)
