"""Streaming queries over a tables folder: each table is read as a file stream.

Each call processes everything available with an available-now trigger into
a fresh run folder under the session's checkpoint folder, then reads the
committed output back. A second run on the same checkpoint adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.plans.logs import read_registry, registry_names
from rivulet.session import new_run_dir, use_utc
from rivulet.sources.tables import stream_table
from rivulet.streaming import compaction as SC
from rivulet.streaming import hourly as SH
from rivulet.streaming import logs as SL
from rivulet.streaming import reviews as SR
from rivulet.streaming import silence as SS
from rivulet.streaming import words as SW


def streaming_reviews(spark: SparkSession, tables_dir: str, window_seconds: int = 300,
                      delay: str = "30 minutes") -> DataFrame:
    """Per-URL window statistics from the message stream (archive and quarantine written alongside)."""
    use_utc(spark)
    paths = SR.ReviewStreamPaths.under(new_run_dir(spark, "streaming_reviews"))
    SR.run_review_stream(stream_table(spark, tables_dir, "review_messages"), paths,
                         window_seconds=window_seconds, delay=delay)
    return SR.read_stats(spark, paths.stats)


def review_archive_stream(spark: SparkSession, tables_dir: str, archive_seconds: int = 900,
                          delay: str = "30 minutes") -> DataFrame:
    """Every valid review once, archived to ``day=/hhmm=`` window folders, read back."""
    use_utc(spark)
    paths = SR.ReviewStreamPaths.under(new_run_dir(spark, "review_archive_stream"))
    SR.run_review_stream(stream_table(spark, tables_dir, "review_messages"), paths,
                         archive_seconds=archive_seconds, delay=delay, stats=False)
    return SR.read_archive(spark, paths.archive)


def compacted_archive_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid review once, archived by the stream in small files that a second stream merges into large ones."""
    use_utc(spark)
    root = new_run_dir(spark, "compacted_archive_stream")
    paths = SR.ReviewStreamPaths.under(root)
    SR.run_review_stream(stream_table(spark, tables_dir, "review_messages"), paths, stats=False)
    SL.run(SC.start_compaction(spark, paths, f"{root}/merged", f"{root}/_merging"))
    return SR.each_once(SC.stored_rows(spark, paths, f"{root}/merged"))


def load_review_tables(spark: SparkSession, tables_dir: str, window_table: str = "review_window_stats",
                       hourly_table: str = "review_hourly_stats") -> DataFrame:
    """Archive, window table and hourly table loaded from the message stream; the hourly one read back by name."""
    root = new_run_dir(spark, "load_review_tables")
    SR.run_load_tables(stream_table(spark, tables_dir, "review_messages"), root, window_table, hourly_table)
    return spark.table(hourly_table)


def streaming_hourly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly per-URL table merged from archive files as they arrive; no file is read twice."""
    use_utc(spark)
    root = new_run_dir(spark, "streaming_hourly_stats")
    SL.run(SH.start_hourly_stream(stream_table(spark, tables_dir, "review_archive"), f"{root}/table", f"{root}/_checkpoint"))
    return SH.read_hourly_stats(spark, f"{root}/table")


def url_silence_alerts(spark: SparkSession, tables_dir: str, limit: int = 1800) -> DataFrame:
    """URLs whose reviews stopped coming for more than ``limit`` seconds, as told by the alert stream."""
    root = new_run_dir(spark, "url_silence_alerts")
    SL.run(SS.start_silence_alerts(stream_table(spark, tables_dir, "review_messages"), root, f"{root}/_checkpoint", limit))
    return SS.read_alerts(spark, root)


def streaming_categorize_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registry kept current from the log stream, seeded with the existing names."""
    use_utc(spark)
    root = new_run_dir(spark, "streaming_categorize_logs")
    q = SL.start_registry_stream(stream_table(spark, tables_dir, "log_lines"), f"{root}/registry",
                                 f"{root}/_checkpoint", existing=registry_names(spark, tables_dir))
    SL.run(q)
    return read_registry(spark, f"{root}/registry")


def streaming_split_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered services' lines routed into per-service folders as they arrive, read back."""
    use_utc(spark)
    root = new_run_dir(spark, "streaming_split_logs")
    q = SL.start_split_stream(stream_table(spark, tables_dir, "log_lines"), registry_names(spark, tables_dir),
                              f"{root}/out", f"{root}/_checkpoint")
    SL.run(q)
    return SL.read_split(spark, f"{root}/out")


def streaming_log_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running per-hour counts of categorized, uncategorized and unparseable lines from the log stream."""
    use_utc(spark)
    root = new_run_dir(spark, "streaming_log_status_counts")
    q = SL.start_status_count_stream(stream_table(spark, tables_dir, "log_lines"), f"{root}/results",
                                     f"{root}/_checkpoint")
    SL.run(q)
    return SL.read_status_counts(spark, f"{root}/results")


def streaming_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts kept current from the text stream; the final table equals the batch word count."""
    use_utc(spark)
    root = new_run_dir(spark, "streaming_word_count")
    q = SW.start_word_count_stream(stream_table(spark, tables_dir, "text_lines"), f"{root}/results",
                                   f"{root}/_checkpoint")
    SL.run(q)
    return SW.read_word_counts(spark, f"{root}/results")
