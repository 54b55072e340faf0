"""Log-line operators: classification, routing, per-service summaries and checks.

Input frames carry ``file_path``, ``line_no`` and ``value`` (the raw line).
:func:`classify_lines` adds ``line`` (without one trailing carriage return),
``status`` and ``category``; the other operators take its output.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions import logs as L
from rivulet.functions.time import path_hour_start, seconds_between


def classify_lines(lines: DataFrame, label_key: str = L.SERVICE_LABEL, with_reason: bool = False,
                   extra: tuple[str, ...] = ()) -> DataFrame:
    """Add ``line``, ``status`` and ``category`` (and ``reason``) to every log line. Map-only: no shuffle.

    The classification is emitted through ``inline`` (a generator), so later
    filters on ``status`` run on its output instead of being pushed below it
    and re-evaluating the parse.
    """
    with_line = lines.withColumn("line", L.strip_one_cr(F.col("value")))
    return with_line.select("*", F.inline(F.array(L.classification(F.col("line"), label_key, with_reason, extra))))


def entries(classified: DataFrame) -> DataFrame:
    """One row per line: ``file_path, line_no, status, category``."""
    return classified.select("file_path", "line_no", "status", "category")


def categorized(classified: DataFrame) -> DataFrame:
    """Only the lines classified ``categorized``."""
    return classified.where(F.col("status") == L.CATEGORIZED)


def distinct_categories(classified: DataFrame) -> DataFrame:
    """Distinct service names of categorized lines (exact comparison).

    Aggregates partially on the map side, so only distinct names per task
    cross the shuffle even when one service writes most of the lines.
    """
    return categorized(classified).select("category").distinct()


def status_counts(classified: DataFrame) -> DataFrame:
    """Exactly three rows ``(status, num_lines)``, zero for a status with no line.

    One global aggregate (partial per task, then a single merge), unpivoted.
    """
    counts = classified.agg(*[F.count_if(F.col("status") == s).alias(s) for s in L.STATUSES])
    return counts.select(
        F.explode(F.array(*[F.struct(F.lit(s).alias("status"), F.col(s).alias("num_lines")) for s in L.STATUSES]))
        .alias("s")
    ).select("s.status", "s.num_lines")


def _could_be_regenerated_json(category: str) -> bool:
    """Whether a category could be the regenerated text of a non-string JSON value."""
    if category[:1] in ("{", "["):
        return True
    try:
        json.loads(category)
        return True
    except ValueError:
        return False


def filter_category(lines: DataFrame, category: str, label_key: str = L.SERVICE_LABEL) -> DataFrame:
    """Lines of one service, verbatim (without one trailing carriage return).

    A line with no backslash holds its service name literally, so lines that
    contain neither the name nor a backslash are dropped before parsing; the
    shortcut is skipped for names that could be regenerated JSON (``7``, ``{...}``).
    """
    source = lines
    if not _could_be_regenerated_json(category):
        source = lines.where(F.col("value").contains(category) | F.col("value").contains("\\"))
    return (
        categorized(classify_lines(source, label_key))
        .where(F.col("category") == F.lit(category))
        .select("file_path", "line_no", F.col("line").alias("value"))
    )


def uncategorized_lines(classified: DataFrame) -> DataFrame:
    """Lines without a service name, without one trailing carriage return."""
    return classified.where(F.col("status") == L.UNCATEGORIZED).select(
        "file_path", "line_no", F.col("line").alias("value"))


def parse_error_lines(classified: DataFrame) -> DataFrame:
    """Unparseable lines exactly as stored (carriage returns and blank lines included)."""
    return classified.where(F.col("status") == L.PARSE_ERROR).select("file_path", "line_no", "value")


def categories_by_hour(classified: DataFrame) -> DataFrame:
    """``hour, category, num_lines`` for every hour of receipt (from the file path)."""
    return (
        categorized(classified)
        .groupBy(L.hour_of_path(F.col("file_path")).alias("hour"), "category")
        .agg(F.count("*").alias("num_lines"))
    )


def category_line_counts(classified: DataFrame) -> DataFrame:
    """``category, num_lines, first_file`` over categorized lines."""
    return categorized(classified).groupBy("category").agg(
        F.count("*").alias("num_lines"), F.min("file_path").alias("first_file"))


def missing_reasons(classified: DataFrame) -> DataFrame:
    """``reason, num_lines`` for uncategorized lines (needs ``classify_lines(with_reason=True)``)."""
    return (
        classified.where(F.col("status") == L.UNCATEGORIZED)
        .groupBy("reason").agg(F.count("*").alias("num_lines"))
    )


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Texts stored on two or more lines of the same file.

    Texts are shuffled once, after copies are merged within each task.
    """
    return (
        lines.groupBy("file_path", "value")
        .agg(F.count("*").alias("occurrences"), F.min("line_no").alias("first_line_no"))
        .where(F.col("occurrences") >= 2)
    )


# Unicode white space, including the separators U+001C..U+001F.
_EDGE_SPACE = r"(?U)^[\s\x{1C}-\x{1F}]+|[\s\x{1C}-\x{1F}]+$"


def fold_name(name: Column) -> Column:
    """Service name without surrounding white space, lower-cased by Unicode rules."""
    return F.lower(F.regexp_replace(name, _EDGE_SPACE, ""))


def case_conflicts(classified: DataFrame) -> DataFrame:
    """Categories whose folded form is shared by another distinct category.

    Runs on per-category counts (one row per service), so the window over the
    folded name sees a small frame.
    """
    per_category = categorized(classified).groupBy("category").agg(F.count("*").alias("num_lines"))
    folded = per_category.withColumn("folded", fold_name(F.col("category")))
    shared = F.count("*").over(Window.partitionBy("folded"))
    return folded.withColumn("_n", shared).where(F.col("_n") >= 2).select("category", "folded", "num_lines")


SAMPLE_PARTS = 256


def sample_per_category(classified: DataFrame, k: int = 20, seed: int = 0) -> DataFrame:
    """``min(k, n)`` distinct lines per category, each line equally likely.

    Every line gets a pseudo-random key from ``(seed, file_path, line_no)``,
    so the sample does not depend on partitioning. The ``k`` smallest keys are
    kept per category and part of the key range first, then per category:
    however many tasks send lines of a hot service, no task ranks them all.
    """
    if k < 0:
        raise ValueError("k must be non-negative")
    key = F.xxhash64(F.lit(seed).cast("bigint"), F.col("file_path"), F.col("line_no"))
    order = ["_r", "file_path", "line_no"]
    part = Window.partitionBy("category", F.pmod("_r", F.lit(SAMPLE_PARTS))).orderBy(*order)
    return (
        categorized(classified)
        .select("category", "file_path", "line_no", F.col("line").alias("value"), key.alias("_r"))
        .withColumn("_rank", F.row_number().over(part))
        .where(F.col("_rank") <= k)
        .withColumn("_rank", F.row_number().over(Window.partitionBy("category").orderBy(*order)))
        .where(F.col("_rank") <= k)
        .select("category", "file_path", "line_no", "value")
    )


def late_entries(lines: DataFrame) -> DataFrame:
    """Per file, entries received after their own hour and the largest delay in seconds."""
    start = path_hour_start(L.hour_of_path(F.col("file_path")))
    with_ts = (
        lines.select("file_path", start.alias("start"), F.inline(F.array(L.entry_time(L.strip_one_cr(F.col("value"))))))
        .where(F.col("ts").isNotNull())
    )
    late = F.col("ts") < F.col("start")
    return with_ts.groupBy("file_path").agg(
        F.count("*").alias("num_entries"),
        F.count_if(late).alias("num_late"),
        F.max(F.when(late, seconds_between(F.col("start"), F.col("ts")))).alias("max_delay_s"),
    )


def severity_counts(classified: DataFrame) -> DataFrame:
    """``category, hour, severity, num_lines`` (needs ``classify_lines(extra=("severity",))``)."""
    return (
        categorized(classified)
        .groupBy("category", L.hour_of_path(F.col("file_path")).alias("hour"), "severity")
        .agg(F.count("*").alias("num_lines"))
    )


def file_inventory(classified: DataFrame) -> DataFrame:
    """Per exported log file: lines by status, distinct services and the line-number range."""
    return classified.groupBy("file_path").agg(
        F.count("*").alias("num_lines"),
        F.count_if(F.col("status") == L.CATEGORIZED).alias("num_categorized"),
        F.count_if(F.col("status") == L.UNCATEGORIZED).alias("num_uncategorized"),
        F.count_if(F.col("status") == L.PARSE_ERROR).alias("num_parse_errors"),
        F.count_distinct("category").alias("num_services"),
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
    )


def service_health(classified: DataFrame) -> DataFrame:
    """Per service and hour of receipt: requests, server errors, and the exact median and 95th percentile of latency.

    Requests are counted by latency before they are ordered, so a busy service's requests are never
    brought together: a percentile is the first latency whose running count reaches its share.
    """
    requests = categorized(classified).select(
        "category", L.hour_of_path(F.col("file_path")).alias("hour"), F.inline(F.array(L.request(F.col("line")))))
    requests = requests.where("latency IS NOT NULL")
    counted = requests.groupBy("category", "hour", "latency").agg(
        F.count("*").alias("held"), F.count_if(F.col("status").between(500, 599)).alias("errors"))
    group = Window.partitionBy("category", "hour")
    counted = counted.select(
        "*", F.sum("held").over(group.orderBy("latency").rowsBetween(Window.unboundedPreceding, 0)).alias("reached"),
        F.sum("held").over(group).alias("total"))

    def percentile(share: int) -> Column:
        return F.min(F.when(F.col("reached") * 100 >= F.col("total") * share, F.col("latency"))).alias(f"p{share}_ms")

    return counted.groupBy("category", "hour").agg(
        F.sum("held").alias("num_requests"), F.sum("errors").alias("num_errors"), percentile(50), percentile(95))


def error_groups(classified: DataFrame) -> DataFrame:
    """Each service's error entries by message, numbers and ids aside: lines, first and last hour of receipt.

    ``classified`` has the entry's ``severity``.
    """
    errors = categorized(classified).where(F.col("severity").isin(*L.ERROR_SEVERITIES))
    errors = errors.select("category", L.hour_of_path(F.col("file_path")).alias("hour"), L.entry_message(F.col("line")).alias("message"))
    errors = errors.where("message IS NOT NULL").groupBy("category", L.error_group(F.col("message")).alias("error_group"))
    return errors.agg(F.count("*").alias("num_lines"), F.min("hour").alias("first_hour"), F.max("hour").alias("last_hour"))
