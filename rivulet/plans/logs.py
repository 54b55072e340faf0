"""Log jobs: classify lines, list services, split logs per service, keep the registry.

Queries read ``log_lines`` (``file_path, line_no, value``) and
``category_lists`` (``object_name, body, updated_at``) from a tables folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rivulet.functions import logs as L
from rivulet.functions.text import matches_glob
from rivulet.operators import logs as ops
from rivulet.operators import registry as reg
from rivulet.operators.anomalies import slot_anomalies
from rivulet.session import use_utc
from rivulet.sources import fs
from rivulet.sources.tables import read_table
from rivulet.sources.versions import read_slots, write_slots

DEFAULT_HOUR = "2025/03/06/09"
DEFAULT_CATEGORY = "checkout"


def log_lines(spark: SparkSession, tables_dir: str, files: str | None = None) -> DataFrame:
    """``log_lines``, optionally restricted to files matching a glob over ``file_path``."""
    lines = read_table(spark, tables_dir, "log_lines")
    if files and files != "*":
        lines = lines.where(matches_glob(F.col("file_path"), files))
    return lines


def registry_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Existing registry names from the ``category_lists`` objects."""
    return reg.existing_names(read_table(spark, tables_dir, "category_lists"))


def _classified(spark, tables_dir, files=None, with_reason=False):
    use_utc(spark)
    lines = log_lines(spark, tables_dir, files)
    return ops.classify_lines(lines, with_reason=with_reason)


# --- queries ------------------------------------------------------------------

def parse_log_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line classified: ``file_path, line_no, status, category``."""
    return ops.entries(_classified(spark, tables_dir))


def categorize_logs(spark: SparkSession, tables_dir: str, files: str | None = None) -> DataFrame:
    """Distinct services (``category``) of the categorized lines in the given files."""
    return ops.distinct_categories(_classified(spark, tables_dir, files))


def log_status_counts(spark: SparkSession, tables_dir: str, files: str | None = None) -> DataFrame:
    """``status, num_lines`` for the three statuses, zero when none."""
    return ops.status_counts(_classified(spark, tables_dir, files))


def filter_logs(spark: SparkSession, tables_dir: str, category: str = DEFAULT_CATEGORY, files: str | None = None) -> DataFrame:
    """One service's lines verbatim: ``file_path, line_no, value``."""
    use_utc(spark)
    return ops.filter_category(log_lines(spark, tables_dir, files), category)


def uncategorized_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that carry no service name (``file_path, line_no, value``), routed to their own output."""
    return ops.uncategorized_lines(_classified(spark, tables_dir))


def log_parse_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that are not one strict JSON object, exactly as stored, for quarantine."""
    return ops.parse_error_lines(_classified(spark, tables_dir))


def refresh_category_registry(spark: SparkSession, tables_dir: str, hour: str = DEFAULT_HOUR) -> DataFrame:
    """The registry after adding the services of one hour (``file_path`` prefix ``YYYY/MM/DD/HH``)."""
    use_utc(spark)
    hour_lines = read_table(spark, tables_dir, "log_lines").where(F.col("file_path").startswith(hour))
    new = ops.distinct_categories(ops.classify_lines(hour_lines))
    return reg.merge_names(registry_names(spark, tables_dir), new)


def path_slot(path: Column) -> list[Column]:
    """``day`` (``yyyy-MM-dd``) and ``hour`` of an hourly log file's path."""
    day = F.concat_ws("-", F.substring(path, 1, 4), F.substring(path, 6, 2), F.substring(path, 9, 2))
    return [day.alias("day"), F.substring(path, 12, 2).alias("hour")]


def split_lines(classified: DataFrame, registry: DataFrame) -> DataFrame:
    """Registered services' lines with their ``category, day, hour`` folders."""
    return (
        ops.categorized(classified)
        .join(registry.select("category").distinct(), "category", "left_semi")
        .select(
            "category", *path_slot(F.col("file_path")), "file_path", "line_no", F.col("line").alias("value"),
        )
    )


def split_logs_by_service(spark: SparkSession, tables_dir: str, first_hour: str | None = None, last_hour: str | None = None) -> DataFrame:
    """Every registered service's lines by day and hour of receipt, in one scan."""
    use_utc(spark)
    lines = read_table(spark, tables_dir, "log_lines")
    # Hours are prefixes of file_path, so an hour range is a plain string range
    # on the path, which the Parquet scan can use to skip row groups.
    if first_hour:
        lines = lines.where(F.col("file_path") >= F.lit(first_hour))
    if last_hour:
        lines = lines.where(F.col("file_path") < F.lit(last_hour + "\uffff"))
    return split_lines(ops.classify_lines(lines), registry_names(spark, tables_dir))


def service_health_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly requests, server errors and response times of every service, from its log lines."""
    return ops.service_health(_classified(spark, tables_dir))


def service_error_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every service's faults by message, with the first and last hour of each, to find new and frequent ones."""
    use_utc(spark)
    return ops.error_groups(ops.classify_lines(read_table(spark, tables_dir, "log_lines"), extra=("severity",)))


def unregistered_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Services that wrote lines but are not registered, so the split leaves their lines out."""
    counts = ops.category_line_counts(_classified(spark, tables_dir))
    return reg.unregistered(counts, registry_names(spark, tables_dir))


def hourly_category_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct services of every hour of receipt, as an hourly categorize run lists them, in one job."""
    return ops.categories_by_hour(_classified(spark, tables_dir))


def registry_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registry after replaying every hour in order, with the hour each name joined (null for existing names)."""
    return reg.history(registry_names(spark, tables_dir), _classified(spark, tables_dir))


def new_categories(spark: SparkSession, tables_dir: str, hour: str = DEFAULT_HOUR) -> DataFrame:
    """Services of one hour (``YYYY/MM/DD/HH`` prefix of ``file_path``) missing from the registry, with their line counts."""
    use_utc(spark)
    hour_lines = read_table(spark, tables_dir, "log_lines").where(F.col("file_path").startswith(hour))
    counts = ops.categorized(ops.classify_lines(hour_lines)).groupBy("category").agg(F.count("*").alias("num_lines"))
    return reg.unregistered(counts, registry_names(spark, tables_dir))


def idle_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered services that wrote no line in the data."""
    return reg.idle(registry_names(spark, tables_dir), _classified(spark, tables_dir))


def uncategorized_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uncategorized lines per reason the service name is missing."""
    return ops.missing_reasons(_classified(spark, tables_dir, with_reason=True))


def duplicate_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts stored on two or more lines of one file (exports that repeated a line), with the first line number."""
    return ops.duplicate_lines(read_table(spark, tables_dir, "log_lines"))


def category_case_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Service names that differ only by case or surrounding white space, with their line counts."""
    return ops.case_conflicts(_classified(spark, tables_dir))


def log_sample_per_service(spark: SparkSession, tables_dir: str, k: int = 20, seed: int = 0) -> DataFrame:
    """A seeded random sample of ``min(k, n)`` lines per service for inspection."""
    return ops.sample_per_category(_classified(spark, tables_dir), k, seed)


def log_volume_anomalies(spark: SparkSession, tables_dir: str, threshold: float = 3.0) -> DataFrame:
    """Service-hours whose line count departs from the service's usual hourly volume."""
    classified = _classified(spark, tables_dir)
    hour_ts = F.try_to_timestamp(L.hour_of_path(F.col("file_path")), F.lit("yyyy/MM/dd/HH"))
    counts = (
        ops.categorized(classified).groupBy("category", hour_ts.alias("slot"))
        .agg(F.count("*").alias("num_lines"))
    )
    lines = read_table(spark, tables_dir, "log_lines").select(hour_ts.alias("slot"))
    first, last = lines.select(F.min("slot")).scalar(), lines.select(F.max("slot")).scalar()
    flagged = slot_anomalies(counts, "category", "slot", "num_lines", first, last, 3600, threshold)
    return flagged.select("category", F.date_format("slot", "yyyy/MM/dd/HH").alias("hour"), "num_lines", "expected", "z")


def service_severity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per service and hour of receipt, categorized lines by the entry's ``severity`` (null when absent)."""
    use_utc(spark)
    lines = read_table(spark, tables_dir, "log_lines")
    return ops.severity_counts(ops.classify_lines(lines, extra=("severity",)))


def log_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exported log file: lines by status, distinct services and line-number range."""
    return ops.file_inventory(_classified(spark, tables_dir))


def late_log_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hourly file, entries whose own timestamp is before the file's hour, and the largest delay in seconds."""
    use_utc(spark)
    return ops.late_entries(read_table(spark, tables_dir, "log_lines"))


def retire_category_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The outstanding hourly lists in merge order, each with the names it adds to the registry."""
    return reg.retired_lists(read_table(spark, tables_dir, "category_lists"))


def registry_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published registry versions with the names each added."""
    use_utc(spark)
    return reg.version_additions(read_table(spark, tables_dir, "registry_files"))


# --- jobs that write ------------------------------------------------------------

def _observed_counts(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    observed = df.observe(obs, *[F.count_if(F.col("status") == s).alias(s) for s in L.STATUSES])
    return observed, obs


def run_categorize_logs(spark: SparkSession, lines: DataFrame, output_dir: str) -> dict[str, int]:
    """Write the distinct services as text (one per line) and return the status counts.

    The counts are gathered by an observation on the same scan that feeds the
    write, so the input is read once.
    """
    classified, obs = _observed_counts(ops.classify_lines(lines), "categorize_logs")
    # One list object: the names are at most one row per service after the
    # distinct, so gathering them into a single writer task is bounded.
    ops.distinct_categories(classified).coalesce(1).write.text(output_dir)
    return dict(obs.get)


def run_filter_logs(spark: SparkSession, lines: DataFrame, category: str, output_dir: str) -> dict[str, int]:
    """Write one service's lines as text files and return the status counts of the scan."""
    classified, obs = _observed_counts(ops.classify_lines(lines), "filter_logs")
    (ops.categorized(classified).where(F.col("category") == F.lit(category))
     .select(F.col("line").alias("value")).write.text(output_dir))
    return dict(obs.get)


def run_route_lines(classified: DataFrame, uncategorized_dir: str, quarantine_dir: str) -> None:
    """Write uncategorized lines as text, and unparseable lines to a Parquet quarantine.

    The quarantine keeps ``file_path, line_no, value`` with each line exactly
    as stored; text files could not hold lines with carriage returns or line
    breaks unchanged.
    """
    ops.uncategorized_lines(classified).select("value").write.text(uncategorized_dir)
    ops.parse_error_lines(classified).write.parquet(quarantine_dir)


def read_registry(spark: SparkSession, registry_root: str) -> DataFrame:
    """The newest published registry version (``category``); empty before the first run."""
    version = fs.latest_version(spark, registry_root)
    if version is None:
        return spark.createDataFrame([], "category string")
    return spark.read.schema("category string").parquet(f"{registry_root}/{version}")


def run_refresh_registry(spark: SparkSession, registry_root: str, hour_lines: DataFrame,
                         extra_existing: DataFrame | None = None) -> str:
    """Merge one hour's services into the registry and publish a new version.

    The merged set is written as a new immutable version folder; Spark's job
    commit (``_SUCCESS``) publishes it, and readers take the newest committed
    version. Consumed list objects are left in place: the library only
    removes what it wrote itself. Names are stored as Parquet, so they stay
    whole whatever characters they hold. Returns the version name.
    """
    existing = read_registry(spark, registry_root)
    if extra_existing is not None:
        existing = reg.merge_names(existing, extra_existing)
    merged = reg.merge_names(existing, ops.distinct_categories(ops.classify_lines(hour_lines)))
    version = fs.next_version(spark, registry_root)
    merged.coalesce(1).write.parquet(f"{registry_root}/{version}")
    return version


def run_retire_lists(spark: SparkSession, registry_root: str, objects: DataFrame) -> DataFrame:
    """Merge the lists not yet retired into the registry, then retire exactly those.

    ``objects`` are the list objects (``object_name, body, updated_at``). A
    retired list is one named in ``<registry_root>/retired``: it stays where it
    is and later runs skip it. The registry is published first, so a run that
    fails between the two steps only merges the same lists again. Returns the
    report of :func:`reg.retired_lists`.
    """
    done = f"{registry_root}/retired"
    known = read_registry(spark, registry_root)
    if fs.exists(spark, done):
        objects = objects.join(spark.read.schema("object_name string").parquet(done), "object_name", "left_anti")
    merged = reg.merge_names(known, reg.existing_names(objects))
    report = spark.createDataFrame(reg.retired_lists(objects, known).collect(), "object_name string, num_names bigint, num_new bigint")
    merged.coalesce(1).write.parquet(f"{registry_root}/{fs.next_version(spark, registry_root)}")
    report.select("object_name").coalesce(1).write.mode("append").parquet(done)
    return report


HISTORY_SCHEMA = "category string, first_hour string"


def read_registry_history(spark: SparkSession, root: str) -> DataFrame:
    """Names and the hour each joined (null for names registered before the replay)."""
    if not fs.exists(spark, root):
        return spark.createDataFrame([], HISTORY_SCHEMA)
    return spark.read.schema(HISTORY_SCHEMA).parquet(root)


def run_registry_history(spark: SparkSession, lines: DataFrame, existing: DataFrame, root: str) -> str | None:
    """Replay the hourly registry refresh and publish, per hour, the names that joined.

    The history is an append-only table partitioned by ``first_hour``: the
    registry after hour ``h`` is every name with a null or ``<= h`` first hour.
    A rerun resumes after the newest published hour, reading only later log
    files (the hour is a prefix of ``file_path``, so the filter reaches the
    scan), and adds only names not yet in the history. Returns the newest
    published hour.
    """
    history = read_registry_history(spark, root)
    first_run = not fs.exists(spark, root)
    last = None if first_run else history.select(F.max("first_hour")).first()[0]
    later = lines if last is None else lines.where(F.col("file_path") >= F.lit(last + "\uffff"))
    known = reg.merge_names(existing, history) if not first_run else existing.select("category").distinct()
    joined = reg.first_hours(ops.classify_lines(later)).join(known, "category", "left_anti")
    rows = joined
    if first_run:
        rows = existing.select("category").distinct().withColumn("first_hour", F.lit(None).cast("string")) \
            .unionByName(joined)
    rows.write.mode("append").partitionBy("first_hour").parquet(root)
    return read_registry_history(spark, root).select(F.max("first_hour")).first()[0]


SPLIT_SCHEMA = "value string, category string, day string, hour string"


def run_split_logs(spark: SparkSession, lines: DataFrame, registry: DataFrame, output_root: str,
                   files_per_folder: int = 8) -> str:
    """Write registered services' lines under ``category=/day=/hour=`` folders in one pass.

    The hours found in ``lines`` are replaced in the output, also where an
    hour has no registered line any more; other hours stay as they are.
    Rows are spread over ``files_per_folder`` writers per folder by a hash of
    the line's position, so one busy service-hour is written by several tasks.
    Returns the new version's folder; :func:`read_split_logs` reads all hours.
    """
    rows = split_lines(ops.classify_lines(lines), registry)
    shard = F.pmod(F.xxhash64("file_path", "line_no"), F.lit(files_per_folder))
    folders = ["category", "day", "hour"]
    return write_slots(rows.repartition(*folders, shard).select("value", *folders), output_root,
                       lines.select(*path_slot(F.col("file_path"))), folders, fmt="text")


def read_split_logs(spark: SparkSession, output_root: str) -> DataFrame:
    """The newest lines of every hour, folder names read as strings (``007`` stays ``007``)."""
    return read_slots(spark, output_root, SPLIT_SCHEMA, "day string, hour string", fmt="text")
