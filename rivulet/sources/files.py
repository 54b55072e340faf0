"""Raw text inputs: log and book files, and category list objects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_text_lines(spark: SparkSession, paths: str | list[str], glob_filter: str | None = None) -> DataFrame:
    """One row per line of the files (``file_path, line_no, value``), split on line feed only.

    Splitting on ``\\n`` alone keeps the ``\\r`` of CRLF files, which the log
    operators strip explicitly. Files may be split across tasks, so no line
    number is known here: ``line_no`` is null. Hourly log files are named
    ``HH:00:00_HH:59:59_Sn.json``; the checksummed local file system cannot
    open names with ``:``, so local reads use the raw local file system (a
    per-read Hadoop option that leaves other file systems alone).
    """
    reader = (spark.read.option("lineSep", "\n")
              .option("fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
              .option("fs.file.impl.disable.cache", "true"))
    if glob_filter:
        reader = reader.option("pathGlobFilter", glob_filter)
    df = reader.text(paths)
    return df.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("value"),
    )


def scan_log_hour(spark: SparkSession, root: str, day: str, hour: int | None = None) -> DataFrame:
    """Log files of one day (``YYYY/MM/DD``) or one hour of it (files ``HH*.json``).

    ``file_path`` is relative to ``root`` (``YYYY/MM/DD/HH:00:00_HH:59:59_Sn.json``),
    as in the exported layout, so day and hour of receipt can be read from it.
    """
    folder = f"{root.rstrip('/')}/{day.strip('/')}"
    pattern = f"{hour:02d}*.json" if hour is not None else "*.json"
    lines = scan_text_lines(spark, folder, glob_filter=pattern)
    name = F.regexp_extract(F.col("file_path"), r"([^/]+)$", 1)
    return lines.withColumn("file_path", F.concat(F.lit(day.strip("/") + "/"), name))


def scan_list_objects(spark: SparkSession, root: str, prefix: str = "categories") -> DataFrame:
    """Every object under ``<root>/<prefix>`` as ``object_name, body`` (whole text per object).

    Object names are relative to ``root`` (``categories/registry.txt``), as in
    an object store listing. A prefix that does not exist yet gives an empty
    frame, so a first run with no registry succeeds.
    """
    import re

    from rivulet.sources.fs import exists

    folder = f"{root.rstrip('/')}/{prefix.strip('/')}"
    if not exists(spark, folder):
        return spark.createDataFrame([], "object_name string, body string")
    df = spark.read.option("recursiveFileLookup", "true").text(folder, wholetext=True)
    relative = F.regexp_extract(F.col("_metadata.file_path"), f".*/({re.escape(prefix.strip('/'))}/.*)$", 1)
    return df.select(relative.alias("object_name"), F.col("value").alias("body"))
