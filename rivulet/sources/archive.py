"""The review archive on disk: one day of files, in either of two layouts.

* ``day=<yyyyMMdd>/hhmm=<HHmm>/part-*.parquet`` as written by the streaming
  archive; a day filter prunes the other folders at planning time.
* ``<yyyyMMdd>/reviews-<HHMM>.<NN>`` folders of Parquet files without a
  suffix, one folder per day; the day's folder is read directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROW = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("post_time", T.LongType()),
    T.StructField("processing_time", T.LongType()),
])


def _stream_rows(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    folders = [T.StructField(c, T.StringType()) for c in ("day", "hhmm")]
    rows = spark.read.schema(T.StructType([T.StructField("message_id", T.LongType()), *ROW.fields, *folders])).parquet(root)
    if day is not None:
        rows = rows.where(F.col("day") == F.lit(day))
    return table_shape(rows)


def table_shape(rows: DataFrame) -> DataFrame:
    """Rows of the streaming archive in table shape, each message once; files are named after their window."""
    # Copies of a message share its id and window. Rows without an id are never copies.
    own = F.when(F.col("message_id").isNull(), F.monotonically_increasing_id())
    rows = rows.withColumn("own", own).groupBy("message_id", "own", "day", "hhmm", "url", "score", "post_time")
    rows = rows.agg(F.min("processing_time").alias("processing_time"))
    name = F.concat(F.lit("reviews-"), F.coalesce("hhmm", F.lit("")), F.lit(".00"))
    return rows.select(F.col("day").alias("archive_day"), name.alias("file_name"), *ROW.fieldNames())


def scan_archive_day(spark: SparkSession, root: str, day: str, partitioned: bool = True) -> DataFrame:
    """``archive_day, file_name, url, score, post_time, processing_time`` for one day."""
    root = root.rstrip("/")
    if partitioned:
        return _stream_rows(spark, root, day)
    rows = spark.read.schema(ROW).parquet(f"{root}/{day}")
    name = F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)$", 1)
    return rows.select(F.lit(day).alias("archive_day"), name.alias("file_name"), *ROW.fieldNames())


def scan_archive(spark: SparkSession, root: str, partitioned: bool = True) -> DataFrame:
    """Every day of the archive in the table shape (``archive_day, file_name, url, score, post_time, processing_time``)."""
    root = root.rstrip("/")
    if partitioned:
        return _stream_rows(spark, root)
    name = F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)$", 1)
    rows = spark.read.schema(ROW).option("recursiveFileLookup", "true").parquet(root)
    day = F.regexp_extract(F.col("_metadata.file_path"), r"/([0-9]{8})/[^/]+$", 1)
    return rows.select(day.alias("archive_day"), name.alias("file_name"), *ROW.fieldNames())
