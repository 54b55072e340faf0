"""Large files from the many small ones of the review archive, while the archive stream goes on.

The archive stream leaves a few files per window and micro-batch. A second stream follows its commits and
writes the rows of many such files into few, sorted by window. One commit names the merged files together
with their rows, so a reader finds every row once at any time: in a merged file, or in a small one that is
not merged yet. Late reviews arrive in new files and are merged like all others.

Merged small files are no longer read, not even listed in a plan. They stay until an operator removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rivulet.schemas import ARCHIVE_OUTPUT
from rivulet.session import use_utc
from rivulet.sources import fs
from rivulet.sources.versions import write_slots
from rivulet.streaming.common import with_trigger
from rivulet.streaming.reviews import INTAKE_SCHEMA, ReviewStreamPaths

COLUMNS = ARCHIVE_OUTPUT.fieldNames()


def start_compaction(
    spark: SparkSession, paths: ReviewStreamPaths, root: str, checkpoint: str, max_files: int = 20_000, trigger: str | None = None
) -> StreamingQuery:
    """Merge the files that the archive stream has committed, up to ``max_files`` at a time.

    File sizes follow Spark's advisory partition size. An interval of an hour or so lets files grow large.
    """
    use_utc(spark)
    files = spark.readStream.schema(INTAKE_SCHEMA).option("maxFilesPerTrigger", str(max_files)).parquet(paths.messages)
    rows = files.where("outcome = 'archived'").select(*COLUMNS, "_metadata.file_name", "_metadata.file_modification_time")

    def merge(batch: DataFrame, batch_id: int) -> None:
        number = F.lit(batch_id).cast("bigint").alias("batch")
        order = ["day", "hhmm", "message_id"]
        merged = batch.select(*COLUMNS, number).repartitionByRange(*order).sortWithinPartitions(*order)
        write_slots(merged, root, batch.select(number, "file_name", "file_modification_time"), ["day"])

    return with_trigger(rows.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint), trigger).start()


def stored_rows(spark: SparkSession, paths: ReviewStreamPaths, root: str, slack_seconds: int = 300) -> DataFrame:
    """The rows of the archive as stored, from merged files and from those not merged yet.

    Files are merged in the order they were written, so only those written after the last merged one, less
    ``slack_seconds`` for clocks that differ, are looked at; names decide which of these are merged.
    """
    use_utc(spark)
    small = spark.read.schema(ARCHIVE_OUTPUT)
    if not fs.exists(spark, f"{root}/commits"):
        return small.parquet(paths.archive)
    commits = spark.read.schema("batch bigint, file_name string, file_modification_time timestamp, v bigint").parquet(f"{root}/commits")
    newest = commits.groupBy("batch").agg(F.max("v").alias("v"))
    files = commits.join(newest, ["batch", "v"], "left_semi")
    last = F.timestamp_seconds(F.unix_seconds(F.max("file_modification_time")) - slack_seconds - 1)
    last = files.select(F.date_format(last, "yyyy-MM-dd'T'HH:mm:ss")).first()[0]
    if last is not None:
        small = small.option("modifiedAfter", last).option("timeZone", "UTC")
    rest = small.parquet(paths.archive).select(*COLUMNS, "_metadata.file_name").join(files, "file_name", "left_anti")
    merged = spark.read.schema(T.StructType([*ARCHIVE_OUTPUT, T.StructField("batch", T.LongType()), T.StructField("v", T.LongType())])).parquet(f"{root}/data")
    return merged.join(newest, ["batch", "v"], "left_semi").select(*COLUMNS).unionByName(rest.select(*COLUMNS))
