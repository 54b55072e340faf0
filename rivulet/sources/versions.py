"""Tables kept as immutable versions, replaced slot by slot (an hour, or a day).

``data/v=<number>`` holds the rows of one run. Once they are written, ``commits/v=<number>`` lists the
slots that the run covers, in a single file, so it appears at once. Readers take each slot from the
newest commit naming it. A run that failed has no commit and is never read, a covered slot without
rows becomes empty, and nothing is deleted.

Tables that only grow use the same layout, but each run adds its rows beside the earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.sources import fs


def write_slots(rows: DataFrame, root: str, covered: DataFrame, partition_by: list[str], fmt: str = "parquet") -> str:
    """Replace the slots in ``covered`` with ``rows``; returns the folder of the new version."""
    spark, root = rows.sparkSession, root.rstrip("/")
    version = fs.next_version(spark, f"{root}/data")
    rows.write.partitionBy(*partition_by).format(fmt).save(f"{root}/data/{version}")
    covered.distinct().coalesce(1).write.parquet(f"{root}/commits/{version}")
    return f"{root}/data/{version}"


def read_slots(spark: SparkSession, root: str, schema: str, slot: str, fmt: str = "parquet") -> DataFrame:
    """Every slot's newest rows. ``schema`` is that of the rows, ``slot`` that of the covered slots."""
    root = root.rstrip("/")
    if not fs.exists(spark, f"{root}/commits"):
        return spark.createDataFrame([], schema)
    commits = spark.read.schema(f"{slot}, v bigint").parquet(f"{root}/commits")
    keys = [c for c in commits.columns if c != "v"]
    rows = spark.read.schema(f"{schema}, v bigint").format(fmt).option("lineSep", "\n").load(f"{root}/data")
    newest = commits.groupBy(*keys).agg(F.max("v").alias("v"))
    return rows.join(newest, [*keys, "v"], "left_semi").drop("v")


def add_rows(rows: DataFrame, root: str, partition_by: list[str]) -> str:
    """Add ``rows`` to a growing table, all at once or not at all; returns the folder of the new version."""
    spark, root = rows.sparkSession, root.rstrip("/")
    version = fs.next_version(spark, f"{root}/data")
    rows.write.partitionBy(*partition_by).parquet(f"{root}/data/{version}")
    spark.range(1).select(F.current_timestamp().alias("added_at")).coalesce(1).write.parquet(f"{root}/commits/{version}")
    return f"{root}/data/{version}"


def read_rows(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The rows of every run of :func:`add_rows` that ended."""
    root = root.rstrip("/")
    if not fs.exists(spark, f"{root}/commits"):
        return spark.createDataFrame([], schema)
    ended = spark.read.schema("added_at timestamp, v bigint").parquet(f"{root}/commits").select("v")
    return spark.read.schema(f"{schema}, v bigint").parquet(f"{root}/data").join(ended, "v", "left_semi").drop("v")


def publish_view(spark: SparkSession, name: str, root: str, columns: list[str], slot: str) -> None:
    """Give a slot table a name in the catalog; creates or renews the name.

    The name stands for the newest rows of every slot at the time of each query, so later runs need
    not publish again, and a rerun shows no row twice.
    """
    root, listed = root.rstrip("/").replace("`", "``"), ", ".join(f"`{c}`" for c in columns)
    spark.sql(f"""
        CREATE OR REPLACE VIEW {name} AS SELECT {listed} FROM parquet.`{root}/data` AS held LEFT SEMI JOIN
        (SELECT `{slot}` AS slot, max(v) AS newest FROM parquet.`{root}/commits` GROUP BY `{slot}`) AS ended
        ON held.`{slot}` <=> ended.slot AND held.v = ended.newest""")
