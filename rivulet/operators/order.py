"""Exact positions and running values over a whole table, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.session import new_run_dir


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``number``: each row's place from 0 in the order of the columns ``order``, which no two rows share.

    Rows are dealt into ranges, and a range's rows are numbered from the sizes of those before it.
    Range limits come from a sample, so the dealt rows are written once below the session's
    checkpoint folder: a lost executor then rereads them instead of dealing anew.
    """
    spark, path = rows.sparkSession, new_run_dir(rows.sparkSession, "ordered")
    dealt = rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    dealt.write.parquet(path)
    dealt = spark.read.schema(dealt.schema).parquet(path)
    sizes = dealt.groupBy("_range").agg(F.count("*").alias("_size"))
    # One row per range, however many rows there are.
    before = F.sum("_size").over(Window.orderBy("_range")) - F.col("_size")
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order)) - 1
    dealt = dealt.withColumn("_place", place).join(sizes.select("_range", before.alias("_before")), "_range")
    return dealt.select(*rows.columns, (F.col("_before") + F.col("_place")).alias("number"))


def newest_before(rows: DataFrame, number: str, value: str, block_rows: int = 100_000) -> DataFrame:
    """``rows`` with ``newest``: the largest ``value`` among rows with a smaller ``number``, null if there is none.

    ``number`` is a whole number that no two rows share. It cuts the rows into blocks of bounded size,
    and the largest value of each block, one row, is carried over to the later ones.
    """
    rows = rows.withColumn("_block", F.floor(F.col(number) / F.lit(block_rows)))
    before = (Window.unboundedPreceding, -1)
    blocks = rows.groupBy("_block").agg(F.max(value).alias("_most"))
    blocks = blocks.select("_block", F.max("_most").over(Window.orderBy("_block").rowsBetween(*before)).alias("_earlier"))
    within = F.max(value).over(Window.partitionBy("_block").orderBy(number).rowsBetween(*before))
    rows = rows.withColumn("_within", within).join(blocks, "_block")
    return rows.withColumn("newest", F.greatest("_within", "_earlier")).drop("_block", "_within", "_earlier")
