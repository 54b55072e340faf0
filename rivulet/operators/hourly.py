"""Operators on the hourly statistics table (``url, num_reviews, avg_score, date``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


COLUMNS = ["url", "num_reviews", "avg_score", "date"]


def distinct_rows(table: DataFrame) -> DataFrame:
    """Rows without the repeats that reruns appended (two nulls compare equal)."""
    return table.select(*COLUMNS).distinct()


def upsert(table: DataFrame, new: DataFrame) -> DataFrame:
    """The table after replacing every slot (``date``) that the new rows cover.

    Existing rows of other slots are kept exactly, repeats and nulls included.
    The slot list has one row per hour; Spark broadcasts it if its bytes allow.
    """
    slots = new.select("date").distinct()
    kept = table.select(*COLUMNS).join(slots, "date", "left_anti").select(*COLUMNS)
    return kept.unionByName(new.select(*COLUMNS))


def reconcile(table: DataFrame, new: DataFrame, slots: DataFrame | None = None, rel_tol: float = 1e-9) -> DataFrame:
    """Compare loaded rows with recomputed ones per ``date, url`` inside both date ranges.

    Status is ``missing`` (no table row), ``conflict`` (two or more distinct
    table rows, with or without a new row), ``extra`` (one table row, no new
    row) or ``different`` (values disagree); equal pairs give no row. The date
    bounds are scalar subqueries; ``slots`` (``date``) spares them the
    computation of ``new``.
    """
    loaded = distinct_rows(table)
    slots = new if slots is None else slots
    lo = F.greatest(loaded.select(F.min("date")).scalar(), slots.select(F.min("date")).scalar())
    hi = F.least(loaded.select(F.max("date")).scalar(), slots.select(F.max("date")).scalar())
    t = (
        loaded.where(F.col("date").between(lo, hi))
        .groupBy("date", "url")
        .agg(F.count("*").alias("_n"), F.first("num_reviews").alias("_tn"), F.first("avg_score").alias("_ta"))
    )
    n = new.where(F.col("date").between(lo, hi)).select(
        "date", "url", F.col("num_reviews").alias("new_num_reviews"), F.col("avg_score").alias("new_avg_score"),
        F.lit(True).alias("_new"))
    j = t.join(n, ["date", "url"], "full_outer")
    single = F.col("_n") == 1
    ta, na = F.col("_ta"), F.col("new_avg_score")
    differs = (
        (F.col("_tn") != F.col("new_num_reviews"))
        | ta.isNull()
        | (F.abs(ta - na) > F.lit(rel_tol) * F.greatest(F.abs(ta), F.abs(na)))
    )
    status = (
        F.when(F.col("_n").isNull(), F.lit("missing"))
        .when(~single, F.lit("conflict"))
        .when(F.col("_new").isNull(), F.lit("extra"))
        .when(differs, F.lit("different"))
    )
    return j.withColumn("status", status).where(F.col("status").isNotNull()).select(
        "date", "url", "status",
        F.when(single, F.col("_tn")).alias("table_num_reviews"),
        F.when(single, F.col("_ta")).alias("table_avg_score"),
        "new_num_reviews", "new_avg_score",
    )
