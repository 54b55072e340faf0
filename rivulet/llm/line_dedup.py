"""Remove lines that many documents share, such as licence notes and navigation bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.common import WHITE_SPACE, lower_ascii, same, saved


def drop_shared_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """Return ``docs`` without the lines that at least ``min_docs`` documents hold.

    Lines are compared by key: white space stripped at both ends, A-Z lower-cased. Keys shorter
    than ``min_chars`` code points never count. A shared line stays in the document with the
    largest id that holds it. Adds ``n_lines`` (before dropping) and ``n_dropped``; columns of
    those names are replaced, all others pass through.

    A null or empty text is one empty line and comes back empty. Rows that repeat an id count as
    one document; rows without an id lose shared lines but don't count towards sharing.

    Keys are compared by two 64-bit hashes. Only hashes are shuffled to find shared lines, counted
    on the map side first, so one line found everywhere is no hot spot; texts move once, to meet
    the positions of their dropped lines.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(text).alias("of"), F.posexplode(F.split(text, "\n", -1)).alias("at", "line")
    ).withColumn("line", F.btrim("line", F.lit(WHITE_SPACE)))
    lines = lines.where(F.char_length("line") >= min_chars).withColumn("line", lower_ascii(F.col("line")))
    lines = lines.select("id", "of", "at", F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2"))

    shared = lines.groupBy("h1", "h2").agg(F.count_distinct("id").alias("n"), F.max("id").alias("keeper"))
    shared = saved(shared.where(F.col("n") >= min_docs).drop("n"), "shared-lines")
    dropped = (
        lines.join(shared, ["h1", "h2"])
        .where(~same(F.col("id"), F.col("keeper")))
        .groupBy("id", "of")
        .agg(F.collect_set("at").alias("dropped"))
    )

    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("row_id"), F.xxhash64(text).alias("row_of"))
    rows = rows.join(dropped, same(F.col("row_id"), F.col("id")) & (F.col("row_of") == F.col("of")), "left")
    before = F.coalesce(F.col("row")[text_col], F.lit(""))
    after = F.transform(
        F.array(F.split(before, "\n", -1)),
        lambda all_lines: F.array_join(
            F.transform(
                F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), F.col("dropped")),
                lambda at: F.get(all_lines, at),
            ),
            "\n",
        ),
    )[0]
    result = {c: F.col("row")[c] for c in docs.columns}
    result[text_col] = F.when(F.col("dropped").isNull(), before).otherwise(after)
    result["n_lines"] = F.size(F.split(before, "\n", -1)).cast("long")
    result["n_dropped"] = F.coalesce(F.size("dropped"), F.lit(0)).cast("long")
    return rows.select(*[value.alias(name) for name, value in result.items()])
