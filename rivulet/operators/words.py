"""Word operators over text lines (``file_path, line_no, value``).

Words are maximal runs of ASCII letters and apostrophes, case kept. Counts
aggregate partially in each task before the shuffle, so a skewed vocabulary
(a few words holding most occurrences) sends one row per word per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions.text import word_count_line, words


def tokens(lines: DataFrame) -> DataFrame:
    """One row per word occurrence: ``file_path, line_no, position`` (1-based), ``word``."""
    return lines.select(
        "file_path", "line_no", F.posexplode(words(F.col("value"))).alias("_pos", "word")
    ).select("file_path", "line_no", (F.col("_pos") + 1).cast("bigint").alias("position"), "word")


def word_occurrences(lines: DataFrame) -> DataFrame:
    """Only the words (no positions), for counting."""
    return lines.select(F.explode(words(F.col("value"))).alias("word"))


def word_counts(lines: DataFrame) -> DataFrame:
    """Occurrences of every distinct word (exact, case-sensitive)."""
    return word_occurrences(lines).groupBy("word").agg(F.count("*").alias("count"))


def formatted_counts(counts: DataFrame) -> DataFrame:
    """``word: count`` text lines."""
    return counts.select(word_count_line(F.col("word"), F.col("count")).alias("value"))


def counts_by_file(lines: DataFrame) -> DataFrame:
    """Occurrences of each word within each file."""
    return (
        lines.select("file_path", F.explode(words(F.col("value"))).alias("word"))
        .groupBy("file_path", "word").agg(F.count("*").alias("count"))
    )


def document_frequency(lines: DataFrame) -> DataFrame:
    """``word, num_files, count``: per-file counts first, then one row per word."""
    return counts_by_file(lines).groupBy("word").agg(
        F.count("*").alias("num_files"), F.sum("count").alias("count"))


def top_k(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words, ties by word in code-point order.

    ``orderBy(...).limit(k)`` plans as a per-task top-k and a single merge of
    ``k`` rows per task.
    """
    ranked = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)
    from pyspark.sql import Window

    return ranked.select(
        F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("word").asc())).alias("rank"),
        "word", "count",
    )


def frequent_words(lines: DataFrame, support: float = 0.001, max_items: int = 16_384) -> DataFrame:
    """Heavy hitters with approximate counts from a frequent-items sketch.

    ``approx_top_k`` keeps at most ``max_items`` counters per task and merges
    the sketches, so memory does not grow with the vocabulary. With
    ``max_items = 16384`` the count error is at most ``3.5 / 16384 < 0.0005`` of
    all occurrences ``N``; keeping estimates of at least ``0.75 * support * N``
    returns every word with a true count of at least ``support * N`` and no
    word below ``support * N / 2``.
    """
    occurrences = word_occurrences(lines)
    sketch = occurrences.agg(
        F.count("*").alias("n"),
        F.expr(f"approx_top_k(word, {max_items}, {max_items})").alias("top"),
    )
    return (
        sketch.select("n", F.explode("top").alias("t"))
        .select(F.col("t.item").alias("word"), F.col("t.count").cast("bigint").alias("count"), "n")
        .where(F.col("count") >= F.lit(0.75 * support) * F.col("n"))
        .select("word", "count")
    )


def distinct_word_estimate(lines: DataFrame, lg_k: int = 16) -> DataFrame:
    """HyperLogLog sketch estimate of the number of distinct words.

    Each task builds a sketch of ``2**lg_k`` buckets (64 KiB at ``lg_k=16``,
    relative standard error about ``1.04 / 2**(lg_k/2)``, 0.4%), and the
    sketches are merged; memory does not grow with the vocabulary.
    """
    sketch = word_occurrences(lines).agg(F.hll_sketch_agg("word", lg_k).alias("_s"))
    return sketch.select(F.hll_sketch_estimate("_s").cast("double").alias("distinct_words"))


def file_stats(lines: DataFrame) -> DataFrame:
    """Per text file: lines, blank lines (white space only), word occurrences and distinct words.

    Lines are aggregated per file first; distinct words come from the per-file
    word counts, so no file's words are collected into one row.
    """
    per_line = lines.groupBy("file_path").agg(
        F.count("*").alias("num_lines"),
        F.count_if(F.col("value").rlike(r"^\s*$")).alias("num_blank_lines"),
        F.sum(F.size(words(F.col("value")))).cast("bigint").alias("num_words"),
    )
    distinct = counts_by_file(lines).groupBy("file_path").agg(F.count("*").alias("num_distinct_words"))
    return per_line.join(distinct, "file_path", "left").select(
        "file_path", "num_lines", "num_blank_lines", "num_words",
        F.coalesce(F.col("num_distinct_words"), F.lit(0)).alias("num_distinct_words"))


def keywords(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words of each file with the largest ``count * ln(files / files with the word)``.

    Words found in every file are left out; ties go by word in code point order.
    """
    from pyspark.sql import Window

    counts = counts_by_file(lines)
    files = lines.select(F.count_distinct("file_path")).scalar()
    spread = counts.groupBy("word").agg(F.count("*").alias("num_files"))
    weight = F.round(F.col("count") * F.ln(files / F.col("num_files")), 6)
    weighed = counts.join(spread, "word").where(F.col("num_files") < files).withColumn("weight", weight)
    order = Window.partitionBy("file_path").orderBy(F.desc("weight"), "word")
    ranked = weighed.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("file_path", "rank", "word", "count", "weight")


def postings(lines: DataFrame) -> DataFrame:
    """For every word, lower-cased, and file that holds it: ``word, file_path, count, lines``.

    ``lines`` are the numbers of the lines with the word, each once, in order. They are collected in
    each task before the shuffle; a list is never longer than its file.
    """
    return (
        lines.select(F.explode(words(F.col("value"))).alias("word"), "file_path", "line_no")
        .groupBy(F.lower("word").alias("word"), "file_path")
        .agg(F.count("*").alias("count"), F.sort_array(F.collect_set("line_no")).alias("lines"))
    )
