"""Word-count jobs over ``text_lines`` (``file_path, line_no, value``) or raw text files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.text import matches_glob
from rivulet.operators import words as W
from rivulet.session import new_run_dir
from rivulet.sources.tables import read_table
from rivulet.sources.versions import read_slots, write_slots

INDEX_SCHEMA = "word string, file_path string, count bigint, lines array<bigint>, bucket int"
INDEX_BUCKETS = 64


def text_lines(spark: SparkSession, tables_dir: str, files: str | None = None) -> DataFrame:
    """``text_lines``, optionally restricted to files matching a glob over ``file_path``."""
    lines = read_table(spark, tables_dir, "text_lines")
    if files and files != "*":
        lines = lines.where(matches_glob(F.col("file_path"), files))
    return lines


def tokenize_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per word occurrence with its 1-based position in the line."""
    return W.tokens(text_lines(spark, tables_dir))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every distinct word in the collection, case-sensitive."""
    return W.word_counts(text_lines(spark, tables_dir))


def wordcount(spark: SparkSession, tables_dir: str, files: str | None = None) -> DataFrame:
    """``word: count`` lines for the given files."""
    return W.formatted_counts(W.word_counts(text_lines(spark, tables_dir, files)))


def word_count_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each word within each file."""
    return W.counts_by_file(text_lines(spark, tables_dir))


def word_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every word, the number of files holding it and its total occurrences."""
    return W.document_frequency(text_lines(spark, tables_dir))


def top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words, ties by word in code-point order."""
    return W.top_k(W.word_counts(text_lines(spark, tables_dir)), k)


def approx_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent words (at least 0.1% of occurrences) with approximate counts from a bounded sketch."""
    return W.frequent_words(text_lines(spark, tables_dir))


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct words from a HyperLogLog sketch."""
    return W.distinct_word_estimate(text_lines(spark, tables_dir))


def text_file_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per text file: lines, blank lines, word occurrences and distinct words."""
    return W.file_stats(text_lines(spark, tables_dir))


def file_keywords(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The words that set each text file apart from the rest of the collection."""
    return W.keywords(text_lines(spark, tables_dir), k)


def run_wordcount(spark: SparkSession, lines: DataFrame, output_dir: str) -> None:
    """Write ``word: count`` lines as text files (for example over ``scan_text_lines`` input)."""
    W.formatted_counts(W.word_counts(lines)).write.text(output_dir)


def _bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(INDEX_BUCKETS)).cast("int").alias("bucket")


def run_index_text(lines: DataFrame, root: str) -> str:
    """Write the search index of a text collection in place of an earlier one; returns the new version's folder.

    Words are spread over ``INDEX_BUCKETS`` folders and sorted within them, so a lookup opens one folder
    and skips all parts of its files but those around the word. A word found in very many files is cut
    over several tasks.
    """
    rows = W.postings(lines).withColumn("bucket", _bucket(F.col("word")))
    order = ["bucket", "word", "file_path"]
    covered = lines.sparkSession.range(INDEX_BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    return write_slots(rows.repartitionByRange(*order).sortWithinPartitions(*order), root, covered, ["bucket"])


def read_text_index(spark: SparkSession, root: str) -> DataFrame:
    """``word, file_path, count, lines`` of the newest index."""
    return read_slots(spark, root, INDEX_SCHEMA, "bucket int").drop("bucket")


def look_up_word(spark: SparkSession, root: str, word: str) -> DataFrame:
    """The files and lines that hold a word, in any case: ``file_path, count, lines``."""
    word = F.lower(F.lit(word))
    index = read_slots(spark, root, INDEX_SCHEMA, "bucket int")
    return index.where((F.col("bucket") == _bucket(word)) & (F.col("word") == word)).select("file_path", "count", "lines")


def text_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every word, the files and lines that hold it; the index is written for fast lookups and read back."""
    root = new_run_dir(spark, "text_search_index")
    run_index_text(text_lines(spark, tables_dir), root)
    return read_text_index(spark, root)
