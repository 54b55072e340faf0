"""The corpus operators applied to a folder of tables, one result row per document or page.

Each query takes ``(spark, tables_dir)``, runs one operator with production settings over its whole
table and returns its decisions with checksums of the texts it produced.
"""

from __future__ import annotations

import os
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import exact_dedup, importance, mixing, packing, personal_data, quality_classifier, quality_rules, repeats, sharding
from rivulet.llm import simhash, url_filter
from rivulet.llm import line_dedup as lines
from rivulet.sources.tables import table_path

URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name)).select(*columns)


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines shared by at least five documents are dropped from all but the one with the largest id."""
    kept = lines.drop_shared_lines(_table(spark, tables_dir, "documents", "doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def url_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's URL is allowed or blocked by the longest rule that fits its host and path."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = _table(spark, tables_dir, "pages", "page_id", "url")
    return url_filter.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def quality_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts of under 50 words, or mostly made of repeated phrases, fail; the rule table judges the rest."""
    docs = quality_rules.judge_quality(_table(spark, tables_dir, "documents", "doc_id", "text"))
    failed = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    return docs.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("passed")).alias("kept"), "failed",
    )


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents are dealt into 40 shards of nearly equal bytes."""
    shards = sharding.assign_shards(_table(spark, tables_dir, "documents", "doc_id", "text"))
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def cycled_weights(sources) -> dict:
    """Weights 5, 2, 1 in turn over the sources in code point order, null last."""
    ordered = sorted(sources, key=lambda s: (s is None, (s or "").encode()))
    return dict(zip(ordered, cycle((5, 2, 1))))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sources are mixed to weights 5, 2 and 1 in turn, by words; no document is taken over three times."""
    docs = _table(spark, tables_dir, "documents", "doc_id", "source", "text")
    docs = mixing.saved(mixing.by_source(docs).drop("text"), "document-sizes")
    sizes = mixing.source_sizes(docs)
    targets = mixing.share_out(sizes, cycled_weights(sizes))
    table = [(s, int(sizes[s]), float(targets[s])) for s in sizes]
    table = spark.createDataFrame(table, "name string, source_size long, target double")
    mixed = mixing.mix_sources(docs, targets).join(table, F.col("source").eqNullSafe(F.col("name")), "left")
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with equal texts are grouped; the one with the largest id stays."""
    return exact_dedup.exact_copies(_table(spark, tables_dir, "documents", "doc_id", "text"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents whose SimHash fingerprints differ in at most four bits are linked into groups."""
    return simhash.near_copies(_table(spark, tables_dir, "documents", "doc_id", "text"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents are tokenised and packed into sequences of at most 2048 tokens."""
    pieces = packing.pack_documents(_table(spark, tables_dir, "documents", "doc_id", "text"), ranks_file())
    return pieces.select(
        "doc_id", "start", F.col("length").cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", F.col("offset").cast("long").alias("offset"),
    )


def ranks_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def rated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grades from the labels table: 0 for poor texts, 1 for good but toxic ones, 2 for good ones."""
    labels = _table(spark, tables_dir, "labels", "doc_id", "quality", "toxic").where("quality IS NOT NULL")
    return labels.select("doc_id", F.expr("IF(quality = 0, 0, IF(coalesce(toxic, 0) = 1, 1, 2))").alias("grade"))


def quality_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's expected grade; it is kept if it is more likely good and not toxic than anything else."""
    docs = _table(spark, tables_dir, "documents", "doc_id", "text")
    model = quality_classifier.train(docs, rated_documents(spark, tables_dir))
    return quality_classifier.grade_documents(docs, model).drop("text")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 bytes or more that a document with a smaller id holds are cut out."""
    cut = repeats.drop_repeats(_table(spark, tables_dir, "documents", "doc_id", "text"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["begin"])
    return cut.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


# Kinds with patterns of their own; the others are found by the words before them.
PATTERN_KINDS = ("email", "ip", "card", "phone")


def private_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every text holds email and IP addresses, card and phone numbers, logins and account keys."""
    found = personal_data.find_personal_data(_table(spark, tables_dir, "documents", "doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kinds(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    base = of_kinds(*PATTERN_KINDS)
    counts = [F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in PATTERN_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def benchmark_like(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn towards the words of the benchmark texts."""
    docs = _table(spark, tables_dir, "documents", "doc_id", "text")
    return importance.resample(docs, _table(spark, tables_dir, "benchmark", "text"))
