"""From raw documents to packed token sequences, in five stages.

Each stage is a function of ``(spark, docs, tables_dir)``. Its result is written to the shared
checkpoint folder and read again as the next stage's ``docs``, so a failure costs one stage. All but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import line_dedup, mixing, packing, quality_classifier, queries, simhash
from rivulet.llm.common import saved
from rivulet.sources.tables import table_path


READ = ["doc_id", "text", "source"]


def carried(docs: DataFrame) -> DataFrame:
    """The columns that stages read, and the others in one, so that no stage can take one of them for its own."""
    others = [F.col(c) for c in docs.columns if c not in READ]
    return docs.select(*READ, F.struct(F.lit(None).alias("none"), *others).alias("carried"))


def restored(found: DataFrame, docs: DataFrame) -> DataFrame:
    """``found``, a result for rows of :func:`carried`, with the columns of ``docs``."""
    return found.select(*(F.col(c) if c in READ else F.col("carried")[c].alias(c) for c in docs.columns))


def drop_poor_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that a classifier fitted on the labelled ones grades as poor or toxic."""
    model = quality_classifier.train(docs, queries.rated_documents(spark, tables_dir))
    return restored(quality_classifier.grade_documents(carried(docs), model).where("kept"), docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines found in many documents; ``n_chars`` follows the new text."""
    kept = restored(line_dedup.drop_shared_lines(carried(docs)), docs)
    return kept.withColumn("n_chars", F.char_length("text").cast("long"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out or repeat documents until the sources have their target shares of all words."""
    sized = saved(mixing.by_source(docs.select("doc_id", "source", "text")).drop("text"), "document-sizes")
    sizes = mixing.source_sizes(sized)
    targets = mixing.share_out(sizes, queries.cycled_weights(sizes))
    mixed = mixing.mix_sources(mixing.by_source(carried(docs)), targets)
    return restored(mixed.select("*", F.explode(F.array_repeat(F.lit(1), F.col("copies")))), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of at most 2048 tokens."""
    return packing.pack_documents(docs, queries.ranks_file())


STAGES = [
    ("quality classifier", drop_poor_texts),
    ("line dedup", drop_shared_lines),
    ("near-copy removal", drop_near_copies),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed sequences."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
