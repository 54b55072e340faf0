"""Reports on the runs of a packing job, from the tables it writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.sources.tables import read_table


def packing_report(sequences: DataFrame, pieces: DataFrame) -> DataFrame:
    """Per run: sequences, share of padding and tokens of the longest document, however it was cut.

    Pieces of sequences that are not listed are ignored. Tokens are summed per document first, so a
    run that holds most of the pieces is still spread over all tasks.
    """
    runs = sequences.groupBy("run_id").agg(F.count("*").alias("num_sequences"), F.sum("max_tokens").alias("room"))
    held = pieces.join(sequences.select("sequence_id", "run_id"), "sequence_id")
    docs = held.groupBy("run_id", "doc_id").agg(F.sum("num_tokens").alias("tokens"))
    docs = docs.groupBy("run_id").agg(F.sum("tokens").alias("used"), F.max("tokens").alias("longest_doc_tokens"))
    padding = 1 - F.try_divide(F.coalesce("used", F.lit(0)), F.col("room"))
    return runs.join(docs, "run_id", "left").select("run_id", "num_sequences", padding.alias("padding_share"), "longest_doc_tokens")


def sequence_packing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run of the packing job, how full its sequences are, to watch the packing of a growing corpus."""
    return packing_report(read_table(spark, tables_dir, "packed_sequences"), read_table(spark, tables_dir, "packed_pieces"))
