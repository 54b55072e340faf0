"""Streaming word count: counts kept current as text files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rivulet.operators.words import word_counts
from rivulet.streaming.common import append_updates, read_latest, with_trigger


def start_word_count_stream(lines: DataFrame, results: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Per-word running counts in the state store; each batch appends the words it changed."""
    w = (word_counts(lines).writeStream.outputMode("update")
         .foreachBatch(lambda df, batch_id: append_updates(df, batch_id, results))
         .option("checkpointLocation", checkpoint))
    return with_trigger(w, trigger).start()


def read_word_counts(spark: SparkSession, results: str) -> DataFrame:
    """The current counts of the word-count stream."""
    return read_latest(spark, results, "word string, count bigint", ["word"], ["count"])
