"""Every query with reference SQL returns the same multiset of rows as DuckDB."""

import pytest

from rivulet.plans import logs, packing, reviews, streams, words
from rivulet.plans.reference import reference_names, reference_sql
from tests.compare import diff, rows_of_duckdb, rows_of_spark
from tests.conftest import data_dir

QUERIES = {
    "hourly_backfill": reviews.hourly_backfill,
    "batch_reviews": reviews.batch_reviews,
    "cogroup_totals_counts": reviews.cogroup_totals_counts,
    "window_stats_backfill": reviews.window_stats_backfill,
    "dedup_review_archive": reviews.dedup_review_archive,
    "archive_file_counts": reviews.archive_file_counts,
    "archive_gaps": reviews.archive_gaps,
    "url_score_histogram": reviews.url_score_histogram,
    "daily_url_summary": reviews.daily_url_summary,
    "url_score_summary": reviews.url_score_summary,
    "midnight_slot_mismatch": reviews.midnight_slot_mismatch,
    "review_processing_lag": reviews.review_processing_lag,
    "dedup_hourly_stats": reviews.dedup_hourly_stats,
    "hourly_stats_upsert": reviews.hourly_stats_upsert,
    "hourly_stats_reconcile": reviews.hourly_stats_reconcile,
    "redelivered_messages": reviews.redelivered_messages,
    "tokenize_words": words.tokenize_words,
    "word_count": words.word_count,
    "wordcount": words.wordcount,
    "word_count_by_file": words.word_count_by_file,
    "word_document_frequency": words.word_document_frequency,
    "top_words": words.top_words,
    "duplicate_log_lines": logs.duplicate_log_lines,
    "compact_review_archive": reviews.compact_review_archive,
    "url_variant_groups": reviews.url_variant_groups,
    "text_file_stats": words.text_file_stats,
    "file_keywords": words.file_keywords,
    "text_search_index": words.text_search_index,
    "url_score_shifts": reviews.url_score_shifts,
    "sequence_packing_report": packing.sequence_packing_report,
    "registry_versions": logs.registry_versions,
    "streaming_word_count": streams.streaming_word_count,
}


def test_every_reference_has_a_query():
    assert set(reference_names()) == set(QUERIES)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference(spark, name, scale):
    tables = data_dir(scale)
    got = rows_of_spark(QUERIES[name](spark, tables))
    want = rows_of_duckdb(reference_sql(name), tables)
    assert got == want, diff(got, want)
