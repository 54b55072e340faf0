"""Physical plans: no Python on the hot path, pushdown at the scan, map-side limits and bounded broadcasts."""

import pytest

from rivulet.plans import logs, reviews, words
from tests.conftest import data_dir

BATCH = [
    logs.parse_log_entries, logs.categorize_logs, logs.log_status_counts, logs.filter_logs,
    logs.split_logs_by_service, logs.log_sample_per_service, logs.log_volume_anomalies, logs.late_log_entries,
    logs.uncategorized_reasons, logs.duplicate_log_lines, reviews.parse_reviews, reviews.review_rejects,
    reviews.daily_url_stats, reviews.hourly_backfill, reviews.publish_reviews, reviews.hourly_stats_reconcile,
    words.word_count, words.top_words, words.approx_top_words,
]


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", BATCH, ids=lambda q: q.__name__)
def test_no_python_in_plan(spark, query):
    plan = _plan(query(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF"):
        assert node not in plan


def test_day_filter_reaches_the_scan(spark):
    df = reviews.batch_reviews(spark, data_dir("sf0.001"))
    scan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(archive_day,20250306)" in scan


def test_hour_filter_reaches_the_scan(spark):
    plan = _plan(logs.refresh_category_registry(spark, data_dir("sf0.001")))
    assert "StringStartsWith(file_path,2025/03/06/09)" in plan


def test_sample_limits_before_the_shuffle(spark):
    plan = _plan(logs.log_sample_per_service(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_small_registry_is_broadcast(spark):
    plan = _plan(logs.split_logs_by_service(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


# A line is read twice: to see that nothing follows its object, and for its labels.
LINE_PASSES = 2


def test_log_line_is_parsed_once(spark):
    df = logs.categorize_logs(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == LINE_PASSES


def test_anomalies_parse_each_line_once(spark):
    plan = logs.log_volume_anomalies(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == LINE_PASSES


def test_duplicate_lines_shuffle_the_text_once(spark):
    plan = logs.duplicate_log_lines(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan
