"""Jobs that write: late messages, reruns, failed runs, mixed writers and sessions in other time zones."""

import os
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from rivulet.functions.json_strict import single_object
from rivulet.functions.reviews import json_string
from rivulet.functions.text import glob_regex, whitespace_tokens
from rivulet.operators import archive as A
from rivulet.operators import reviews as R
from rivulet.plans import logs, reviews
from rivulet.sources.archive import scan_archive
from rivulet.sources.messages import from_kafka
from rivulet.sources.tables import stream_files
from rivulet.streaming import logs as SL
from rivulet.streaming import reviews as SR

KEY = "k8s-pod/app_kubernetes_io/instance"
T0 = datetime(2025, 3, 6, 9)


def log_frame(spark, hour, *names):
    """Made-up log lines of one hour, one per service name."""
    rows = [(f"2025/03/06/{hour}:00:00_{hour}:59:59_S0.json", i, '{"labels":\r{"%s":"%s"}}' % (KEY, n)) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, "file_path string, line_no bigint, value string")


def names_of(frame):
    return sorted(r.category for r in frame.collect())


def add_file(frame, scratch, name):
    """Let a frame arrive in the watched folder as one file."""
    os.makedirs(f"{scratch}/in", exist_ok=True)
    frame.coalesce(1).write.parquet(f"{scratch}/tmp-{name}")
    part = next(p for p in os.listdir(f"{scratch}/tmp-{name}") if p.endswith(".parquet"))
    os.link(f"{scratch}/tmp-{name}/{part}", f"{scratch}/in/{name}.parquet")


def test_late_messages_reach_archive_and_quarantine_once(spark, scratch):
    body = '{"url": "u", "review": 2, "post_time": 1741251600000}'
    batches = [[(1, 0, body)], [(2, 240, body)], [(3, 60, body), (4, 60, "junk")], [(3, 60, body), (4, 60, "junk"), (5, 300, body)]]
    for i, batch in enumerate(batches):
        rows = [(m, T0 + timedelta(minutes=t), bytearray(b.encode())) for m, t, b in batch]
        add_file(spark.createDataFrame(rows, "message_id bigint, publish_time timestamp, payload binary"), scratch, f"b{i}")
    paths = SR.ReviewStreamPaths.under(f"{scratch}/job")
    SR.run_review_stream(stream_files(spark, f"{scratch}/in", "review_messages", 1), paths)
    assert sorted(r.message_id for r in SR.read_archive(spark, paths.archive).collect()) == [1, 2, 3, 5]
    assert [r.message_id for r in SR.read_quarantine(spark, paths.quarantine).collect()] == [4]
    archive = scan_archive(spark, paths.archive)
    assert archive.count() == 4
    assert {r.file_name for r in archive.collect()} == {"reviews-0900.00", "reviews-1000.00", "reviews-1300.00", "reviews-1400.00"}
    gaps = A.window_gaps(archive).count()
    reviews.run_compact_archive(spark, archive, f"{scratch}/compact")
    assert A.window_gaps(reviews.read_compacted_archive(spark, f"{scratch}/compact")).count() == gaps > 0


@pytest.mark.parametrize("tail,right", [("", True), (" \n", True), (",{}]", False), ("],[{}", False), (",1] junk", False), ("},{", False), ("]", False), (" x", False)])
def test_nothing_may_follow_the_object(spark, tail, right):
    text = spark.createDataFrame([('{"a": 1}' + tail,)], "t string")
    assert text.select(single_object(F.col("t"))).first()[0] is right


def test_split_replaces_only_the_hours_it_covers(spark, scratch):
    registry, out = spark.createDataFrame([("a",), ("b",)], "category string"), f"{scratch}/split"
    logs.run_split_logs(spark, log_frame(spark, "09", "a", "b"), registry, out)
    logs.run_split_logs(spark, log_frame(spark, "10", "a"), registry, out)
    found = logs.read_split_logs(spark, out).collect()
    assert sorted((r.hour, r.category) for r in found) == [("09", "a"), ("09", "b"), ("10", "a")]
    assert all("\r" in r.value for r in found)
    log_frame(spark, "09", "x").select("value").write.text(f"{out}/data/v=000000000007/category=x/day=2025-03-06/hour=09")
    assert logs.read_split_logs(spark, out).count() == 3
    logs.run_split_logs(spark, log_frame(spark, "09", "unknown"), registry, out)
    assert [(r.hour, r.category) for r in logs.read_split_logs(spark, out).collect()] == [("10", "a")]


def test_an_hour_that_became_empty_loses_its_rows_in_any_time_zone(spark, scratch):
    columns = "day string, file_name string, url string, score double, post_time bigint, processing_time bigint"
    row = ("20250306", "f", "u", 1.0, 1741251600000, 1741251600)
    spark.createDataFrame([row], columns).write.partitionBy("day").parquet(f"{scratch}/full")
    spark.createDataFrame([row], columns).where("url = 'x'").write.parquet(f"{scratch}/none/day=20250306")
    table = f"{scratch}/table"
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        reviews.run_hourly_backfill(spark, scan_archive(spark, f"{scratch}/full"), table)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r.date for r in reviews.read_hourly_table(spark, table).collect()] == [T0]
    assert reviews.run_batch_reviews(spark, f"{scratch}/full", table, "20250306", 9) == 1
    assert reviews.run_batch_reviews(spark, f"{scratch}/none", table, "20250306", 9) == 0
    assert reviews.read_hourly_table(spark, table).count() == 0


def test_compacting_one_day_keeps_the_others(spark, scratch):
    rows = [(d, "reviews-0000.00", "u", 1.0, i, i) for i, d in enumerate(["20250301", "20250302", "20250302"])]
    archive = spark.createDataFrame(rows, "archive_day string, file_name string, url string, score double, post_time bigint, processing_time bigint")
    reviews.run_compact_archive(spark, archive, f"{scratch}/a")
    reviews.run_compact_archive(spark, archive.where("archive_day = '20250302' AND post_time = 1"), f"{scratch}/a")
    found = reviews.read_compacted_archive(spark, f"{scratch}/a").groupBy("archive_day").count().collect()
    assert dict(found) == {"20250301": 1, "20250302": 1}


def test_registry_survives_failed_runs_and_mixed_writers(spark, scratch):
    root = f"{scratch}/registry"
    os.makedirs(f"{root}/v=000000000001")
    odd = spark.createDataFrame([("two\nlines",)], "category string")
    logs.run_refresh_registry(spark, root, log_frame(spark, "09", "a"), odd)

    def stream(checkpoint):
        SL.run(SL.start_registry_stream(stream_files(spark, f"{scratch}/in", "log_lines"), root, f"{scratch}/{checkpoint}"))
        return names_of(logs.read_registry(spark, root))

    add_file(log_frame(spark, "10", "b"), scratch, "one")
    assert stream("c1") == ["a", "b", "two\nlines"]
    logs.run_refresh_registry(spark, root, log_frame(spark, "11", "c"))
    add_file(log_frame(spark, "12", "d"), scratch, "two")
    assert stream("c2") == ["a", "b", "c", "d", "two\nlines"]


def test_small_codecs(spark):
    texts = spark.createDataFrame([("a b　c d\x1ce",), ("http://x/\u0085 ",)], "t string")
    assert texts.select(whitespace_tokens(F.col("t"))).first()[0] == ["a", "b", "c", "d", "e"]
    assert texts.select(json_string(F.col("t"))).collect()[1][0] == '"http://x/\\u0085\\u2028"'
    paths = spark.createDataFrame([("a1",), ("b1",), ("[1",)], "p string")
    assert [r.p for r in paths.where(F.col("p").rlike(glob_regex("[!a]1"))).collect()] == ["b1", "[1"]
    late = spark.createDataFrame([(T0, 9_000_000_000_000_000_000), (T0, -(2**63)), (T0, 1741251599500)], "publish_time timestamp, post_time bigint")
    found = R.delivery_lag(late).first()
    assert found.num_messages == 3 and found.max_lag_s > 9e15
    records = spark.createDataFrame([(None, T0, bytearray(b"x")), (None, T0, bytearray(b"y")), (bytearray(b"7"), T0, bytearray(b"z"))], "key binary, timestamp timestamp, value binary")
    assert len({r.message_id for r in from_kafka(records).collect()} - {None}) == 3
    assert Counter(names_of(spark.createDataFrame([], "category string"))) == Counter()
