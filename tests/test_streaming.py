"""Streaming jobs: batch parity, late data, restarts and exactly-once output."""

import os
import time
from collections import Counter
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from rivulet.operators import reviews as R
from rivulet.plans import logs as LP
from rivulet.plans import reviews as RP
from rivulet.plans import streams as S
from rivulet.plans import words as WP
from rivulet.sources.tables import stream_files
from rivulet.streaming import reviews as SR
from rivulet.streaming import words as SW
from rivulet.streaming.common import wait
from tests.conftest import data_dir

T0 = datetime(2022, 11, 6, 19, 0, 0)


def _write_message_files(spark, folder, batches, first=0):
    """One Parquet file per batch of made-up messages (message_id, offset ms, url, score)."""
    for i, batch in enumerate(batches, first):
        rows = [(mid, T0 + timedelta(milliseconds=o), bytearray(
            ('{"url": "%s", "review": %s, "post_time": %d}' % (u, s, 1667761200000 + o)).encode()))
            for mid, o, u, s in batch]
        df = spark.createDataFrame(rows, "message_id bigint, publish_time timestamp, payload binary")
        df.coalesce(1).write.parquet(f"{folder}/tmp{i}")
        part = [p for p in os.listdir(f"{folder}/tmp{i}") if p.endswith(".parquet")][0]
        os.link(f"{folder}/tmp{i}/{part}", f"{folder}/in/batch-{i:03d}.parquet")


def test_late_rows_are_dropped_and_open_window_withheld(spark, scratch):
    os.makedirs(f"{scratch}/in")
    offsets = [[0, 299999, 300000], [700000], [1000000], [1000], [2000000]]
    mid = iter(range(100))
    paths = SR.ReviewStreamPaths.under(f"{scratch}/job")
    for i, batch in enumerate(offsets):
        _write_message_files(spark, scratch, [[(next(mid), o, "u", 2.0) for o in batch]], i)
        SR.run_review_stream(stream_files(spark, f"{scratch}/in", "review_messages"), paths, delay="0 seconds")
    got = sorted((r.window_start.strftime("%H:%M"), r.num_reviews) for r in SR.read_stats(spark, paths.stats).collect())
    assert got == [("19:00", 2), ("19:05", 1), ("19:10", 1), ("19:15", 1)]
    for r in SR.read_stats(spark, paths.stats).collect():
        assert r.first_date <= r.last_date


def test_redelivery_counts_once_and_restart_adds_nothing(spark, scratch):
    os.makedirs(f"{scratch}/in")
    _write_message_files(spark, scratch, [[(1, 0, "u", 2.0), (2, 1000, "u", 4.0)], [(1, 0, "u", 2.0), (3, 400000, "v", 1.0)]])
    paths = SR.ReviewStreamPaths.under(f"{scratch}/job")
    SR.run_review_stream(stream_files(spark, f"{scratch}/in", "review_messages", 1), paths, delay="0 seconds")
    first = SR.read_archive(spark, paths.archive).collect()
    assert sorted(r.message_id for r in first) == [1, 2, 3]
    assert {(r.day, r.hhmm) for r in first} == {("20221106", "1900")}
    stats = [(r.url, r.num_reviews, r.score) for r in SR.read_stats(spark, paths.stats).collect()]
    assert stats == [("u", 2, 3.0)]
    SR.run_review_stream(stream_files(spark, f"{scratch}/in", "review_messages", 1), paths, delay="0 seconds")
    assert SR.read_archive(spark, paths.archive).count() == 3
    assert SR.read_stats(spark, paths.stats).count() == 1


def _window_counts(spark, paths):
    return sorted((r.window_start.strftime("%H:%M"), r.num_reviews) for r in SR.read_stats(spark, paths.stats).collect())


def test_leftovers_of_a_failed_run_count_nowhere(spark, scratch):
    os.makedirs(f"{scratch}/in")
    _write_message_files(spark, scratch, [[(1, 0, "u", 2.0), (2, 1000, "v", "x"), (3, 600000, "u", 1.0)]])
    messages = stream_files(spark, f"{scratch}/in", "review_messages")
    paths = SR.ReviewStreamPaths.under(f"{scratch}/job")
    SR.run_review_stream(messages, paths, delay="0 seconds", stats=False)
    # What a run leaves that wrote its files and was lost before it could commit them.
    for folder, _, names in os.walk(paths.messages):
        for name in names:
            if name.startswith("part-"):
                os.link(f"{folder}/{name}", f"{folder}/part-99{name[5:]}")
    SR.run_review_stream(messages, paths, delay="0 seconds")
    assert sorted(r.message_id for r in SR.read_archive(spark, paths.archive).collect()) == [1, 3]
    assert [(r.message_id, r.reason) for r in SR.read_quarantine(spark, paths.quarantine).collect()] == [(2, "bad_json")]
    assert _window_counts(spark, paths) == [("19:00", 1)]


def test_statistics_do_not_parse_again(spark, scratch):
    os.makedirs(f"{scratch}/in")
    _write_message_files(spark, scratch, [[(1, 0, "u", 2.0)]])
    started = SR.start_review_stream(stream_files(spark, f"{scratch}/in", "review_messages"), SR.ReviewStreamPaths.under(f"{scratch}/job"))
    wait(*started)
    plans = [q._jsq.explainInternal(True) for q in started]
    assert ["from_json" in p for p in plans] == [True, False]


def test_heartbeats_close_the_windows_of_a_silent_stream(spark, scratch):
    os.makedirs(f"{scratch}/in")
    paths = SR.ReviewStreamPaths.under(f"{scratch}/job")

    def run():
        SR.run_review_stream(stream_files(spark, f"{scratch}/in", "review_messages"), paths, delay="10 minutes")
        return _window_counts(spark, paths)

    _write_message_files(spark, scratch, [[(1, 0, "u", 2.0), (2, 300000, "u", 2.0)]])
    assert run() == []
    SR.add_heartbeat(spark, paths, T0 + timedelta(minutes=12))
    assert run() == []
    # Ten minutes late is still in time, with or without heartbeats.
    _write_message_files(spark, scratch, [[(3, 299000, "u", 2.0)]], 1)
    assert run() == []
    SR.add_heartbeat(spark, paths, T0 + timedelta(minutes=20))
    assert run() == [("19:00", 2), ("19:05", 1)]
    assert run() == [("19:00", 2), ("19:05", 1)]


def test_an_idle_job_beats_by_itself(spark, scratch):
    os.makedirs(f"{scratch}/in")
    _write_message_files(spark, scratch, [[(1, 0, "u", 2.0)]])
    paths = SR.ReviewStreamPaths.under(f"{scratch}/job")
    started = SR.start_review_stream(stream_files(spark, f"{scratch}/in", "review_messages"), paths, trigger="1 second", heartbeat_seconds=0)
    try:
        end = time.monotonic() + 90
        while not _window_counts(spark, paths) and time.monotonic() < end:
            time.sleep(1)
        assert _window_counts(spark, paths) == [("19:00", 1)]
    finally:
        for query in started:
            query.stop()


def test_streaming_reviews_equal_batch_windows(spark):
    tables = data_dir("sf0.01")
    got = Counter((r.window_start, r.url, r.num_reviews, round(r.score, 9)) for r in S.streaming_reviews(spark, tables).collect())
    reviews = RP.parse_reviews(spark, tables)
    cutoff = reviews.select(F.max("publish_time")).first()[0] - timedelta(minutes=30)
    batch = R.window_stats(reviews, F.col("publish_time"), 300).where(F.col("window_end") <= F.lit(cutoff))
    want = Counter((r.window_start, r.url, r.num_reviews, round(r.score, 9)) for r in batch.collect())
    closed = Counter({k: v for k, v in got.items() if k[0] + timedelta(minutes=5) <= cutoff})
    assert closed == want


def test_archive_stream_equals_parsed_reviews(spark):
    tables = data_dir("odd")
    got = Counter((r.message_id, r.day, r.hhmm, r.url, r.score, r.post_time)
                  for r in S.review_archive_stream(spark, tables).collect())
    start = F.window("publish_time", "900 seconds").start
    want = RP.parse_reviews(spark, tables).select(
        "message_id", F.date_format(start, "yyyyMMdd").alias("day"), F.date_format(start, "HHmm").alias("hhmm"),
        "url", "score", "post_time")
    assert got == Counter(tuple(r) for r in want.collect())


def test_log_streams_equal_batch(spark):
    tables = data_dir("odd")
    registry = {r.category for r in S.streaming_categorize_logs(spark, tables).collect()}
    assert registry == {r.category for r in LP.registry_history(spark, tables).collect()}
    split = Counter(tuple(r) for r in S.streaming_split_logs(spark, tables).collect())
    assert split == Counter(tuple(r) for r in LP.split_logs_by_service(spark, tables).collect())
    counts = S.streaming_log_status_counts(spark, tables)
    totals = {r.status: r.total for r in counts.groupBy("status").agg(F.sum("num_lines").alias("total")).collect()}
    assert totals == {r.status: r.num_lines for r in LP.log_status_counts(spark, tables).collect() if r.num_lines}


def test_word_count_stream_restarts_without_recounting(spark, scratch):
    os.makedirs(f"{scratch}/in")

    def add(i, text):
        df = spark.createDataFrame([("f%d" % i, 1, text)], "file_path string, line_no bigint, value string")
        df.coalesce(1).write.parquet(f"{scratch}/tmp{i}")
        part = [p for p in os.listdir(f"{scratch}/tmp{i}") if p.endswith(".parquet")][0]
        os.link(f"{scratch}/tmp{i}/{part}", f"{scratch}/in/f{i}.parquet")

    def run():
        wait(SW.start_word_count_stream(stream_files(spark, f"{scratch}/in", "text_lines"), f"{scratch}/res", f"{scratch}/ck"))
        return {r.word: r["count"] for r in SW.read_word_counts(spark, f"{scratch}/res").collect()}

    add(0, "a b a")
    assert run() == {"a": 2, "b": 1}
    assert run() == {"a": 2, "b": 1}
    add(1, "b c")
    assert run() == {"a": 2, "b": 2, "c": 1}


def test_streaming_word_count_equals_batch(spark):
    tables = data_dir("sf0.01")
    got = Counter(tuple(r) for r in S.streaming_word_count(spark, tables).collect())
    assert got == Counter(tuple(r) for r in WP.word_count(spark, tables).collect())


def _add_log_file(spark, scratch, i, rows):
    df = spark.createDataFrame(rows, "file_path string, line_no bigint, value string")
    df.coalesce(1).write.parquet(f"{scratch}/tmp{i}")
    part = [p for p in os.listdir(f"{scratch}/tmp{i}") if p.endswith(".parquet")][0]
    os.link(f"{scratch}/tmp{i}/{part}", f"{scratch}/in/f{i}.parquet")


K = "k8s-pod/app_kubernetes_io/instance"


def test_registry_and_status_streams_restart(spark, scratch):
    from rivulet.plans.logs import read_registry
    from rivulet.streaming import logs as SL

    os.makedirs(f"{scratch}/in")
    seed = spark.createDataFrame([("cart",)], "category string")
    h9, h10 = "2025/03/06/09:00:00_09:59:59_S0.json", "2025/03/06/10:00:00_10:59:59_S0.json"
    # Made-up log lines for the test, one of them broken.
    _add_log_file(spark, scratch, 0, [(h9, 1, '{"labels":{"%s":"web"}}' % K), (h9, 2, "oops")])

    def run():
        lines = stream_files(spark, f"{scratch}/in", "log_lines")
        SL.run(SL.start_registry_stream(lines, f"{scratch}/registry", f"{scratch}/ck_r", existing=seed),
               SL.start_status_count_stream(lines, f"{scratch}/counts", f"{scratch}/ck_c"))
        names = sorted(r.category for r in read_registry(spark, f"{scratch}/registry").collect())
        counts = {(r.hour, r.status): r.num_lines for r in SL.read_status_counts(spark, f"{scratch}/counts").collect()}
        return names, counts

    assert run() == (["cart", "web"], {("2025/03/06/09", "categorized"): 1, ("2025/03/06/09", "parse_error"): 1})
    assert run() == (["cart", "web"], {("2025/03/06/09", "categorized"): 1, ("2025/03/06/09", "parse_error"): 1})
    _add_log_file(spark, scratch, 1, [(h9, 3, '{"labels":{"%s":"geo"}}' % K), (h10, 1, "{}")])
    assert run() == (["cart", "geo", "web"], {("2025/03/06/09", "categorized"): 2, ("2025/03/06/09", "parse_error"): 1,
                                              ("2025/03/06/10", "uncategorized"): 1})
    totals = SL.read_batch_counts(spark, f"{scratch}/registry").groupBy().sum().first()
    assert (totals["sum(categorized)"], totals["sum(uncategorized)"], totals["sum(parse_error)"]) == (2, 1, 1)


def test_split_stream_restart_writes_no_line_twice(spark, scratch):
    from rivulet.streaming import logs as SL

    os.makedirs(f"{scratch}/in")
    registry = spark.createDataFrame([("web",), ("007",)], "category string")
    h9 = "2025/03/06/09:00:00_09:59:59_S0.json"
    _add_log_file(spark, scratch, 0, [(h9, 1, '{"labels":{"%s":"web"}}' % K), (h9, 2, '{"labels":{"%s":"007"}}\r' % K)])

    def run():
        SL.run(SL.start_split_stream(stream_files(spark, f"{scratch}/in", "log_lines"), registry,
                                     f"{scratch}/out", f"{scratch}/ck"))
        return sorted((r.category, r.day, r.hour, r.line_no, r.value) for r in SL.read_split(spark, f"{scratch}/out").collect())

    first = run()
    assert first == [("007", "2025-03-06", "09", 2, '{"labels":{"%s":"007"}}' % K),
                     ("web", "2025-03-06", "09", 1, '{"labels":{"%s":"web"}}' % K)]
    assert run() == first
    _add_log_file(spark, scratch, 1, [(h9, 3, '{"labels":{"%s":"other"}}' % K), (h9, 4, '{"labels":{"%s":"web"}}' % K)])
    registry = spark.createDataFrame([("web",), ("007",), ("other",)], "category string")
    assert len(run()) == 3  # the registry was read once, at the first start


def test_stream_archive_feeds_the_hourly_table(spark, scratch):
    from rivulet.operators import archive as A
    from rivulet.sources.tables import stream_table

    tables = data_dir("sf0.01")
    paths = SR.ReviewStreamPaths.under(f"{scratch}/job")
    SR.run_review_stream(stream_table(spark, tables, "review_messages"), paths, stats=False)
    archived = SR.read_archive(spark, paths.archive).withColumnRenamed("day", "archive_day")
    for day, hour in (("20250306", 9), ("20250304", 0)):
        RP.run_batch_reviews(spark, paths.archive, f"{scratch}/hourly", day, hour)
        want = Counter((r.url, r.num_reviews, round(r.avg_score, 9)) for r in A.one_hour(archived, day, hour).collect())
        got = Counter((r.url, r.num_reviews, round(r.avg_score, 9)) for r in RP.read_hourly_table(spark, f"{scratch}/hourly")
                      .where(F.col("date") == F.lit(datetime.strptime(day, "%Y%m%d") + timedelta(hours=hour))).collect())
        assert got == want and sum(c for (_, c, _) in got) > 0


def test_compacting_the_stream_archive_keeps_its_rows(spark, scratch):
    from rivulet.sources.archive import scan_archive
    from rivulet.sources.tables import stream_table

    paths = SR.ReviewStreamPaths.under(f"{scratch}/job")
    SR.run_review_stream(stream_table(spark, data_dir("sf0.001"), "review_messages"), paths, stats=False)
    archive = scan_archive(spark, paths.archive)
    version = RP.run_compact_archive(spark, archive, f"{scratch}/compacted", target_bytes=1_000_000)
    back = RP.read_archive_version(spark, version)
    assert Counter(tuple(r) for r in back.collect()) == Counter(tuple(r) for r in archive.collect())
    assert back.select("archive_day").distinct().count() == archive.select("archive_day").distinct().count() > 1
