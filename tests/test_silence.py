"""Silence alerts against a plain sort of all publish times."""

import os
import time
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from rivulet.plans import streams
from rivulet.schemas import REVIEW_MESSAGES
from rivulet.sources.tables import read_table, stream_files
from rivulet.streaming import silence
from rivulet.streaming.common import wait
from tests import brute
from tests.conftest import data_dir


def plain_silences(messages, limit):
    times, end = defaultdict(set), max(m.publish_time for m in messages)
    for m in messages:
        reason, found = brute.review(m.payload)
        if reason is None:
            times[found[0]].add(m.publish_time)
    for url, seen in times.items():
        seen = [*sorted(seen), None]
        for a, b in zip(seen, seen[1:]):
            seconds = ((b or end) - a).total_seconds()
            if seconds > limit:
                yield url, a, b, seconds


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("limit", [1800, 7200])
def test_alerts_of_a_whole_table(spark, limit):
    messages = read_table(spark, data_dir("odd"), "review_messages").collect()
    found = rows_of(streams.url_silence_alerts(spark, data_dir("odd"), limit))
    assert found and found == sorted(plain_silences(messages, limit), key=str)


def test_late_files_and_a_lost_run(spark, scratch):
    os.makedirs(f"{scratch}/in")
    messages = read_table(spark, data_dir("sf0.001"), "review_messages")
    parts = messages.withColumn("part", F.pmod(F.xxhash64("message_id"), F.lit(4)))

    def run():
        stream = stream_files(spark, f"{scratch}/in", "review_messages", max_files_per_trigger=1)
        wait(silence.start_silence_alerts(stream, f"{scratch}/out", f"{scratch}/ck", merge_every=2))
        return rows_of(silence.read_alerts(spark, f"{scratch}/out"))

    for part in range(4):
        parts.where(F.col("part") == part).drop("part").coalesce(1).write.parquet(f"{scratch}/tmp{part}")
        name = next(n for n in os.listdir(f"{scratch}/tmp{part}") if n.endswith(".parquet"))
        os.link(f"{scratch}/tmp{part}/{name}", f"{scratch}/in/{part}.parquet")
        found = run()
        assert found == sorted(plain_silences(parts.where(F.col("part") <= part).collect(), 1800), key=str)
        # The run was lost after its last batch was written and before the stream noted it.
        last = max((n for n in os.listdir(f"{scratch}/ck/commits") if n.isdigit()), key=int)
        for lost in (last, f".{last}.crc"):
            if os.path.exists(f"{scratch}/ck/commits/{lost}"):
                os.remove(f"{scratch}/ck/commits/{lost}")
        told = silence._alerts(spark, f"{scratch}/out").count()
        assert run() == found
        assert silence._alerts(spark, f"{scratch}/out").count() <= told


def test_an_alert_is_raised_while_nothing_arrives(spark, scratch):
    # A made-up message, published just now.
    now = datetime.now(timezone.utc)
    payload = b'{"url": "https://example.org/a", "review": 4.5, "post_time": 1}'
    rows = [(1, now - timedelta(seconds=2), payload), (2, now, payload.replace(b"/a", b"/b"))]
    spark.createDataFrame(rows, REVIEW_MESSAGES).coalesce(1).write.parquet(f"{scratch}/in")
    query = silence.start_silence_alerts(
        stream_files(spark, f"{scratch}/in", "review_messages"), f"{scratch}/out", f"{scratch}/ck", limit=5, trigger="1 second")
    try:
        until = time.monotonic() + 90
        found = []
        while len(found) < 2 and time.monotonic() < until and query.isActive:
            time.sleep(1)
            if os.path.exists(f"{scratch}/out/alerts/commits"):
                found = silence.read_alerts(spark, f"{scratch}/out").collect()
    finally:
        query.stop()
    assert sorted(r.url[-2:] for r in found) == ["/a", "/b"]
    assert all(r.resumed_at is None and r.silence_s > 5 for r in found)
