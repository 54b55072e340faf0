"""Late reviews counted by replaying the deliveries one batch after another."""

import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rivulet.operators.order import newest_before, numbered
from rivulet.plans import reviews
from tests.brute import review
from tests.conftest import data_dir


def replay(folder, n, delays, seconds):
    """``window_start, delay, messages, dropped`` from a plain run through all deliveries in order."""
    messages = {m["message_id"]: m for m in pq.read_table(f"{folder}/review_messages.parquet").to_pylist()}
    deliveries = pq.read_table(f"{folder}/review_deliveries.parquet").to_pylist()
    deliveries.sort(key=lambda d: (d["delivered_at"], d["delivery_id"]))
    newest, seen, total, lost = None, set(), Counter(), defaultdict(Counter)
    for at in range(0, len(deliveries), n):
        batch = [messages[d["message_id"]] for d in deliveries[at : at + n] if d["message_id"] in messages]
        for m in batch:
            if m["message_id"] in seen or review(m["payload"])[0]:
                continue
            seen.add(m["message_id"])
            start = m["publish_time"].timestamp() // seconds * seconds
            total[start] += 1
            for d in delays:
                lost[start][d] += newest is not None and start + seconds <= newest.timestamp() - d
        newest = max([m["publish_time"] for m in batch] + ([newest] if newest else []), default=None)
    return {(start, d, total[start], k) for start, by_delay in lost.items() for d, k in by_delay.items() if k}


@pytest.mark.parametrize("scale, n, delays, seconds", [
    ("sf0.01", 100, (0, 300, 1800, 7200), 300), ("sf0.01", 7, (60, 86_400), 900), ("odd", 1, (0, 300, 1800, 7200), 300), ("odd", 10**6, (0,), 300)])
def test_drops_equal_a_replay(spark, scale, n, delays, seconds):
    found = reviews.late_review_drops(spark, data_dir(scale), n, delays, seconds)
    found = found.withColumn("window_start", F.unix_timestamp("window_start")).collect()
    expected = replay(data_dir(scale), n, delays, seconds)
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert bool(expected) == (n < 10**6)


def test_numbers_and_running_values_cross_blocks(spark):
    values = list(range(1000))
    random.Random(1).shuffle(values)
    rows = spark.createDataFrame([(v // 300, v, (v * 7919) % 1000) for v in values], "a long, b long, v long").repartition(13)
    found = newest_before(numbered(rows, ["a", "b"]), "number", "v", block_rows=64)
    newest = None
    for r in sorted(found.collect(), key=lambda r: r.b):
        assert (r.number, r.newest) == (r.b, newest)
        newest = max(r.v, -1 if newest is None else newest)
