"""Rejected messages replayed once, whatever fails or is run again."""

import json
import re
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from rivulet.operators import reviews as R
from rivulet.plans import reviews
from tests.brute import review, strict_loads
from tests.conftest import data_dir

T0 = datetime(2025, 3, 6, 9)


def recoverable(payload):
    """``url, score, post_time`` of a payload with numbers sent as text, or None."""
    if review(payload)[0] != "wrong_type":
        return None
    o = strict_loads(payload.decode())
    url, score, posted = o["url"], o["review"], o["post_time"]
    if isinstance(score, str) and re.fullmatch(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?", score):
        score = json.loads(score)
    if isinstance(posted, str) and re.fullmatch(r"-?(0|[1-9][0-9]*)", posted):
        posted = int(posted)
    whole = isinstance(url, str) and type(score) in (int, float) and type(posted) is int and -(2**63) <= posted < 2**63
    return (url, float(score), posted) if whole else None


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_recovered_reviews_equal_plain_ones(spark, scale):
    table = pq.read_table(f"{data_dir(scale)}/review_messages.parquet").to_pylist()
    expected = {(m["message_id"], *found) for m in table if (found := recoverable(m["payload"]))}
    got = reviews.replay_rejected_reviews(spark, data_dir(scale)).drop("publish_time").collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected) > 0


def messages(spark, payloads, first=0):
    rows = [(i, T0 + timedelta(minutes=20 * i), bytearray(p)) for i, p in enumerate(payloads, first)]
    return spark.createDataFrame(rows + rows[:1], "message_id long, publish_time timestamp, payload binary")


# Made-up payloads with numbers as text, some of them not numbers.
TEXTS = ['"4.5"', '"4"', "4", '" 4"', '"4\\n"', '""', '"+4"', '"04"', '"4."', '"NaN"', '"1e2"', "null", "[4]", '"-0"', '"٤"']


def test_only_whole_numbers_in_text_are_recovered(spark):
    payloads = [f'{{"url":"u","review":{r},"post_time":{p}}}'.encode() for r in TEXTS for p in ("7", '"7"', '"7.0"', f'"{2**63}"', '"-9"', '"7 "')]
    found = R.recovered(R.rejected(R.decode_messages(messages(spark, payloads))))
    expected = {(i, *v) for i, p in enumerate(payloads) if (v := recoverable(p))}
    assert {tuple(r) for r in found.drop("publish_time").collect()} == expected != set()


def test_replays_and_failures_add_nothing_twice(spark, scratch):
    body = '{"url":"u","review":"%s","post_time":"7"}'
    first = R.rejected(R.decode_messages(messages(spark, [(body % i).encode() for i in range(3)])))
    assert reviews.run_replay_rejects(spark, first, scratch) == 3
    assert reviews.run_replay_rejects(spark, first, scratch) == 0
    # A run that wrote its rows and failed before it ended.
    reviews.read_replayed(spark, scratch).write.partitionBy("day", "hhmm").parquet(f"{scratch}/data/v=000000000009")
    later = first.unionByName(R.rejected(R.decode_messages(messages(spark, [(body % 9).encode()], 3))))
    assert reviews.run_replay_rejects(spark, later, scratch) == 1
    rows = reviews.read_replayed(spark, scratch).collect()
    assert sorted((r.message_id, r.day, r.hhmm) for r in rows) == [
        (0, "20250306", "0900"), (1, "20250306", "0915"), (2, "20250306", "0930"), (3, "20250306", "1000")]
