"""Removal of repeated passages against a plain search for every window."""

import random
from collections import Counter

import pytest

from rivulet.llm.repeats import drop_repeats
from tests.llm.rows import SCHEMA, odd_documents, prose


def plain(rows, length):
    first = {}
    texts = [(i, (t or "").encode()) for i, t, *_ in rows]
    for i, data in texts:
        for k in range(len(data) - length + 1):
            if i is not None:
                first[data[k : k + length]] = min(i, first.get(data[k : k + length], i))
    for i, data in texts:
        gone = bytearray(len(data))
        for k in range(len(data) - length + 1):
            if i is not None and first[data[k : k + length]] < i:
                gone[k : k + length] = b"\1" * length
        yield i, len(data), sum(gone), len(bytes(gone).replace(b"\0", b" ").split()), bytes(b for b, g in zip(data, gone) if not g)


def spliced(seed):
    """Made-up documents cut from one another at random places, so that matches end anywhere."""
    r, pool = random.Random(seed), [prose(i, 40) for i in range(6)] + ["ab" * 90, "é" * 70, "x" * 49, "y" * 50]
    rows = []
    for i in r.sample(range(1000), 60):
        parts = [(s := r.choice(pool))[(a := r.randrange(len(s))) : a + r.randrange(120)] for _ in range(4)]
        rows.append((i, r.choice(["", " ", "\n"]).join(parts), None, None, None, None))
        pool.append(rows[-1][1] or "z")
    return rows


@pytest.mark.parametrize("rows", [odd_documents(), spliced(1), spliced(2)])
@pytest.mark.parametrize("batch", [10000, 7])
def test_repeats_match_a_plain_search(spark, rows, batch):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        found = drop_repeats(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    got = Counter((r.doc_id, r.n_bytes, sum(s.end - s.begin for s in r.spans), len(r.spans), bytes(r.kept)) for r in found)
    assert got == Counter(plain(rows, 50))


def test_no_rows(spark):
    assert drop_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
