"""Importance resampling against a plain version, and its string table against dictionaries."""

import hashlib
import random
import re
import zlib
from collections import Counter
from math import floor, log

import numpy as np
import pytest
import xxhash

from rivulet.llm.importance import bucketed, hash_strings, intern_strings, resample
from tests.llm.rows import SCHEMA, odd_documents, prose


def features(text: str | None, n: int) -> tuple[list[bytes], int]:
    words = re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
    return [b" ".join(words[i : i + k]) for k in range(1, n + 1) for i in range(len(words) - k + 1)], len(words)


def plain_sample(docs: list[tuple], target: list, percent: int, least: int, buckets: int, n: int) -> Counter:
    """``(id, features, weight, score, rank)`` by the definition."""
    def count(texts):
        return Counter(zlib.crc32(g) % buckets for t in texts for g in features(t, n)[0])

    corpus, wanted = count([t for _, t in docs]), count(target)
    s_all, t_all = sum(corpus.values()) + buckets, sum(wanted.values()) + buckets
    rows = []
    for id_, text in docs:
        grams, words = features(text, n)
        gain = [floor(1000 * log((wanted[b] + 1) * s_all / ((corpus[b] + 1) * t_all))) for b in (zlib.crc32(g) % buckets for g in grams)]
        weight = sum(gain) // len(gain) if gain else 0
        h = int(hashlib.sha256(f"2024:{'' if id_ is None else id_}".encode()).hexdigest()[:8], 16)
        rows.append((id_, len(grams), weight, weight + floor(-1000 * log(-log((h + 0.5) / 2**32))), words >= least))
    fit = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0] is not None, r[0] or 0))
    fit = fit[: percent * len(fit) // 100]
    rank = {i: k for k, i in enumerate(map(id, fit), 1)}
    return Counter((*r[:4], rank.get(id(r))) for r in rows)


@pytest.mark.parametrize("percent, least, buckets, n", [(10, 20, 10_000, 1), (60, 1, 7, 2)])
def test_sample_equals_the_plain_one(spark, percent, least, buckets, n):
    docs = odd_documents() + [(100 + i, prose(i % 30, 15 + i % 20), None, None, None, None) for i in range(150)]
    target = [prose(i, 40) for i in range(5)] + [None, "", "x" * 100]
    found = resample(
        spark.createDataFrame(docs, SCHEMA), spark.createDataFrame([(t, 1) for t in target], "text string, score int"),
        percent=percent, least_words=least, buckets=buckets, n=n)
    assert Counter(map(tuple, found.collect())) == plain_sample([d[:2] for d in docs], target, percent, least, buckets, n)


def test_empty_tables(spark):
    docs = spark.createDataFrame(odd_documents(), SCHEMA)
    assert resample(docs.limit(0), docs).count() == 0
    assert resample(docs, docs.limit(0)).count() == docs.count()


def test_hashes_equal_the_public_ones_at_every_length():
    r = random.Random(6)
    strings = [r.randbytes(n) for n in range(80)]
    data = np.frombuffer(b"".join(strings) + bytes(8), np.uint8)
    size = np.array([len(s) for s in strings])
    found = hash_strings(data, np.cumsum(size) - size, size)
    assert found.tolist() == [xxhash.xxh64_intdigest(s) for s in strings]


def test_strings_share_a_slot_only_if_equal(monkeypatch):
    r = random.Random(7)
    strings = [bytes(r.choices(b"ab", k=r.choice([1, 3, 8, 12, 33, 70]))) for _ in range(400)]
    data = np.frombuffer(b"".join(strings) + bytes(8), np.uint8)
    size = np.array([len(s) for s in strings])
    # With one hash for all, only the bytes tell the strings apart.
    monkeypatch.setattr("rivulet.llm.importance.hash_strings", lambda data, start, size: np.zeros(len(start), np.uint64))
    slots, _ = intern_strings(data, np.cumsum(size) - size, size)
    assert len(set(zip(slots.tolist(), strings))) == len(set(strings)) == len(set(slots.tolist()))


def test_ngrams_stay_within_their_text():
    slots, text, bucket, count, words = bucketed([b"A b,a", b"", b"b", "é-É".encode()], 2, 1000)
    assert Counter(text.tolist()) == {0: 5, 2: 1, 3: 3} and words.tolist() == [3, 0, 1, 2]
    assert bucket[slots[0]] == zlib.crc32(b"a") % 1000 and count[slots[0]] == 2
