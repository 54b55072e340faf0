"""Line, exact and near-copy removal against plain versions of the same rules."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from rivulet.llm import simhash
from rivulet.llm.components import connected_components
from rivulet.llm.exact_dedup import exact_copies
from rivulet.llm.line_dedup import drop_shared_lines
from tests.llm.rows import SCHEMA, odd_documents

WHITE = " \t\n\x0b\x0c\r"


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_documents(), SCHEMA).repartition(5)


def test_shared_lines_stay_in_the_largest_document_only(docs):
    holders = defaultdict(set)
    for i, text, *_ in odd_documents():
        for line in (text or "").split("\n"):
            if len(line.strip(WHITE)) >= 40 and i is not None:
                holders[lower(line.strip(WHITE))].add(i)
    expected = Counter()
    for i, text, _, row, *_ in odd_documents():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders.get(lower(x.strip(WHITE)), ())) < 5 or i == max(holders[lower(x.strip(WHITE))])]
        expected[i, row, "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    found = drop_shared_lines(docs)
    assert found.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert Counter((r.doc_id, r.row, r.text, r.n_lines, r.n_dropped) for r in found.collect()) == expected
    assert sum(n for *_, n in expected.elements()) >= 7


@pytest.mark.parametrize("block_bytes", [16384, 700, 16])
def test_exact_copies_share_one_identity_whatever_the_block_size(docs, block_bytes):
    groups = defaultdict(list)
    for i, text, *_ in odd_documents():
        groups[text or ""].append(i)
    expected = Counter()
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        for i in ids:
            expected[i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()] += 1
    assert Counter(map(tuple, exact_copies(docs, block_bytes=block_bytes).collect())) == expected


def plain_fingerprint(text, width=4):
    words = lower(text or "").translate(str.maketrans(WHITE, " " * 6)).split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(marks, radius):
    """Smallest id reachable from each row over fingerprints within the radius."""
    left, result = set(marks), {}
    while left:
        reach, new = set(), {left.pop()}
        while new:
            reach |= new
            new = {m for m in left if any((m ^ n).bit_count() <= radius for n in new)}
            left -= new
        ids = [i for m in reach for i in marks[m] if i is not None]
        result |= {m: min(ids, default=None) for m in reach}
    return result


def test_near_copies_match_all_pairs(docs):
    marks = defaultdict(list)
    for i, text, *_ in odd_documents():
        marks[plain_fingerprint(text)].append(i)
    roots = plain_components(marks, 4)
    expected = Counter((i, f"{m:016x}", roots[m]) for m, ids in marks.items() for i in ids)
    assert Counter(map(tuple, simhash.near_copies(docs).collect())) == expected
    kept = Counter(r.doc_id for r in simhash.drop_near_copies(docs).collect())
    assert set(kept) == {i for i, _, root in expected if i == root}


@pytest.mark.parametrize("tile", [8192, 20])
def test_close_fingerprints_are_connected_also_in_split_buckets(spark, tile):
    r = np.random.default_rng(3)
    marks = [0, (1 << 64) - 1]
    for base in r.integers(0, 1 << 63, 40).tolist():
        marks += [base ^ sum(1 << int(b) for b in r.choice(64, r.integers(0, 6), replace=False)) for _ in range(6)]
    chain = [(1 << k) - 1 for k in range(0, 64, 3)]
    marks = {m: [i] for i, m in enumerate(dict.fromkeys(marks + chain))}
    signed = np.array(list(marks), np.uint64).view(np.int64).tolist()
    frame = spark.createDataFrame([(m,) for m in signed], "mark long")
    roots = {r.node: r.root for r in connected_components(simhash.near_links(frame, 4, tile)).collect()}
    found, expected = defaultdict(set), defaultdict(set)
    for mark, value, root in zip(marks, signed, map(plain_components(marks, 4).get, marks)):
        found[roots.get(value, value)].add(mark)
        expected[root].add(mark)
    assert sorted(map(sorted, found.values())) == sorted(map(sorted, expected.values()))


@pytest.mark.parametrize("before", [0, 40])
def test_a_single_close_pair_is_linked_across_words_of_a_large_bucket(before):
    marks = np.random.default_rng(8).integers(0, 1 << 64, before + 200, np.uint64)
    marks[before + 170] = marks[before + 10] ^ np.uint64(1 << 3 | 1 << 20 | 1 << 37 | 1 << 60)
    a, b = simhash.close_links(marks, np.array([0, before, before + 200][before == 0 :]), 4)
    assert (a.tolist(), b.tolist()) == ([before + 10], [before + 170])


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    for apply in (drop_shared_lines, exact_copies, simhash.near_copies, simhash.drop_near_copies):
        assert apply(none).count() == 0
