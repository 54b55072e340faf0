"""URL rules, quality rules, shards, mixtures and packing against plain versions of the same rules."""

import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from rivulet.llm import mixing, packing
from rivulet.llm.quality_rules import judge_quality
from rivulet.llm.sharding import assign_shards, place_groups
from rivulet.llm.url_filter import judge_urls
from tests.llm.rows import SCHEMA, odd_documents

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/de/", "block"), ("org", "/é?", "block")]
URLS = [
    "http://a.example.org/en/1", "http://a.EXAMPLE.org/en/12?x=/es/", "https://example.org/es/", "https://example.org/es", "http://org/",
    "http://myexample.org/es/", "http://x.com/de/#a", "http://x.com#/de/", "x.com/de/", None, "", "://", "http://.org/", "http://org./", "http://a.org:80/",
    "http://a.b.c.d.example.org/en/1" + "/x" * 4000, "ftp://u@example.org/es/http://x.com/de/", "http://é.org/é\nb",
]


def test_urls_are_judged_by_the_longest_fitting_rule(spark):
    rows = [(i, u, "own") for i, u in enumerate(URLS)] + [(0, URLS[0], "own"), (None, URLS[2], None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, rule string")
    expected = Counter()
    for i, url, _ in rows:
        rest = (url or "").partition("://")[2]
        host = re.match("[^/?#]*", rest)[0]
        path = re.match("[^?#]*", rest[len(host) :])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fits = [(len(h + p), h + p, v) for h, p, v in RULES if f".{host}".endswith(f".{h}") and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        expected[i, host, path, rule, verdict] += 1
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = judge_urls(pages, rules)
    assert Counter((r.page_id, r.host, r.path, r.rule, r.verdict) for r in found.collect()) == expected
    assert {r.verdict for r in judge_urls(pages, rules.limit(0)).collect()} == {"allow"}
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_quality_measures_and_verdicts(spark):
    texts = [t for _, t, *_ in odd_documents()] + ["a b c a b c d", "a a a a a", "x\n\nx\n x\nx", "#*$ %&| <> ok", "a b c d a b c", "!! " * 5 + "the cat"]
    expected = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        inside = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i : i + 3])] > 1}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected.append((text, len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside)))
    docs = spark.createDataFrame([(t, 1, "m") for t in texts], "text string, n_words int, found string")
    found = judge_quality(docs)
    got = [(r.text, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found.collect()]
    assert Counter(got) == Counter(expected)
    assert {r.passed for r in found.where("text is null or text = ''").collect()} == {False}
    failed = {tuple(r.failed) for r in found.where("text like '#*$%'").collect()}
    assert "symbols" in failed.pop()


def test_shards_have_near_equal_bytes_and_keep_equal_texts_together(spark):
    rows = odd_documents()[:-5] + [(1000 + i, "w" * (100 + i % 50), None, None, None, None) for i in range(3000)]
    rows += [(9000 + i, "a text with very many copies", None, None, None, None) for i in range(2500)]
    found = assign_shards(spark.createDataFrame(rows, SCHEMA), shards=8).collect()
    texts = {i: t or "" for i, t, *_ in rows}
    assert sorted(r.doc_id for r in found) == sorted(texts)
    size, slots, homes = Counter(), defaultdict(list), defaultdict(set)
    for r in found:
        data = texts[r.doc_id].encode()
        assert (r.size, r.text_crc32) == (len(data) + 16, zlib.crc32(data))
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
        homes[texts[r.doc_id]].add(r.shard)
    share, longest = sum(size.values()) / 8, max(r.size for r in found)
    assert len(size) == 8 and max(abs(s - share) for s in size.values()) <= longest + 0.02 * share
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(len(h) > 1 for h in homes.values()) <= 7
    odd = spark.createDataFrame(odd_documents(), SCHEMA)
    assert assign_shards(odd).count() == odd.count() and assign_shards(odd.limit(0)).count() == 0


def test_every_group_that_fits_a_shard_stays_whole(spark):
    # Copies of long texts among short ones: a group may hold most of a shard.
    texts = [f"{i}" * (40 * (i % 60) ** 2) for i in range(300) for _ in range(1 + i % 3)] + ["more than a shard" * 90_000] * 12
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = assign_shards(docs, shards=10).collect()
    homes, size, slots = defaultdict(set), Counter(), defaultdict(list)
    for r in found:
        homes[texts[r.doc_id]].add(r.shard)
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    share = sum(size.values()) / 10
    held = {t: (len(t) + 16) * n for t, n in Counter(texts).items()}
    assert {len(homes[t]) for t in held if held[t] <= share} == {1}
    assert max(size.values()) <= share * 1.02 + len(texts[-1])


def test_groups_are_placed_evenly():
    for groups, rest in [({}, 100), ({1: 50}, 0), ({1: 50, 2: 30, 3: 30}, 40), ({i: 7 for i in range(9)}, 1)]:
        homes, room = place_groups(groups, rest, 4)
        size = Counter({s: r for s, r in enumerate(room)})
        for g, s in homes.items():
            size[s] += groups[g]
        assert round(sum(room)) == rest and set(homes) == set(groups)
        level = max((size[s] for s in range(4) if room[s]), default=0)
        assert all(abs(size[s] - level) < 1e-6 for s in range(4) if room[s]) and all(size[s] >= level - 1e-6 for s in range(4))



def test_a_very_frequent_text_does_not_part_the_copies_of_others(spark):
    texts = [f"{i % 1500} " + "w" * 100 for i in range(4500)] + ["f" * 100] * 2500
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    homes, size = defaultdict(set), Counter()
    for r in assign_shards(docs, shards=8).collect():
        homes[texts[r.doc_id]].add(r.shard)
        size[r.shard] += r.size
    assert [t[0] for t, h in homes.items() if len(h) > 1] == ["f"]
    assert max(size.values()) - min(size.values()) <= 0.04 * sum(size.values()) / 8


def test_targets_stop_at_three_times_the_size():
    targets = mixing.share_out({"a": 10, "b": 1000, None: 1000}, {"a": 5, "b": 2, None: 1})
    assert targets == {"a": 30, "b": pytest.approx(1980 * 2 / 3), None: pytest.approx(660)}
    assert mixing.share_out({}, {}) == {} and mixing.share_out({"a": 0}, {"a": 1}) == {"a": 0}


def test_cheapest_flow_fills_overlapping_sources_before_repeating():
    taken = mixing.route({("a",): 100, ("a", "b"): 100, ("b",): 10}, {"a": 100, "b": 110})
    assert taken == {("a",): 100, ("a", "b"): 100, ("b",): 10}
    assert mixing.route({("a",): 10}, {"a": 25, "c": 5}) == {("a",): 25}


def test_mixture_meets_its_targets_within_a_document_and_repeats_exactly(spark):
    rows = [(i, ["a", "b", None][min(i % 7, 2)], 1 + i * i % 97) for i in range(4000)] + [(None, "a", 5), (7, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long").selectExpr("*", "array(source) AS sources")
    sizes = mixing.source_sizes(docs)
    targets = mixing.share_out(sizes, {"a": 5, "b": 1, None: 2})
    mixed = mixing.mix_sources(docs, targets)
    taken = Counter()
    for r in mixed.collect():
        assert 0 <= r.copies <= 3
        taken[r.source] += r.copies * (r.size or 0)
    assert all(abs(taken[s] - targets[s]) <= 97 for s in sizes)
    again = mixing.mix_sources(docs.repartition(3), targets)
    assert Counter(map(str, mixed.collect())) == Counter(map(str, again.collect()))
    assert mixing.mix_sources(docs.limit(0), {}).count() == 0


def test_packing_is_an_exact_round_trip_with_little_padding(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rows = odd_documents() + [(500, "a <|endoftext|> b\r\n\n  c’s 1234", None, None, None, None)]
    expected = Counter((i, tuple(plain.encode(t or "", add_special_tokens=False).ids) + (1,)) for i, t, *_ in rows)
    docs = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    ranks = os.path.join(folder, "byte_bpe_50k.tiktoken")
    pieces = packing.pack_documents(docs, ranks, length=512).collect()
    ids = defaultdict(list)
    for p in pieces:
        piece = np.frombuffer(p.ids, "<u4").tolist()
        assert len(piece) == p.length > 0
        ids[p.doc_id, p.doc_tokens].append((p.start, piece))
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 512
    once = {k: v for k, v in expected.items() if v == 1}
    for (i, tokens), _ in once.items():
        assert sum((piece for _, piece in sorted(ids[i, len(tokens)])), []) == list(tokens)
    assert sum(p.length for p in pieces) == sum(len(t) for _, t in expected.elements())
    assert packing.pack_documents(docs.limit(0), ranks).count() == 0


def test_first_fit_decreasing_uses_the_first_bin_with_room():
    sizes = np.array([4, 8, 1, 4, 2, 1])
    bins, offsets = packing.first_fit_decreasing(sizes, 10)
    assert bins.tolist() == [1, 0, 1, 1, 0, 1] and offsets.tolist() == [0, 0, 8, 4, 8, 9]
