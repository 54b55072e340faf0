"""Resample documents towards a target collection, by the n-grams they share with it."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.common import saved

CHUNK_BYTES = 4 << 20
SHORT = 32

# Letters lower-cased, digits and all bytes of non-ASCII characters kept; the rest separates words.
FOLD = np.zeros(256, np.uint8)
for _byte in (*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)):
    FOLD[_byte] = _byte
FOLD[0x41:0x5B] = FOLD[0x61:0x7B]

# The five primes of XXH64.
P1, P2, P3, P4, P5 = (np.uint64(p) for p in (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return x << np.uint64(bits) | x >> np.uint64(64 - bits)


def _lane(data: np.ndarray, at: np.ndarray, kind: str) -> np.ndarray:
    """The number stored at each byte position ``at``, which need not be aligned."""
    kind = np.dtype(kind)
    return np.ndarray(len(data) - kind.itemsize + 1, kind, data, strides=(1,))[at].astype(np.uint64)


def hash_strings(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """XXH64 (seed 0) of each string of ``data``; ``data`` has at least 8 bytes."""
    h = P5 + size.astype(np.uint64)
    for at in range(0, SHORT - 8, 8):
        i = np.flatnonzero(size >= at + 8)
        h[i] = _turn(h[i] ^ _turn(_lane(data, start[i] + at, "<u8") * P2, 31) * P1, 27) * P1 + P4
    at = start + (size & ~7)
    i = np.flatnonzero(size & 4)
    h[i] = _turn(h[i] ^ _lane(data, at[i], "<u4") * P1, 23) * P2 + P3
    at[i] += 4
    for step in range(3):
        i = np.flatnonzero((size & 3) > step)
        h[i] = _turn(h[i] ^ data[at[i] + step] * P5, 11) * P1
    for bits, prime in ((33, P2), (29, P3)):
        h = (h ^ h >> np.uint64(bits)) * prime
    h ^= h >> np.uint64(32)
    for i in np.flatnonzero(size >= SHORT):
        h[i] = xxhash.xxh64_intdigest(data[start[i] : start[i] + size[i]])
    return h


def _equal(data: np.ndarray, size: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Whether strings of equal ``size`` that start at ``left`` and ``right`` are the same, byte for byte."""
    same = np.ones(len(size), bool)
    for at in range(0, SHORT, 8):
        i = np.flatnonzero(size > at)
        rest = np.uint64(64) - np.uint64(8) * np.minimum(size[i] - at, 8).astype(np.uint64)
        same[i] &= (_lane(data, left[i] + at, "<u8") ^ _lane(data, right[i] + at, "<u8")) << rest == 0
    for i in np.flatnonzero(same & (size > SHORT)):
        same[i] = data[left[i] : left[i] + size[i]].tobytes() == data[right[i] : right[i] + size[i]].tobytes()
    return same


def intern_strings(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``slots, holders``: each string's slot in an open-addressed table, and each slot's first holder (or -1).

    Equal strings share a slot and different ones never do: keys are probed by hash, one step further
    after each clash, and settled by comparing bytes. ``data`` ends in at least 8 spare bytes.
    """
    hashes = hash_strings(data, start, size)
    mask = (1 << int(2 * len(start)).bit_length()) - 1
    slots = (hashes & np.uint64(mask)).astype(np.int64)
    holders = np.full(mask + 1, -1, np.int64)
    left = np.arange(len(start))
    while len(left):
        free = left[holders[slots[left]] < 0]
        holders[slots[free[::-1]]] = free[::-1]
        held = holders[slots[left]]
        same = (hashes[left] == hashes[held]) & (size[left] == size[held])
        same[same] = _equal(data, size[left[same]], start[left[same]], start[held[same]])
        left = left[~same]
        slots[left] = slots[left] + 1 & mask
    return slots, holders


def ngrams(texts: list[bytes], n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``data, start, size, text, words``: all runs of 1 to ``n`` words and the text each is from; words per text.

    ``data`` holds the texts' words, lower-cased, with one space after each.
    """
    data = FOLD[np.frombuffer(b"\0".join([*texts, b""]), np.uint8)]
    ends_of = np.cumsum([len(t) + 1 for t in texts])
    letters = data != 0
    word_end = letters & ~np.append(letters[1:], False)
    keep = letters | np.insert(word_end, 0, False)[:-1]
    text_of = np.searchsorted(ends_of, np.flatnonzero(word_end), "right")
    data = np.append(data[keep], np.zeros(8, np.uint8))
    ends = np.flatnonzero(data[:-8] == 0)
    data[ends] = 0x20
    starts = np.append(0, ends[:-1] + 1)[: len(ends)]
    found = []
    for run in range(1, n + 1):
        last = np.arange(run - 1, len(ends))
        last = last[text_of[last] == text_of[last - run + 1]]
        found.append((starts[last - run + 1], ends[last] - starts[last - run + 1], text_of[last]))
    start, size, text = (np.concatenate(c) for c in zip(*found))
    return data, start, size, text, np.bincount(text_of, minlength=len(texts))


def bucketed(texts: list[bytes], n: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``slots, text, bucket, count, words``: each n-gram's slot and text; each slot's bucket and count."""
    data, start, size, text, words = ngrams(texts, n)
    slots, holders = intern_strings(data, start, size)
    bucket = np.zeros(len(holders), np.int64)
    for slot in np.flatnonzero(holders >= 0):
        at = start[holders[slot]]
        bucket[slot] = zlib.crc32(data[at : at + size[holders[slot]]]) % buckets
    return slots, text, bucket, np.bincount(slots, minlength=len(holders)), words


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """The batches cut into parts of about ``CHUNK_BYTES`` of text, with the texts of each."""
    for batch in batches:
        texts = batch.column("data")
        part = np.cumsum([len(t.as_buffer()) for t in texts]) // CHUNK_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(batch)]
        for begin, end in zip(cuts, cuts[1:]):
            if begin < end:
                yield batch.slice(begin, end - begin), texts.slice(begin, end - begin).to_pylist()


def _bytes(text_col: str) -> Column:
    return F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("data")


def bucket_counts(docs: DataFrame, text_col: str = "text", n: int = 1, buckets: int = 10_000) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket. Every task sends one row per bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(buckets, np.int64)
        for _, texts in _chunks(batches):
            _, _, bucket, found, _ = bucketed(texts, n, buckets)
            held += np.bincount(bucket, found, buckets).astype(np.int64)
        at = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(held[at])], ["bucket", "held"])

    rows = docs.select(_bytes(text_col)).mapInArrow(count, "bucket long, held long")
    counts = np.zeros(buckets, np.int64)
    for bucket, held in rows.groupBy("bucket").agg(F.sum("held")).collect():
        counts[bucket] = held
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """By bucket, 1000 times the log of how much more frequent it is in the target, with one added to each count."""
    s_all, t_all = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([floor(1000 * log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in zip(corpus.tolist(), target.tolist())])


def weigh(docs: DataFrame, gain: np.ndarray, id_col: str = "doc_id", text_col: str = "text", n: int = 1) -> DataFrame:
    """``id, n_words, n_features, weight``: the floored mean gain of each text's n-grams, 0 without any."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in _chunks(batches):
            slots, text, bucket, _, words = bucketed(texts, n, len(gain))
            size = np.bincount(text, minlength=len(texts))
            total = np.bincount(text, gain[bucket][slots], len(texts)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), *map(pa.array, (words, size, total // np.maximum(size, 1)))],
                ["id", "n_words", "n_features", "weight"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), _bytes(text_col))
    return rows.mapInArrow(score, f"id {kind}, n_words long, n_features long, weight long")


def _noise(id_: Column, seed: int) -> Column:
    """1000 times a Gumbel variate drawn from a hash of the seed and the id, floored."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    seed: int = 2024,
    n: int = 1,
    buckets: int = 10_000,
    least_words: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Draw ``percent`` of the documents without replacement, likelier the more they resemble ``target``.

    Returns one row per row of ``docs``: ``id_col, n_features, weight, score, rank``. Texts are read
    whole, null as empty. ``weight`` is the mean gain of a text's n-grams, a log ratio of their
    frequencies in ``target`` and ``docs`` by hashed bucket; ``score`` adds Gumbel noise, so that the
    highest scores are a weighted sample. Only documents of ``least_words`` words take part; ``rank``
    is null for the others and for those not drawn. Ties go to smaller ids, and rows that repeat an id
    take part each. ``target`` has a column of the same name as ``text_col``.

    Both passes over the texts run without a shuffle. Scores are whole numbers within a range set by
    the buckets, so documents are ranked from a count of each score, and only within a score.
    """
    gain = gains(bucket_counts(docs, text_col, n, buckets), bucket_counts(target, text_col, n, buckets))
    rows = weigh(docs, gain, id_col, text_col, n).withColumn("score", F.col("weight") + _noise(F.col("id"), seed))
    rows = saved(rows.withColumn("fit", F.col("n_words") >= least_words), "scores")

    held = rows.where("fit").groupBy("score").agg(F.count("*").alias("held"))
    held = held.orderBy(F.desc("score")).collect()
    drawn = sum(h for _, h in held) * percent // 100
    before, ahead = [], 0
    for score, n_held in held:
        if ahead >= drawn:
            break
        before.append((score, ahead))
        ahead += n_held
    before = rows.sparkSession.createDataFrame(before, "score long, before long")
    within = Window.partitionBy("fit", "score").orderBy("id")
    ranked = rows.join(F.broadcast(before), "score", "left")
    place = F.col("before") + F.row_number().over(within)
    rank = F.when(F.col("fit") & (place <= drawn), place).cast("long")
    return ranked.select(F.col("id").alias(id_col), "n_features", "weight", "score", rank.alias("rank"))
