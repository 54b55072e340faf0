"""Find near copies of documents by 64-bit SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.common import saved
from rivulet.llm.components import connected_components

SLICE = 1 << 16
FULL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: str, shingle_words: int) -> int:
    """Majority vote over the bits of the hashes of all word shingles; 0 for a text without words.

    A-Z are lower-cased, words end at ASCII white space, shingles are space-joined and hashed with
    XXH64 (seed 42). Fewer words than a shingle make one shingle. A tie leaves a bit unset.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = [end - 1 for end in accumulate(len(w) + 1 for w in words)]
    width = min(shingle_words, len(words))
    starts = [0, *(end + 1 for end in ends[:-width])]
    ends = ends[width - 1 :]
    votes, hashed = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(ends), SLICE):
        found = [hashed(line[a:b], 42) for a, b in zip(starts[at : at + SLICE], ends[at : at + SLICE])]
        bits = np.unpackbits(np.array(found, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * votes > len(ends), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``id, of, mark`` per row: the id, a hash of the text and its fingerprint as a signed long."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("of"), pa.array(marks.view(np.int64))], ["id", "of", "mark"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("of"), text.alias("text"))
    return rows.mapInArrow(mark, f"id {docs.schema[id_col].dataType.simpleString()}, of long, mark long")


def close_links(marks: np.ndarray, starts: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Link the fingerprints of each group that differ in at most ``radius`` bits.

    ``marks`` holds the groups one after the other, ``starts`` where each begins and the end. Returns
    positions ``a, b``: for each set of fingerprints connected by such links, links to its first.

    Fingerprints are stored as 64 bit planes, one machine word for 64 neighbours. Every fingerprint
    meets the words its group covers; per plane one XOR and a carry-save addition update 64
    distances at once. Counters start such that they overflow just beyond the radius, and words in
    which all have done so are abandoned.
    """
    n_words = -(-len(marks) // 64)
    padded = np.zeros(n_words * 64, np.uint64)
    padded[: len(marks)] = marks
    planes = [np.packbits(((padded >> np.uint64(b)) & np.uint64(1)).astype(bool), bitorder="little").view(np.uint64) for b in range(64)]
    sizes = np.diff(starts)
    first, last = np.repeat(starts[:-1], sizes), np.repeat(starts[1:], sizes)
    spans = (last - 1) // 64 - first // 64 + 1
    ends = np.cumsum(spans)
    hits = np.empty(int(ends[-1]), np.uint64)
    for at in range(0, len(hits), SLICE):
        task = np.arange(at, min(at + SLICE, len(hits)))
        row = np.searchsorted(ends, task, "right")
        word = first[row] // 64 + task - (ends[row] - spans[row])
        low, high = np.clip(first[row] - word * 64, 0, 63), np.clip(last[row] - word * 64, 1, 64)
        valid = (FULL << low.astype(np.uint64)) & (FULL >> (64 - high).astype(np.uint64))
        hits[task] = 0
        start = (1 << radius.bit_length()) - 1 - radius
        counters = [np.full(len(task), FULL if start >> i & 1 else 0, np.uint64) for i in range(radius.bit_length())]
        # A fingerprint is no neighbour of its own.
        itself = np.where(word == row // 64, np.uint64(1) << (row % 64).astype(np.uint64), np.uint64(0))
        over, mark = ~valid | itself, marks[row]
        for b in range(64):
            carry = planes[b][word] ^ (np.uint64(0) - ((mark >> np.uint64(b)) & np.uint64(1)))
            for i, counter in enumerate(counters):
                counters[i], carry = counter ^ carry, counter & carry
            over = over | carry
            if b % 8 == 7:
                alive = over != FULL
                if 2 * alive.sum() < len(alive):
                    task, row, word, mark, over = (x[alive] for x in (task, row, word, mark, over))
                    counters = [x[alive] for x in counters]
        hits[task] = ~over

    near = np.bitwise_or.reduceat(hits, ends - spans) != 0
    a, b = [], []
    for group in np.unique(np.searchsorted(starts, np.flatnonzero(near), "right") - 1):
        begin, end = starts[group], starts[group + 1]
        table = hits[ends[begin] - spans[begin] : ends[end - 1]].reshape(end - begin, -1)
        shift = begin % 64
        todo = near[begin:end].copy()
        while todo.any():
            root = int(todo.argmax())
            new = np.array([root])
            todo[root] = False
            while len(new):
                reach = np.bitwise_or.reduce(table[new], axis=0)
                reach = np.unpackbits(reach.view(np.uint8), bitorder="little")[shift : shift + end - begin].astype(bool)
                new = np.flatnonzero(reach & todo)
                todo[new] = False
                b.append(new + begin)
                a.append(np.full(len(new), root + begin))
    none = np.empty(0, np.int64)
    return np.concatenate([none, *a]), np.concatenate([none, *b])


def near_links(marks: DataFrame, radius: int, tile: int = 8192) -> DataFrame:
    """Links ``a, b`` that connect all of the distinct ``mark`` values within ``radius`` bits.

    The 64 bits are cut into ``radius + 2`` blocks. Two close fingerprints agree in two blocks at
    least, so each is sent to one bucket per pair of blocks, and only buckets are compared. A bucket
    of more than ``tile`` fingerprints is cut into chunks and every pair of chunks compared by a task
    of its own: memory is bounded, and no link is lost.
    """
    cuts = [round(i * 64 / (radius + 2)) for i in range(radius + 3)]
    blocks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts, cuts[1:])]
    masks = [int(np.array(x | y, np.uint64).view(np.int64)) for x, y in combinations(blocks, 2)]
    rows = marks.select("mark", F.posexplode(F.array(*[F.col("mark").bitwiseAND(F.lit(m)) for m in masks])).alias("pair", "bits"))
    large = saved(rows.groupBy("pair", "bits").count().where(F.col("count") > tile), "large-buckets")
    chunks = F.ceil(F.col("count") / tile).cast("int")
    own = F.pmod(F.xxhash64("mark"), chunks).cast("int")
    tiles = F.transform(F.sequence(F.lit(0), chunks - 1), lambda j: F.least(own, j) * chunks + F.greatest(own, j))
    rows = rows.join(large, ["pair", "bits"], "left").select(
        "pair", "bits", F.explode(F.when(F.col("count").isNull(), F.array(F.lit(0))).otherwise(tiles)).alias("tile"), "mark"
    )
    rows = rows.repartition("pair", "bits", "tile").sortWithinPartitions("pair", "bits", "tile")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((4, 0), np.int64)

        def links(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
            new = np.flatnonzero(np.append(True, (rows[:3, 1:] != rows[:3, :-1]).any(axis=0)))
            sizes = np.diff(np.append(new, rows.shape[1]))
            values = rows[3][np.repeat(sizes > 1, sizes)]
            if len(values):
                starts = np.append(0, np.cumsum(sizes[sizes > 1]))
                a, b = close_links(values.view(np.uint64), starts, radius)
                yield pa.RecordBatch.from_arrays([pa.array(values[a]), pa.array(values[b])], ["a", "b"])

        for batch in batches:
            held = np.hstack([held, np.array([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])])
            ended = np.flatnonzero((held[:3, 1:] != held[:3, :-1]).any(axis=0))
            if len(ended):
                yield from links(held[:, : ended[-1] + 1])
                held = held[:, ended[-1] + 1 :]
        if held.shape[1]:
            yield from links(held)

    return rows.mapInArrow(compare, "a long, b long")


def near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """One row per row of ``docs``: ``id_col, fingerprint, component_id``.

    Documents are linked when their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest id reachable over links, the document's own included. Texts
    without words have fingerprint zero and are linked like any other. Rows without an id never
    name a component: it is null if no member has an id.

    Copies are merged before anything is compared, so a group of copies of any size counts as one
    fingerprint. Texts are read once and never shuffled.
    """
    found = _components(docs, id_col, text_col, shingle_words, radius)
    return found.select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"), "component_id"
    )


def _components(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, radius: int) -> DataFrame:
    rows = saved(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    marks = saved(rows.groupBy("mark").agg(F.min("id").alias("low")), "distinct-fingerprints")
    roots = connected_components(near_links(marks, radius))
    marks = marks.join(roots, marks["mark"] == roots["node"], "left").select("mark", "low", F.coalesce("root", "mark").alias("root"))
    lows = marks.groupBy("root").agg(F.min("low").alias("component_id"))
    return rows.join(saved(marks.join(lows, "root").select("mark", "component_id"), "components"), "mark")


def drop_near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """``docs`` with one document of each group of near copies: the one with the smallest id.

    Groups are those of ``near_copies``. Where no member has an id, all stay. Rows repeating both id
    and text of the document that stays, stay too.
    """
    found = _components(docs, id_col, text_col, shingle_words, radius)
    gone = found.where(~F.col("id").eqNullSafe(F.col("component_id"))).select("id", "of").distinct()
    text = F.coalesce(docs[text_col], F.lit(""))
    return docs.join(gone, docs[id_col].eqNullSafe(gone["id"]) & (F.xxhash64(text) == gone["of"]), "left_anti")
