"""Cut passages that an earlier document already holds, byte for byte."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GRAM = 16
REACH = 64
MIX = np.uint64(0x9E3779B97F4A7C15)


def _hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` (8 or more) bytes from each position of ``data`` that has so many."""
    words = data.astype(np.uint64)
    for step in (1, 2, 4):
        words = words[:-step] | words[step:] << np.uint64(8 * step)
    n = len(data) - length + 1
    found = np.zeros(n, np.uint64)
    for at in [*range(0, length - 7, 8), *([length - 8] if length % 8 else [])]:
        found = (found ^ words[at : at + n]) * MIX
        found ^= found >> np.uint64(32)
    return found


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values, done = np.minimum(values[:-step], values[step:]), done + step
    return values


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """``keys, starts`` of the runs of windows with one key, over all windows of ``length`` bytes.

    A window's key is the smallest hash of its ``GRAM``-byte strings. It depends on the window's
    content alone, so equal windows have equal keys, and neighbours mostly share theirs: there is
    about one run for every ``(length - GRAM) / 2`` bytes.
    """
    if len(data) < length:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    low = _lowest(_hashes(data, GRAM), length - GRAM + 1)
    starts = np.flatnonzero(np.append(True, low[1:] != low[:-1]))
    return low[starts], starts


def spans_of(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], marked.astype(np.int8), [0]])))
    return edges[::2], edges[1::2]


def stretches(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """``begins, ends`` of overlapping stretches of at least ``length`` bytes that equal texts have in common.

    A text is cut where the hash of ``GRAM`` bytes is the smallest within ``REACH`` on either side, and a
    stretch is two neighbouring pieces. Cuts depend on the bytes around them alone, so they fall alike in copies.
    """
    cuts = np.empty(0, np.int64)
    if len(data) > 2 * REACH + GRAM:
        hashes = _hashes(data, GRAM)
        cuts = np.flatnonzero(hashes[REACH:-REACH] == _lowest(hashes, 2 * REACH + 1)) + REACH
    cuts = np.concatenate([[0], cuts, [len(data)]])
    begins, ends = (cuts[:-2], cuts[2:]) if len(cuts) > 2 else (cuts[:1], cuts[1:])
    long = ends - begins >= length
    return begins[long], ends[long]


def _known_stretches(docs: DataFrame, length: int) -> DataFrame:
    """``id, known``: for each document, the stretches that one of smaller id has too, as ``at, size``.

    ``at`` holds half of the text's hash and the place where the stretch begins.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part, digests, found = batch.slice(at, 256), [], []
                for of, text in zip(part.column("of").to_pylist(), part.column("data")):
                    data = memoryview(text.as_buffer())
                    begins, ends = stretches(np.frombuffer(data, np.uint8), length)
                    digests += [xxhash.xxh3_128_digest(data[b:e]) for b, e in zip(begins.tolist(), ends.tolist())]
                    found.append(((of >> 32 << 32) + begins, ends - begins))
                ids = part.column("id").take(pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found])))
                x, y = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
                places, sizes = (np.concatenate(c).astype(np.int64) for c in zip(*found))
                yield pa.RecordBatch.from_arrays([*map(pa.array, (x, y, places, sizes)), ids], ["x", "y", "at", "size", "id"])

    kind = docs.schema["id"].dataType.simpleString()
    rows = docs.where("id IS NOT NULL").select("id", "of", "data").mapInArrow(cut, f"x long, y long, at long, size long, id {kind}")
    rows = rows.select("id", "at", "size", F.min("id").over(Window.partitionBy("x", "y")).alias("low")).where("low < id")
    return rows.groupBy("id").agg(F.collect_set(F.struct("at", "size")).alias("known"))


def _known_spans(of: int, known: pa.Scalar) -> list[tuple[int, int]]:
    """Begin and end of the known stretches in the text whose hash is ``of``."""
    return [(k["at"] & 0xFFFFFFFF, (k["at"] & 0xFFFFFFFF) + k["size"]) for k in known.as_py() or () if k["at"] >> 32 == of >> 32]


def _open_runs(part: pa.RecordBatch, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``keys, starts, ends`` for each text: the runs of :func:`anchors` with a window outside all known stretches."""
    for of, text, known in zip(part.column("of").to_pylist(), part.column("data"), part.column("known")):
        data = np.frombuffer(text.as_buffer(), np.uint8)
        keys, starts = anchors(data, length)
        ends = np.append(starts[1:], max(0, len(data) - length + 1))[: len(starts)]
        spans = _known_spans(of, known)
        if spans and len(starts):
            covered = np.zeros(len(data) - length + 2, np.int64)
            for begin, end in spans:
                covered[begin] += 1
                covered[end - length + 1] -= 1
            unknown = np.append(0, np.cumsum(np.cumsum(covered[:-1]) == 0))
            kept = unknown[ends] > unknown[starts]
            keys, starts, ends = keys[kept], starts[kept], ends[kept]
        yield keys.view(np.int64), starts, ends + length - 1


def _shared_keys(docs: DataFrame, length: int) -> DataFrame:
    """``id, keys``: for each document, the keys of its open windows that another document has too."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                found = [np.unique(keys) for keys, _, _ in _open_runs(part, length)]
                ids = part.column("id").take(pa.array(np.repeat(np.arange(len(found)), [len(k) for k in found])))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), ids], ["key", "id"])

    kind = docs.schema["id"].dataType.simpleString()
    rows = docs.select("id", "of", "data", "known").mapInArrow(keys, f"key long, id {kind}").where("id IS NOT NULL")
    holders = Window.partitionBy("key")
    rows = rows.select("key", "id", F.min("id").over(holders).alias("low"), F.max("id").over(holders).alias("high"))
    return rows.where("low < high").groupBy("id").agg(F.collect_set("key").alias("keys"))


def _passages(docs: DataFrame, length: int) -> DataFrame:
    """The text around every shared key: ``key, id, of, start, passage``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part, rows = batch.slice(at, 256), []
                for i, (text, shared, runs) in enumerate(zip(part.column("data"), part.column("keys"), _open_runs(part, length))):
                    if not shared.is_valid:
                        continue
                    data = text.as_py()
                    held = np.isin(runs[0], shared.values.to_numpy())
                    rows += [(k, i, s, data[s:e]) for k, s, e in zip(*(r[held].tolist() for r in runs))]
                index = pa.array([r[1] for r in rows], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[0] for r in rows], pa.int64()), part.column("id").take(index), part.column("of").take(index), pa.array([r[2] for r in rows], pa.int64()), pa.array([r[3] for r in rows], pa.binary())],
                    ["key", "id", "of", "start", "passage"],
                )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "of", "data", "known", "keys").mapInArrow(cut, f"key long, id {kind}, of long, start long, passage binary")


def _repeated_spans(passages: DataFrame, length: int) -> DataFrame:
    """``id, of, begin, end`` of what a document with a smaller id holds, from passages sorted by key and id."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            old = len(held) if held is not None else 0
            rows = pa.concat_batches([held, batch]) if old else batch
            sizes = np.array([len(p.as_buffer()) for p in rows.column("passage")], np.int64)
            data = np.frombuffer(b"".join(rows.column("passage").to_pylist()), np.uint8)
            ends = np.cumsum(sizes)
            row = np.repeat(np.arange(len(rows)), sizes)[: len(data) - length + 1]
            at = np.flatnonzero(np.arange(len(row)) + length <= ends[row])
            row, marks = row[at], _hashes(data, length)[at]
            # Rows come by rising id, so the first of equal windows is that of the smallest one.
            order = np.argsort(marks, kind="stable")
            new = np.append(True, marks[order][1:] != marks[order][:-1])
            first = np.empty(len(row), np.int64)
            first[order] = order[np.flatnonzero(new)][np.cumsum(new) - 1]
            holder = np.unique(np.array(rows.column("id").to_pylist()), return_inverse=True)[1]
            repeated = holder[row] > holder[row[first]]

            covered = np.zeros(len(data) + 1, np.int64)
            late = repeated & (row >= old)
            covered[at[late]] += 1
            covered[at[late] + length] -= 1
            covered = np.append(np.cumsum(covered[:-1]) > 0, False)
            # A gap after each row keeps spans of neighbouring rows apart.
            begin, end = spans_of(np.insert(covered, ends, False))
            of = np.searchsorted(ends + np.arange(1, len(ends) + 1), begin, "right")
            shift = rows.column("start").to_numpy()[of] - (ends - sizes + np.arange(len(ends)))[of]
            yield pa.RecordBatch.from_arrays(
                [rows.column("id").take(pa.array(of)), rows.column("of").take(pa.array(of)), pa.array(begin + shift), pa.array(end + shift)],
                ["id", "of", "begin", "end"],
            )
            # Later rows of the last key need only those passages that brought something new.
            keys = rows.column("key").to_numpy()
            fresh = np.bincount(row[np.unique(first)], minlength=len(rows)) > 0
            held = rows.filter(pa.array(fresh & (keys == keys[-1])))

    kind = passages.schema["id"].dataType.simpleString()
    rows = passages.repartition("key").sortWithinPartitions("key", "id")
    return rows.mapInArrow(compare, f"id {kind}, of long, begin long, end long")


def drop_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50) -> DataFrame:
    """Remove every byte inside a ``length``-byte string that also starts in a document of smaller id.

    Returns one row per row of ``docs``: ``id_col``, ``n_bytes``, ``spans`` (sorted, disjoint ``begin,
    end`` of what was removed) and ``kept`` (the remaining bytes, which may cut a character). Texts are
    compared as they came, as UTF-8; null counts as empty. Rows without an id stay whole and cause
    no removal; rows that repeat an id don't affect each other.

    Long repeats go first: stretches of some hundred bytes are compared by 128-bit digest. A window inside
    one that a smaller id holds needs no further search, and no other document needs it here, as it can
    be found there. Every other window of ``length`` bytes is filed under a key drawn from its content. Keys found in one
    document only are left behind; the passages around the others are sorted by key and id, and a
    window is a repeat if an earlier row has it. A passage with very many copies is streamed, and
    only its distinct content is held. Windows are compared by 64-bit hash among those of one batch.
    The texts are shuffled once: both joins read the same exchange.
    """
    data = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(data).alias("of"), data.alias("data"))
    rows = rows.join(_known_stretches(rows, length), "id", "left")
    # Left joins throughout, as an inner one would filter the texts and shuffle them once more.
    spans = _repeated_spans(_passages(rows.join(_shared_keys(rows, length), "id", "left"), length), length)
    spans = spans.groupBy("id").agg(F.collect_set(F.struct("of", "begin", "end")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found, kept = [], [], []
            for of, text, known, spans in zip(*(batch.column(c) for c in ("of", "data", "known", "spans"))):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                gone = np.zeros(len(data), bool)
                for begin, end in _known_spans(of.as_py(), known):
                    gone[begin:end] = True
                for span in spans.as_py() or ():
                    if span["of"] == of.as_py():
                        gone[span["begin"] : span["end"]] = True
                sizes.append(len(data))
                found.append([{"begin": int(a), "end": int(b)} for a, b in zip(*spans_of(gone))])
                kept.append(data[~gone].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(found, pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())],
                [id_col, "n_bytes", "spans", "kept"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, n_bytes long, spans array<struct<begin: long, end: long>>, kept binary"
    return rows.join(spans, "id", "left").select("id", "of", "data", "known", "spans").mapInArrow(cut, schema)
