"""Pack documents into token sequences of one length with little padding."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How byte-level BPE vocabularies of this kind split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Stands for one token of its own, which follows those of the rank file.
END_OF_TEXT = "<|endoftext|>"
PIECES = "start long, length int, ids binary, doc_tokens long, sequence_id long, offset int"


@lru_cache(maxsize=1)
def load_tokenizer(ranks_file: str):
    """The tokenizer of a rank file (one base64 token and its id per line) and ``END_OF_TEXT``."""
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: max(ranks.values()) + 1})


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every piece: largest first, each into the first bin with room for it.

    The free space of all bins is the leaves of a tournament tree whose inner nodes hold the most
    free space below them, so the first bin with room is found in one descent.
    """
    leaves = 1 << max(0, len(sizes) - 1).bit_length()
    free = [capacity] * (2 * leaves)
    bins, offsets = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    order = np.argsort(-sizes, kind="stable")
    for piece, size in zip(order.tolist(), sizes[order].tolist()):
        node = 1
        while node < leaves:
            node *= 2
            if free[node] < size:
                node += 1
        bins[piece], offsets[piece] = node - leaves, capacity - free[node]
        free[node] -= size
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return bins, offsets


def pack_documents(
    docs: DataFrame,
    ranks_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = 2048,
    end_id: int = 1,
    group_docs: int = 4096,
    group_tokens: int = 1 << 23,
    seed: int = 0,
) -> DataFrame:
    """Tokenise ``docs`` and return the pieces of all sequences, one row each.

    A document's tokens are those of its text and ``end_id``; a null text counts as empty. Documents
    longer than ``length`` are cut into full sequences and a rest. Columns: ``id_col``, ``start`` (the
    document's tokens before the piece), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. Repeated rows are packed each time.

    Rows are dealt out at random (by a seeded hash, so reruns over the same files agree) and each
    task packs groups of ``group_docs`` documents, or fewer once they hold ``group_tokens``. That is
    the one shuffle; memory is bounded by a group, and no key can make a group grow.

    ``ranks_file`` must exist on every machine.
    """
    place = F.xxhash64(F.lit(seed), F.monotonically_increasing_id())
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), place.alias("place"))
    rows = rows.repartition("place").sortWithinPartitions("place").select("id", "text")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = partial(load_tokenizer(ranks_file).encode, allowed_special="all")
        sequence = TaskContext.get().partitionId() << 33
        ids, tokens, held = [], [], 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            doc = np.repeat(np.arange(len(tokens)), [-(-len(t) // length) for t in tokens])
            starts = np.concatenate([np.arange(0, len(t), length) for t in tokens])
            totals = np.array([len(t) for t in tokens])[doc]
            sizes = np.minimum(length, totals - starts)
            bins, offsets = first_fit_decreasing(sizes, length)
            order = np.lexsort((offsets, bins))
            for part in np.array_split(order, len(order) // 2048 + 1):
                pieces = [tokens[d][s : s + n].tobytes() for d, s, n in zip(doc[part], starts[part], sizes[part])]
                columns = [starts[part], sizes[part].astype(np.int32), pa.array(pieces, pa.binary()), totals[part], sequence + bins[part], offsets[part].astype(np.int32)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids[d] for d in doc[part]], id_type), *map(pa.array, columns)],
                    [id_col, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
                )
            sequence += int(bins.max()) + 1

        for batch in batches:
            id_type = batch.schema.field("id").type
            for key, text in zip(batch.column("id"), batch.column("text")):
                ids.append(key.as_py())
                tokens.append(np.array([*encode(text.as_py()), end_id], "<u4"))
                held += len(tokens[-1])
                if len(tokens) >= group_docs or held >= group_tokens:
                    yield from packed()
                    ids, tokens, held = [], [], 0
        if tokens:
            yield from packed()

    kind = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(pack, f"`{id_col}` {kind}, {PIECES}")
