"""The trie of conversations that begin alike: what each shared beginning saves and where it leads."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.common import saved, word_count

BLOCK = 4096
KEY = ["x", "y"]
SUMS = ["n_leaves", "saved_tokens"]


def subtree_totals(parent: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each node of a forest, the sum of ``values`` over its subtree, itself included.

    ``parent`` holds positions, -1 for tops. Every component is split at its centroid, the lowest node
    with over half of the component beneath it. The total beneath the centroid is added to all nodes
    on the path up to the component's top; what lies below the centroid and the rest above it
    are components of the next step. All components of a step are handled together, and there are
    at most as many steps as the largest component's size has binary digits.
    """
    children = np.argsort(parent, kind="stable")
    first = np.searchsorted(parent[children], np.arange(-1, len(parent) + 1)).tolist()
    children, order, stack = children.tolist(), [], [-1]
    while stack:
        node = stack.pop()
        order.append(node)
        stack += children[first[node + 1] : first[node + 2]]
    order, size, above = order[1:], [1] * len(parent), parent.tolist()
    for node in reversed(order):
        if above[node] >= 0:
            size[above[node]] += size[node]

    # Nodes stand in preorder within each component, so a subtree is a run of them.
    nodes, size, totals = np.array(order, np.int64), np.array(size, np.int64), np.zeros_like(values)
    label = np.cumsum(parent[nodes] < 0)
    while len(nodes):
        at = np.arange(len(nodes))
        begin = np.flatnonzero(np.diff(label, prepend=-1))
        of = np.repeat(np.arange(len(begin)), np.diff(np.append(begin, len(nodes))))
        path = 2 * size[nodes] > np.bincount(of)[of]
        centroid = np.maximum.reduceat(np.where(path, at, -1), begin)
        below = size[nodes[centroid]]
        running = np.concatenate([np.zeros_like(values[:1]), np.cumsum(values[nodes], axis=0)])
        held = running[centroid + below] - running[centroid]
        totals[nodes[path]] += held[of[path]]
        size[nodes[path]] -= below[of[path]]

        cut = (at > centroid[of]) & (at < (centroid + below)[of])
        tops = cut & (parent[nodes] == nodes[centroid][of])
        label = np.where(cut, len(begin) + np.cumsum(tops), of)
        rest = np.delete(at, centroid)
        rest = rest[np.argsort(label[rest], kind="stable")]
        nodes, label = nodes[rest], label[rest]
    return totals


def _rolled_up(nodes: DataFrame, group: Column) -> DataFrame:
    """``nodes`` with their ``SUMS`` replaced by totals over the subtree, as far as it lies in the same group."""

    def roll(part: pd.DataFrame) -> pd.DataFrame:
        place = {key: i for i, key in enumerate(zip(part["conv"], part["depth"]))}
        parent = [place.get(key, -1) for key in zip(part["parent_conv"], part["parent_depth"])]
        part[SUMS] = subtree_totals(np.array(parent, np.int64), part[SUMS].to_numpy(np.int64))
        return part.drop(columns="group")

    return nodes.withColumn("group", group).groupBy("group").applyInPandas(roll, nodes.schema)


def _so_far(rows: DataFrame, order: list, sums: dict) -> DataFrame:
    """Running totals over each conversation, by ``block`` and ``order``; ``sums`` names an aggregate and its column.

    A long conversation is not held by one task: totals run within a block and start from those of
    the blocks before it. ``<name>_all`` is the total of the whole conversation.
    """
    up_to = (Window.unboundedPreceding, 0)
    within = Window.partitionBy("conv", "block").orderBy(*order).rowsBetween(*up_to)
    by_block = Window.partitionBy("conv").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("conv", "block").agg(*(f(c).alias(name) for name, (f, c) in sums.items()))
    blocks = blocks.select(
        "conv", "block",
        *(F.coalesce(f(name).over(by_block), F.lit(0)).alias(f"{name}_before") for name, (f, _) in sums.items()),
        *(f(name).over(Window.partitionBy("conv")).alias(f"{name}_all") for name, (f, _) in sums.items()))
    return rows.select("*", *(f(c).over(within).alias(name) for name, (f, c) in sums.items())).join(blocks, ["conv", "block"])


def _paths(turns: DataFrame) -> DataFrame:
    """``conv, depth, length, words`` of every turn, the key ``x, y`` of the turns up to it, and the key without it.

    A key is 128 bits: the turns' hashes, each taken with its position, joined by exclusive or.
    """
    block = F.coalesce(F.floor(F.col("turn") / BLOCK).cast("long"), F.lit(-(1 << 63)))
    rows = turns.withColumn("block", block).withColumn("one", F.lit(1).cast("long"))
    rows = _so_far(rows, [F.col("turn").asc_nulls_first(), "a", "b"], {"count": (F.sum, "one")})
    depth = F.col("count_before") + F.col("count")
    rows = rows.select("conv", "block", "words", depth.alias("depth"), F.col("count_all").alias("length"), "a", "b")
    rows = rows.select("*", *(F.xxhash64(F.lit(i), "depth", "a", "b").alias(f"own_{k}") for i, k in enumerate(KEY)))
    rows = _so_far(rows, ["depth"], {k: (F.bit_xor, f"own_{k}") for k in KEY})
    keys = [F.col(k).bitwiseXOR(F.col(f"{k}_before")).alias(k) for k in KEY]
    rows = rows.select("conv", "depth", "length", "words", *keys, "own_x", "own_y")
    return rows.select("*", *(F.col(k).bitwiseXOR(F.col(f"own_{k}")).alias(f"parent_{k}") for k in KEY)).drop("own_x", "own_y")


def _list_digests(ends: DataFrame) -> DataFrame:
    """``x, y, ends_sha256``: for each key, the SHA-256 of its conversations' ids, ascending, joined by commas.

    The ids of a key stream through one digest in order; none are held.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_key, state = None, None

        def batch_of(rows: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(rows, pa.schema([("x", pa.int64()), ("y", pa.int64()), ("ends_sha256", pa.string())]))

        for batch in batches:
            done, keys = [], [batch.column(k).to_numpy() for k in KEY]
            ids = batch.column("conv").to_pylist()
            cuts = np.flatnonzero((keys[0][1:] != keys[0][:-1]) | (keys[1][1:] != keys[1][:-1])) + 1
            for begin, end in zip([0, *cuts], [*cuts, len(ids)] if ids else []):
                key, text = (int(keys[0][begin]), int(keys[1][begin])), ",".join(map(str, ids[begin:end]))
                if key == open_key:
                    state.update(b"," + text.encode())
                    continue
                if state:
                    done.append({"x": open_key[0], "y": open_key[1], "ends_sha256": state.hexdigest()})
                open_key, state = key, hashlib.sha256(text.encode())
            yield batch_of(done)
        if state:
            yield batch_of([{"x": open_key[0], "y": open_key[1], "ends_sha256": state.hexdigest()}])

    return ends.repartition(*KEY).sortWithinPartitions(*KEY, "conv").mapInArrow(digest, "x long, y long, ends_sha256 string")


def _totalled(nodes: DataFrame, paths: DataFrame, piece: int) -> DataFrame:
    """``nodes`` with their ``SUMS`` totalled over whole subtrees, in tasks of about ``piece`` nodes.

    Subtrees that hold at most ``piece`` turns are whole components: several go to one task. The nodes
    above them are few, and take in those components' totals. They are cut into stretches of one
    conversation's path: first the tree of stretches is rolled up, then each stretch with what
    hangs below it.
    """
    large = saved(nodes.where(F.col("weight") > piece), "trie-top")
    rest = paths.join(large.select(*KEY), KEY, "left_anti")
    roots = rest.groupBy("conv").agg(F.min_by(F.struct(*KEY), "depth").alias("top"))
    small = nodes.where(F.col("weight") <= piece).join(roots, "conv")
    tasks = max(1, paths.count() // piece)
    small = saved(_rolled_up(small, F.pmod(F.xxhash64("top"), F.lit(tasks))), "trie-parts")

    def with_added(upper: DataFrame, added: DataFrame) -> DataFrame:
        added = added.groupBy("parent_conv", "parent_depth").agg(*(F.sum(s).alias(f"{s}_added") for s in SUMS))
        added = added.withColumnsRenamed({"parent_conv": "conv", "parent_depth": "depth"})
        upper = upper.join(added, ["conv", "depth"], "left")
        return upper.withColumns({s: F.col(s) + F.coalesce(f"{s}_added", F.lit(0)) for s in SUMS}).select(*large.columns)

    stretch = F.floor(F.col("depth") / piece)
    large = with_added(large, small.where(F.struct(*KEY) == F.col("top")))
    first = {c: F.min_by(c, "depth") for c in ("parent_conv", "parent_depth")}
    stretches = large.groupBy("conv", stretch.alias("stretch")).agg(
        *(c.alias(name) for name, c in first.items()), *(F.sum(s).alias(s) for s in SUMS))
    tree = stretches.select(
        "conv", F.col("stretch").alias("depth"), "parent_conv", F.floor(F.col("parent_depth") / piece).alias("parent_depth"),
        F.col("parent_depth").alias("joins_at"), *SUMS)
    tree = _rolled_up(tree, F.lit(0)).where("parent_conv IS NOT NULL").withColumn("parent_depth", F.col("joins_at"))
    large = _rolled_up(with_added(large, tree), F.struct("conv", stretch))
    return large.unionByName(small.select(*large.columns))


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    piece: int = 1 << 16,
) -> DataFrame:
    """One row per distinct beginning of a conversation, from the empty one (depth 0) to whole conversations.

    ``conversations`` may name conversations (``id_col``) that have no turns. A conversation's turns
    are taken by ``turn_col``, a number, null first; ties are ordered by content, and repeated rows are
    turns of their own. Null roles and texts count as empty; rows without an id are left out. Without
    any conversation there is no node.

    Columns: ``conv_id``, the smallest conversation that begins so; ``depth``; ``parent_conv_id``, that
    of the beginning one turn shorter; ``n_convs`` conversations that begin so, ``n_children`` ways in which
    they go on, ``n_leaves`` beginnings below that nothing follows, ``saved_tokens`` words that need
    not be read again if each beginning below is read once for all its conversations, and
    ``ends_sha256`` over the ids of the conversations that end here.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    rows = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("conv"), F.col(turn_col).alias("turn"), word_count(text).alias("words"),
        F.xxhash64(F.lit(1), role, text).alias("a"), F.xxhash64(F.lit(2), role, text).alias("b"))
    paths = saved(_paths(saved(rows, "turns")), "paths")

    ids = paths.where("depth = 1").select("conv")
    silent = ids.limit(0)
    if conversations is not None:
        silent = conversations.select(F.col(id_col).alias("conv")).where("conv IS NOT NULL").distinct()
        silent = saved(silent.join(ids, "conv", "left_anti"), "silent")
    lowest, n_convs = ids.unionByName(silent).agg(F.min("conv"), F.count("*")).first()
    kind = ids.schema["conv"].dataType

    # The beginnings, with the root above those of one turn.
    known = paths.groupBy(*KEY).agg(
        F.min("conv").alias("conv"), F.count("*").alias("n_convs"), F.sum(F.expr("length - depth + 1")).alias("weight"),
        *(F.min(c).alias(c) for c in ("depth", "words", "parent_x", "parent_y")))
    known = saved(known, "beginnings")
    root = ids.sparkSession.range(1 if n_convs else 0).select(
        *(F.lit(0).cast("long").alias(k) for k in KEY), F.lit(lowest).cast(kind).alias("conv"),
        F.lit(n_convs).alias("n_convs"), F.lit((1 << 63) - 1).alias("weight"), F.lit(0).cast("long").alias("depth"),
        F.lit(0).cast("long").alias("words"), *(F.lit(None).cast("long").alias(f"parent_{k}") for k in KEY))
    parents = known.select(F.col("x").alias("parent_x"), F.col("y").alias("parent_y"), F.col("conv").alias("parent_conv"))
    below = known.where("depth > 1").join(parents, ["parent_x", "parent_y"])
    nodes = below.unionByName(known.where("depth = 1").withColumn("parent_conv", F.lit(lowest).cast(kind)))
    nodes = nodes.unionByName(root.withColumn("parent_conv", F.lit(None).cast(kind)))
    children = known.groupBy(F.col("parent_x").alias("x"), F.col("parent_y").alias("y")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, KEY, "left").select(
        *KEY, "conv", "depth", "parent_conv", (F.col("depth") - 1).alias("parent_depth"), "weight", "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.col("n_children").isNull().cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))

    ends = paths.where("depth = length").select(*KEY, "conv")
    ends = ends.unionByName(silent.select(*(F.lit(0).cast("long").alias(k) for k in KEY), "conv"))
    nodes = _totalled(saved(nodes, "trie"), paths, piece).join(_list_digests(ends), KEY, "left")
    return nodes.select(
        F.col("conv").alias(id_col), "depth", F.col("parent_conv").alias(f"parent_{id_col}"), "n_convs", "n_children",
        *SUMS, F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
