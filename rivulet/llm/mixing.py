"""Mix document sources to target weights, repeating documents of scarce sources."""

from __future__ import annotations

from collections import defaultdict, deque

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.common import saved, word_count

Pattern = tuple[str | None, ...]


def share_out(sizes: dict, weights: dict, most: float = 3.0, budget: float | None = None) -> dict:
    """Split ``budget`` (all sizes if not given) by weight, with no target above ``most`` times its size.

    What a full source can't take goes to the others by weight, until none is above its limit.
    """
    left = float(sum(sizes.values()) if budget is None else budget)
    targets, open_ = {}, {s for s in sizes if weights.get(s, 0) > 0}
    while open_:
        unit = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if unit * weights[s] > most * sizes[s]}
        if not full:
            break
        targets |= {s: most * sizes[s] for s in full}
        left -= sum(targets[s] for s in full)
        open_ -= full
    return dict.fromkeys(sizes, 0.0) | targets | {s: unit * weights[s] for s in open_}


def route(capacity: dict[Pattern, int], quotas: dict[str | None, int], most: int = 3) -> dict[Pattern, int]:
    """Tokens to take from each membership pattern: the cheapest flow that fills the quotas.

    Taking a pattern's documents once costs nothing, the second time 1 a token, the third time 2.
    Solved by successive shortest paths; the graph has one node per pattern and source.
    """
    room, cost, out = {}, {}, defaultdict(set)

    def arc(a, b, size, price):
        room[a, b], room[b, a], cost[a, b], cost[b, a] = size, 0, price, -price
        out[a].add(b)
        out[b].add(a)

    for pattern, size in capacity.items():
        for time in range(most):
            arc("start", ("pass", pattern, time), size, time)
            arc(("pass", pattern, time), ("from", pattern), size, 0)
        for source in pattern:
            arc(("from", pattern), ("to", source), most * size, 0)
    for source, size in quotas.items():
        arc(("to", source), "end", size, 0)
    while True:
        far, came, queue = {"start": 0}, {}, deque(["start"])
        while queue:
            a = queue.popleft()
            for b in out[a]:
                if room[a, b] > 0 and far[a] + cost[a, b] < far.get(b, float("inf")):
                    far[b], came[b] = far[a] + cost[a, b], a
                    queue.append(b)
        if "end" not in far:
            break
        path, b = [], "end"
        while b != "start":
            path.append((came[b], b))
            b = came[b]
        flow = min(room[x] for x in path)
        for a, b in path:
            room[a, b] -= flow
            room[b, a] += flow
    return {p: sum(room[("pass", p, t), "start"] for t in range(most)) for p in capacity}


def source_sizes(docs: DataFrame, sources_col: str = "sources", size_col: str = "size") -> dict:
    """Total size of every source, counting a document in each source that holds it."""
    each = docs.select(F.explode(sources_col).alias("source"), size_col)
    return {r[0]: r[1] or 0 for r in each.groupBy("source").agg(F.sum(size_col)).collect()}


def mix_sources(
    docs: DataFrame,
    targets: dict[str | None, float],
    id_col: str = "doc_id",
    sources_col: str = "sources",
    size_col: str = "size",
    most: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add ``copies``: how often the mix takes each document, from 0 to ``most`` times.

    ``sources_col`` is an array, since a document may belong to several sources; null is a source of
    its own. Every source is filled to its target within about one document, where its documents
    suffice. Documents without sources, of size null or zero, or of sources without a target are
    taken 0 times, zero-sized ones as often as their pattern is in full. Which documents are taken
    once more is decided by a seeded hash of the id, so reruns agree and rows repeating an id share
    their number.

    Documents are summed by membership pattern; the driver holds one row per pattern and source, so
    these should number thousands at most. Rows are read for the sums, for the one slice of the hash
    range per pattern where the quota runs out, and for the result. None of them is shuffled whole.
    """
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_col), 1)
    pattern = F.sort_array(F.array_distinct(F.coalesce(sources_col, F.array().cast("array<string>"))))
    rows = docs.select(
        pattern.alias("pattern"), place.alias("place"), F.shiftright(place, 51).alias("slice"), F.coalesce(size_col, F.lit(0)).cast("long").alias("size")
    )
    slices = saved(rows.groupBy("pattern", "slice").agg(F.sum("size").alias("size")), "mix-slices")
    capacity = {tuple(r[0]): r[1] for r in slices.groupBy("pattern").agg(F.sum("size")).collect()}
    taken = route(capacity, {s: round(t) for s, t in targets.items()}, most)
    plan = [(list(p), n // capacity[p] if capacity[p] else 0, n % capacity[p] if capacity[p] else 0) for p, n in taken.items()]
    plan = docs.sparkSession.createDataFrame(plan, "pattern array<string>, whole long, rest long")

    running = F.sum("size").over(Window.partitionBy("pattern").orderBy("slice"))
    edge = slices.withColumn("before", running - F.col("size")).join(plan, "pattern")
    edge = edge.where("before < rest AND before + size >= rest").select("pattern", "slice", F.expr("rest - before").alias("need"))
    edge = saved(edge, "mix-edges")
    inside = rows.join(edge, ["pattern", "slice"]).groupBy("pattern", "slice", "need", "place").agg(F.sum("size").alias("size"))
    running = F.sum("size").over(Window.partitionBy("pattern", "slice").orderBy("place"))
    inside = inside.withColumn("middle", running - F.col("size") / 2).where("middle <= need")
    last = edge.join(inside.groupBy("pattern").agg(F.max("place").alias("place")), "pattern", "left").select(
        "pattern", F.coalesce("place", F.expr("shiftleft(slice, 51) - 1")).alias("last")
    )
    last = {tuple(r[0]): r[1] for r in last.collect()}
    plan = [(*r, last.get(tuple(r[0]), -1)) for r in plan.collect()]
    plan = docs.sparkSession.createDataFrame(plan, "pattern array<string>, whole long, rest long, last long")
    plan = plan.select(F.col("pattern").alias("_pattern"), "whole", "last")
    found = docs.select(F.struct("*").alias("row"), pattern.alias("_pattern"), place.alias("place")).join(plan, "_pattern", "left")
    copies = F.coalesce(F.col("whole") + (F.col("place") <= F.col("last")).cast("int"), F.lit(0)).cast("int")
    result = {c: F.col("row")[c] for c in docs.columns} | {"copies": copies}
    return found.select(*[value.alias(name) for name, value in result.items()])


def by_source(docs: DataFrame, source_col: str = "source", text_col: str = "text") -> DataFrame:
    """``docs`` with the columns ``mix_sources`` reads: ``sources`` from one column, ``size`` in words."""
    return docs.withColumn("sources", F.array(source_col)).withColumn("size", word_count(F.col(text_col)))
