"""Deal documents into shards of nearly equal bytes, keeping equal texts together."""

from __future__ import annotations

from heapq import heapify, heapreplace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.common import saved

SAMPLES_PER_RANGE = 16


def _listed(numbers: list[int]) -> Column:
    """The numbers as one array."""
    return F.split(F.lit(",".join(map(str, numbers))), ",").cast("array<bigint>")


def _range_of(key: Column, bounds: list[int]) -> Column:
    """How many of the sorted ``bounds`` are at most ``key``, by binary search."""
    if not bounds:
        return F.lit(0)
    table = _listed(bounds)
    steps = [1 << i for i in reversed(range(len(bounds).bit_length()))]
    return F.reduce(
        F.lit(steps),
        F.lit(0),
        lambda low, step: F.when(F.coalesce(F.get(table, low + step - 1) <= key, F.lit(False)), low + step).otherwise(low),
    )


def place_groups(groups: dict[int, int], rest: int, shards: int) -> tuple[dict[int, int], list[int]]:
    """``homes, room``: a shard for each group of a given size, and the room for the ``rest`` in each shard.

    The largest group goes first, each to the emptiest shard. What is left is then shared out so that
    all shards end at the same level, but for those that groups alone fill beyond it.
    """
    filled = [(0, shard) for shard in range(shards)]
    heapify(filled)
    homes = {}
    for group, size in sorted(groups.items(), key=lambda g: (-g[1], g[0])):
        held, homes[group] = filled[0]
        heapreplace(filled, (held + size, homes[group]))
    filled.sort()
    level, below = 0, 0
    for n, (held, _) in enumerate(filled, 1):
        below += held
        if n == shards or (rest + below) / n <= filled[n][0]:
            level = (rest + below) / n
            break
    room = [0] * shards
    for held, shard in filled:
        room[shard] = max(0, level - held)
    return homes, room


def assign_shards(
    docs: DataFrame,
    shards: int = 40,
    id_col: str = "doc_id",
    text_col: str = "text",
    overhead: int = 16,
    ranges_per_shard: int = 16,
    slack: float = 0.01,
) -> DataFrame:
    """One row per row of ``docs``: ``id_col, size, text_crc32, shard, slot``.

    ``size`` is the text's UTF-8 bytes plus ``overhead``; null counts as empty. Shards differ in bytes
    by little more than ``slack`` of a shard or one document. Equal texts share a shard; only copies that
    together exceed a whole shard are spread over several. ``slot`` numbers a shard's rows from 0.

    Rows are ordered by a hash of the text. A sample drawn with probability in proportion to size
    (about ``shards * ranges_per_shard * SAMPLES_PER_RANGE`` keys, whatever the input) gives range
    boundaries at its quantiles. A text whose copies hold more than the slack, which at most
    ``shards / slack`` texts can, gets a range of its own, subdivided by a hash of the id if it is
    overfull. Such groups are given to shards first, whole. The exact bytes of the other ranges then fix
    which shards they fill up. After the first scan only ids, sizes and hashes are read and shuffled.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text) + overhead).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("crc"),
        F.xxhash64(text).alias("key"),
    )
    rows = saved(rows.withColumn("spread", F.xxhash64(F.lit(7), "id", "key")), "sizes")
    total = rows.agg(F.sum("size")).first()[0] or 1
    n_ranges = shards * ranges_per_shard

    chance = F.col("size") * (n_ranges * SAMPLES_PER_RANGE / total)
    sample = rows.where(F.shiftrightunsigned("spread", 11) / float(1 << 53) < chance).select("key").collect()
    keys = sorted(r[0] for r in sample)
    frequent = dict(rows.groupBy("key").agg(F.sum("size").alias("held")).where(F.col("held") > slack * total / shards).collect())
    bounds = {keys[i * len(keys) // n_ranges] for i in range(1, n_ranges)} if keys else set()
    bounds = sorted(bounds | set(frequent) | {k + 1 for k in frequent if k + 1 < 1 << 63})
    rows = rows.withColumn("range", _range_of(F.col("key"), bounds))

    ranges = list(enumerate(bounds, 1))
    parts = [1, *(max(1, round(frequent.get(k, 0) * n_ranges / total)) for _, k in ranges)]
    first = [0, *accumulate(parts)]
    part = F.pmod(F.col("spread"), F.get(_listed(parts), F.col("range"))).cast("int")
    rows = rows.withColumn("cell", (F.get(_listed(first), F.col("range")) + part).cast("int"))

    whole = {r: frequent[k] for r, k in ranges if frequent.get(k, total) <= total / shards}
    homes, room = place_groups(whole, total - sum(whole.values()), shards)
    home = [-1] * first[-1]
    for r, shard in homes.items():
        home[first[r] : first[r + 1]] = [shard] * parts[r]
    cells = {r[0]: r[1:] for r in rows.groupBy("cell").agg(F.sum("size"), F.count("*")).collect()}
    rest = [cells.get(c, (0, 0)) if home[c] < 0 else (0, 0) for c in range(first[-1])]
    bytes_before, rows_before = ([0, *accumulate(c[i] for c in rest)] for i in (0, 1))

    by_cell = Window.partitionBy("cell").orderBy("key", "id")
    copies = Window.partitionBy("cell", "key")
    start = F.get(_listed(bytes_before), F.col("cell")) + F.sum("size").over(by_cell.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    rows = rows.select(
        "id", "size", "crc", "cell", "key", start.alias("start"), (F.row_number().over(by_cell) - 1).cast("long").alias("place"),
        F.get(_listed(home), F.col("cell")).cast("int").alias("home"))
    small = F.sum("size").over(copies) <= slack * total / shards
    start = F.when(small, F.min("start").over(copies)).otherwise(F.col("start"))
    shard = _range_of(start, [round(b) for b in accumulate(room)][:-1])
    shard = F.when(F.col("home") >= 0, F.col("home")).otherwise(shard).cast("int")
    place = F.get(_listed(rows_before), F.col("cell")) + F.col("place")
    rows = saved(rows.select("id", "size", "crc", "cell", "home", F.when(F.col("home") < 0, place).otherwise(F.col("place")).alias("place"), shard.alias("shard")), "shards")

    # In each shard the rest comes first, in order, then one group after another.
    numbers = {r[0]: r[1:] for r in rows.where("home < 0").groupBy("shard").agg(F.min("place"), F.count("*")).collect()}
    begin, after = [], [numbers.get(s, (0, 0))[1] for s in range(shards)]
    for cell, shard in enumerate(home):
        begin.append(after[shard] if shard >= 0 else 0)
        if shard >= 0:
            after[shard] += cells.get(cell, (0, 0))[1]
    lowest = F.get(_listed([numbers.get(s, (0, 0))[0] for s in range(shards)]), F.col("shard"))
    slot = F.when(F.col("home") < 0, F.col("place") - lowest).otherwise(F.col("place") + F.get(_listed(begin), F.col("cell")))
    return rows.select(F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"), "shard", slot.alias("slot"))
