"""Volume anomalies: keys whose count in a time slot departs from their usual count.

For every key and every slot from the first to the last slot of the data
(zero when a key has no rows in a slot), the key's mean ``m`` and population
standard deviation ``s`` over all slots are computed; a slot is flagged when
``s > 0`` and ``|count - m| > threshold * s``.

The dense key-by-slot grid is never built. One aggregation per key gives sums
of counts and of squared counts, hence ``m`` and ``s`` exactly, and the list of
its non-empty slots, at most one per slot of the range. Empty slots are added
only for keys where one is itself an outlier (``m > threshold * s``). So the
counts, and whatever parsing lies behind them, are computed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def slot_anomalies(
    counts: DataFrame,
    key: str,
    slot: str,
    count: str,
    first_slot: Column,
    last_slot: Column,
    step_seconds: int,
    threshold: float = 3.0,
) -> DataFrame:
    """Flag ``(key, slot)`` rows; ``counts`` holds positive counts per key and slot.

    ``first_slot``/``last_slot`` are scalar timestamp columns (for example
    scalar subqueries) bounding the slot range shared by all keys.
    Returns ``key, slot, count, expected, z``.
    """
    n_slots = ((F.unix_seconds(last_slot) - F.unix_seconds(first_slot)) / F.lit(step_seconds) + 1).cast("bigint")
    exact = "decimal(38,0)"
    stats = (
        counts.groupBy(key)
        .agg(
            F.sum(F.col(count).cast(exact)).alias("_s1"),
            F.sum((F.col(count) * F.col(count)).cast(exact)).alias("_s2"),
            F.collect_list(F.struct(F.col(slot).alias("slot"), F.col(count).cast("bigint").alias("n"))).alias("_seen"),
        )
        .withColumn("_h", n_slots.cast(exact))
        .select(
            key, "_seen",
            (F.col("_s1").cast("double") / F.col("_h").cast("double")).alias("expected"),
            F.sqrt(
                ((F.col("_s2") * F.col("_h") - F.col("_s1") * F.col("_s1")).cast("double"))
                / (F.col("_h").cast("double") * F.col("_h").cast("double"))
            ).alias("_sd"),
        )
        .where(F.col("_sd") > 0)
    )
    limit = F.lit(threshold) * F.col("_sd")
    busy = F.filter("_seen", lambda s: F.abs(s["n"] - F.col("expected")) > limit)
    step = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(step_seconds))
    missing = F.array_except(F.sequence(first_slot, last_slot, step), F.transform("_seen", lambda s: s["slot"]))
    stats = stats.withColumn("_missing", missing)
    empty = F.transform("_missing", lambda t: F.struct(t.alias("slot"), F.lit(0).cast("bigint").alias("n")))
    found = F.when(F.col("expected") > limit, F.concat(busy, empty)).otherwise(busy)
    flagged = stats.select(key, "expected", "_sd", F.explode(found).alias("_f"))
    return flagged.select(
        key, F.col("_f.slot").alias(slot), F.col("_f.n").alias(count), "expected",
        ((F.col("_f.n") - F.col("expected")) / F.col("_sd")).alias("z"))
