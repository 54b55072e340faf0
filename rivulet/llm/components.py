"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """From links ``a, b`` (any order, repeats allowed) to ``node, root``, the smallest node reachable.

    Alternates two steps until nothing changes: each node's larger neighbours are linked to its
    smallest one, then its smaller neighbours are. Rounds grow with the logarithm of a component's
    size, and links never grow in number. A node with very many links is one hot join key, which
    adaptive execution splits. Links are written after each round.
    """

    def lowest(links: DataFrame) -> DataFrame:
        """The smallest of each node and its neighbours; written, so that the join can split hot nodes."""
        return saved(links.groupBy("a").agg(F.min(F.least("a", "b")).alias("low")), "components")

    links = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "components")
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        links = both.join(lowest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        links = saved(links, "components")
        both = links.join(lowest(links), "a").select(
            F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b")
        )
        links = saved(both.where("a > b").distinct(), "components")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
