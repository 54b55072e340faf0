"""Find documents with identical texts by giving every text one integer identity."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.common import saved


def _named(distinct: DataFrame, keys: list[str]) -> DataFrame:
    """Number the distinct ``keys``: sorted within each partition, so equal input gives equal names."""
    return distinct.sortWithinPartitions(*keys).withColumn("name", F.monotonically_increasing_id())


def _name_blocks(docs: DataFrame, id_col: str, text_col: str, block_bytes: int) -> DataFrame:
    """One row per document and block: ``id, digest, n, at, name``; equal names mean equal blocks."""
    raw = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    n = F.greatest(F.lit(1), F.ceil(F.octet_length(raw) / block_bytes)).cast("int")
    blocks = docs.select(
        F.col(id_col).alias("id"),
        F.sha2(raw, 256).alias("digest"),
        n.alias("n"),
        F.posexplode(
            F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.substring(raw, i * block_bytes + 1, F.lit(block_bytes)))
        ).alias("at", "block"),
    )
    for seed in count(1):
        marks = [F.xxhash64("block").alias("h1"), F.xxhash64(F.lit(seed), "block").alias("h2")]
        names = _named(blocks.groupBy("block").agg(F.lit(1).alias("_")), ["block"]).select(*marks, "name")
        names = saved(names, "block-names")
        if names.groupBy("h1", "h2").count().where("count > 1").isEmpty():
            return saved(blocks.select("id", "digest", "n", "at", *marks).join(names, ["h1", "h2"]).drop("h1", "h2"), "blocks")


def text_identities(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = 16384
) -> DataFrame:
    """Return ``id, digest, n, name`` per row of ``docs``; texts are equal exactly when ``n, name`` are.

    Texts are cut into blocks of ``block_bytes``. The distinct blocks are sorted and numbered; then
    neighbouring numbers are paired and the distinct pairs numbered, level by level, until each
    text has a single number. ``n`` is its number of blocks. Nothing rests on hashes being free of
    collisions: blocks find their number by a pair of hashes only once these are shown to differ
    between all distinct blocks, and new ones are drawn otherwise.

    Texts are shuffled once, to sort their blocks, with copies merged on the map side; all later
    steps move integers. ``digest`` is the SHA-256 of the text (null counts as empty).
    """
    parts = _name_blocks(docs, id_col, text_col, block_bytes)
    done = [parts.where("n = 1").select("id", "digest", "n", "name")]
    longest = parts.agg(F.max("n")).first()[0] or 1
    if longest == 1:
        return done[0]
    # Repeated rows hold the same parts; the copies are numbered once and counted again at the end.
    copies = parts.where("n > 1 AND at = 0").groupBy("id", "digest").agg(F.count("*").alias("copies"))
    parts = parts.where("n > 1")
    while longest > 1:
        pairs = parts.groupBy("id", "digest", "n", F.expr("at div 2").cast("int").alias("at")).agg(
            F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(F.col("at") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right"),
        )
        pairs = saved(pairs, "block-pairs")
        names = saved(_named(pairs.select("left", "right").distinct(), ["left", "right"]), "pair-names")
        parts = saved(pairs.join(names, ["left", "right"]).drop("left", "right"), "blocks")
        longest = (longest + 1) // 2
    whole = parts.alias("p").join(
        copies.alias("c"),
        F.col("p.id").eqNullSafe(F.col("c.id")) & (F.col("p.digest") == F.col("c.digest")),
    )
    done.append(whole.select("p.id", "p.digest", "n", "name", F.explode(F.expr("sequence(1L, copies)"))).drop("col"))
    return done[0].unionByName(done[1])


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One row per row of ``docs`` with the group of equal texts it belongs to.

    Columns: ``id_col``, ``keep_id`` (the group's largest id), ``group_size`` (rows), ``kept`` (true
    for the row that stays) and ``text_sha256``. Null and empty texts are equal. Among rows without
    any id nothing can be chosen: ``keep_id`` is null and all stay. Repeated rows share an id, so
    all copies of the row that stays are marked as kept.
    """
    rows = saved(text_identities(docs, id_col, text_col, **options), "identities")
    groups = saved(
        rows.groupBy("n", "name").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size")), "groups"
    )
    return rows.join(groups, ["n", "name"]).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
