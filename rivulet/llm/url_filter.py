"""Allow or block pages by rules on host and path."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.common import lower_ascii, saved


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and every subdomain, if the
    URL's path starts with the rule's path. The longest fitting rule decides; among equally long
    ones the longer host, then ``block`` before ``allow``. Without a fitting rule ``rule`` is null and
    the verdict is ``default``.

    The host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z
    lower-cased; the path runs from there to ``?``, ``#`` or the end. Both are empty for a null URL
    or one without ``://``. Columns of ``pages`` with the names of added ones are replaced.

    Each URL is expanded only into the host suffixes and path prefixes whose lengths occur among
    the rules, so a long URL gives no more expressions than a short one. Expressions meet the rules
    on 32 bits of their digest; the full digest then confirms. Each distinct pair of host and path is
    expanded once and without the other columns, so a URL of very many pages costs no more than another.
    The rules are written first: knowing their size, Spark sends a small table to all tasks.
    """
    rule = F.concat("host", "path")
    rules = rules.select(
        F.coalesce("host", F.lit("")).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict"
    ).select(
        F.size(F.split("host", "\\.", -1)).alias("labels"),
        F.char_length("path").alias("chars"),
        F.sha2(F.concat_ws("\n", "host", "path"), 256).alias("full"),
        F.struct(
            F.char_length(rule).alias("length"),
            F.char_length("host").alias("host_length"),
            (F.col("verdict") == "block").alias("blocks"),
            rule.alias("rule"),
            F.col("verdict").alias("verdict"),
        ).alias("found"),
    )
    shapes = [tuple(r) for r in rules.select("labels", "chars").distinct().collect()]
    rules = saved(rules.select(F.substring("full", 1, 8).alias("short"), "full", "found"), "url-rules")

    after = F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), "(?s)^.*?://(.*)$", 1)
    host = lower_ascii(F.regexp_extract(after, "^[^/?#]*", 0))
    path = F.regexp_extract(after, "^[^/?#]*([^?#]*)", 1)
    rows = pages.select(F.struct("*").alias("row"), host.alias("host"), path.alias("path"))
    expressions = [
        F.when(
            (F.size(F.split("host", "\\.", -1)) >= labels) & (F.char_length("path") >= chars),
            F.concat_ws("\n", F.substring_index("host", ".", -labels), F.substring("path", 1, chars)),
        )
        for labels, chars in sorted(shapes)
    ]
    expressions = F.array_compact(F.array(*expressions)) if expressions else F.array().cast("array<string>")
    tried = rows.select("host", "path").distinct().withColumn("full", F.explode(expressions)).withColumn("full", F.sha2("full", 256))
    tried = tried.withColumn("short", F.substring("full", 1, 8))
    fits = (tried["short"] == rules["short"]) & (tried["full"] == rules["full"])
    best = tried.join(rules, fits).groupBy("host", "path").agg(F.max("found").alias("found"))
    result = {c: F.col("row")[c] for c in pages.columns} | {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": F.col("found.rule"),
        "verdict": F.coalesce("found.verdict", F.lit(default)),
    }
    return rows.join(best, ["host", "path"], "left").select(*[value.alias(name) for name, value in result.items()])
