"""Judge texts by a table of thresholds on simple ratios."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.common import WORD, bound

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a an and are as at be by for from have he in is it not of on or that the this to was were which with you "
    "als auf das dem den der des die ein eine für im ist mit nicht sich sie und von zu "
    "au ce dans de des du elle en est et il la le les pas pour que qui sur un une "
    "al como con del el es la las lo los no para por que se su una y"
).split()


class Rule(NamedTuple):
    """A text passes if ``low <= count / total <= high``; both are names of measures."""

    name: str
    count: str
    total: str
    low: float = float("-inf")
    high: float = float("inf")


RULES = (
    Rule("word length", "word_chars", "n_words", low=2.5, high=12),
    Rule("symbols", "n_symbols", "n_words", high=0.1),
    Rule("stop words", "n_stop_words", "n_words", low=0.02),
    # Half, since one repeated line is a third of a text of three.
    Rule("repeated lines", "n_dup_lines", "n_lines", high=0.5),
)


def _repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more; windows are compared by hash."""

    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = bound(
            ordered,
            lambda rows: F.filter(
                rows,
                lambda row, k: (row["h"] == F.get(rows, k - 1)["h"]) | (row["h"] == F.get(rows, k + 1)["h"]),
            ),
        )
        positions = F.transform(starts, lambda s: F.array(s["i"], s["i"] + 1, s["i"] + 2))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
            F.size(F.array_distinct(F.flatten(positions)))
        )

    hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
    )
    return F.when(F.size(words) < 4, 0).otherwise(bound(hashes, covered))


def measure(text: Column) -> Column:
    """A struct of counts over one whole text: words, their characters, symbols, stop words and lines."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.rlike(line, F.lit(WORD)))

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            F.size(F.filter(words, lambda w: w.isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
            bound(
                lines,
                lambda full: F.struct(
                    F.size(full).cast("long").alias("n_lines"),
                    (F.size(full) - F.size(F.array_distinct(full))).cast("long").alias("n_dup_lines"),
                ),
            ).alias("lines"),
        )

    return bound(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), counts)


def judge_quality(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add the measures of each text, ``failed`` (names of the rules it breaks) and ``passed``.

    Measures: ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_stop_words``,
    ``n_repeat_words`` (words inside a three-word window that occurs twice or more), ``n_lines``
    (lines with a word) and ``n_dup_lines`` (those equal to an earlier one). Added columns replace
    columns of the same names. A text without words, null included, breaks every rule, as its
    ratios are undefined. The rules are compiled into one projection over one scan, with no shuffle.
    """
    rows = docs.select(F.struct("*").alias("row"), measure(F.col(text_col)).alias("found"))
    rows = rows.select("row", "found.*").select("*", "lines.*").drop("lines")
    broken = [
        F.when(
            ~F.coalesce(F.try_divide(rule.count, rule.total).between(rule.low, rule.high), F.lit(False)), F.lit(rule.name)
        )
        for rule in rules
    ]
    rows = rows.withColumn("failed", F.array_compact(F.array(*broken))).withColumn("passed", F.size("failed") == 0)
    return rows.select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in rows.columns], *rows.columns[1:])
