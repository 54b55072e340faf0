"""Tokenising and word statistics."""

import re
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from rivulet.operators import words as W
from rivulet.plans import words as P
from tests.conftest import data_dir


def _lines(spark, values):
    return spark.createDataFrame([("f", i + 1, v) for i, v in enumerate(values)], "file_path string, line_no bigint, value string")


def test_tokenising_rules(spark):
    # Made-up text for the test.
    counts = {r.word: r["count"] for r in W.word_counts(_lines(spark, ["It's it's IT'S, café x-ray 42 ' it's", "", "a\rb"])).collect()}
    assert counts == {"It's": 1, "it's": 2, "IT'S": 1, "caf": 1, "x": 1, "ray": 1, "'": 1, "a": 1, "b": 1}
    toks = [(r.line_no, r.position, r.word) for r in W.tokens(_lines(spark, ["x-ray 42 y", ""])).collect()]
    assert sorted(toks) == [(1, 1, "x"), (1, 2, "ray"), (1, 3, "y")]
    assert [r.value for r in W.formatted_counts(W.word_counts(_lines(spark, ["It's"]))).collect()] == ["It's: 1"]


def _exact(tables):
    rows = duckdb.sql(f"select value from '{tables}/text_lines.parquet'").fetchall()
    return Counter(w for (v,) in rows for w in re.findall(r"[A-Za-z']+", v))


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_approximate_words_within_bounds(spark, scale):
    tables = data_dir(scale)
    exact = _exact(tables)
    n = sum(exact.values())
    got = {r.word: r["count"] for r in P.approx_top_words(spark, tables).collect()}
    for w, c in exact.items():
        if c >= 0.001 * n:
            assert w in got
        if c < 0.0005 * n:
            assert w not in got
    for w, c in got.items():
        assert abs(c - exact[w]) <= 0.0005 * n
    est = P.approx_distinct_words(spark, tables).first().distinct_words
    assert abs(est - len(exact)) <= 0.02 * len(exact)


def test_top_words_ties_by_code_point(spark):
    lines = _lines(spark, ["b a B a b c", "Z z"])
    got = [(r["rank"], r.word, r["count"]) for r in W.top_k(W.word_counts(lines), 4).collect()]
    assert got == [(1, "a", 2), (2, "b", 2), (3, "B", 1), (4, "Z", 1)]


def test_wordcount_job_on_text_files(spark, scratch):
    import os

    from rivulet.sources.files import scan_text_lines

    os.makedirs(f"{scratch}/books")
    with open(f"{scratch}/books/a.txt", "w", newline="") as f:
        f.write("It's it's\r\nx-ray\r\n")
    P.run_wordcount(spark, scan_text_lines(spark, f"{scratch}/books"), f"{scratch}/out")
    assert sorted(r.value for r in spark.read.text(f"{scratch}/out").collect()) == ["It's: 1", "it's: 1", "ray: 1", "x: 1"]


def test_looking_up_a_word_reads_one_bucket(spark, scratch):
    # Made-up text for the test.
    P.run_index_text(_lines(spark, ["old"]), scratch)
    P.run_index_text(_lines(spark, ["The cat", "a the THE", "dog"]), scratch)
    found = P.look_up_word(spark, scratch, "tHe")
    assert [tuple(r) for r in found.collect()] == [("f", 3, [1, 2])]
    assert P.look_up_word(spark, scratch, "old").count() == 0
    plan = found._jdf.queryExecution().executedPlan().toString()
    bucket = spark.range(1).select(P._bucket(F.lit("the"))).first()[0]
    assert f" = {bucket})" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "EqualTo(word,the)" in plan
