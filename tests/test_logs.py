"""Log classification, routing, registry and per-service checks."""

import json
import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from rivulet.operators import logs as ops
from rivulet.operators import registry as reg
from rivulet.plans import logs as P
from tests import brute
from tests.conftest import data_dir

K = "k8s-pod/app_kubernetes_io/instance"

# (line, status, category): made-up log lines for the test, many deliberately broken JSON.
EDGE_LINES = [
    ('{"labels":{"%s":"cart"}}' % K, "categorized", "cart"),
    ('{ "x":[1], "labels":{"n":{"y":1},"%s":"cart"} }' % K, "categorized", "cart"),
    ('{"labels":{"%s":"Cart"}}' % K, "categorized", "Cart"),
    ('{"a":1,"a":2,"labels":{"%s":"cart"}}' % K, "categorized", "cart"),
    ('{"labels":{"%s":7}}' % K, "categorized", "7"),
    ('{"labels":{"%s":""}}' % K, "uncategorized", None),
    ('{"labels":{"%s":null}}' % K, "uncategorized", None),
    ('{"labels":{}}', "uncategorized", None),
    ('{"labels":null}', "uncategorized", None),
    ("{}", "uncategorized", None),
    ('{"labels":"x"}', "parse_error", None),
    ('[{"labels":{"%s":"cart"}}]' % K, "parse_error", None),
    ("null", "parse_error", None),
    ('{"labels":', "parse_error", None),
    ("", "parse_error", None),
    ('{"labels":{"%s":"cart"}} junk' % K, "parse_error", None),
    ("{'labels':{'%s':'cart'}}" % K, "parse_error", None),
    ('{"a":NaN,"labels":{"%s":"cart"}}' % K, "parse_error", None),
    ('{"labels":{"%s":"cart"}}]' % K, "parse_error", None),
    ('{"labels":{"%s":"cart"}},{}' % K, "parse_error", None),
    ('{"labels":{"%s":" cart"}}\r' % K, "categorized", " cart"),
    ('{"labels":{"%s":"svc/legacy","%s":"007"}}' % (K, K), "categorized", "007"),
    ('{"labels":{"%s":"a"},"labels":null}' % K, "uncategorized", None),
    ('{"labels":[1]}', "parse_error", None),
    ('{"labels":{"%s":"\\u0063heckout"}}' % K, "categorized", "checkout"),
    ('   ', "parse_error", None),
    ('{"labels":{"%s":"x"}}\r\r' % K, "categorized", "x"),
]


def _frame(spark, values, path="2025/03/06/09:00:00_09:59:59_S0.json"):
    return spark.createDataFrame([(path, i + 1, v) for i, v in enumerate(values)],
                                 "file_path string, line_no bigint, value string")


def test_edge_lines(spark):
    df = ops.classify_lines(_frame(spark, [l for l, _, _ in EDGE_LINES]))
    got = {r.line_no: (r.status, r.category) for r in df.collect()}
    for i, (line, status, category) in enumerate(EDGE_LINES):
        assert got[i + 1] == (status, category), line
        assert brute.classify(line) == (status, category), line


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_classification_matches_plain_python(spark, scale):
    tables = data_dir(scale)
    rows = duckdb.sql(f"select file_path, line_no, value from '{tables}/log_lines.parquet'").fetchall()
    want = Counter((p, n, *brute.classify(v)) for p, n, v in rows)
    got = Counter(tuple(r) for r in P.parse_log_entries(spark, tables).collect())
    assert got == want


def test_status_counts_cover_every_line(spark):
    tables = data_dir("odd")
    counts = {r.status: r.num_lines for r in P.log_status_counts(spark, tables).collect()}
    assert set(counts) == {"categorized", "uncategorized", "parse_error"}
    assert sum(counts.values()) == spark.read.parquet(f"{tables}/log_lines.parquet").count()


def test_status_counts_zero_when_none(spark):
    df = ops.status_counts(ops.classify_lines(_frame(spark, ['{"labels":{"%s":"a"}}' % K])))
    assert {r.status: r.num_lines for r in df.collect()} == {"categorized": 1, "uncategorized": 0, "parse_error": 0}


@pytest.mark.parametrize("category", ["checkout", "7", "Checkout", " cart", "007", "svc/legacy"])
def test_filter_logs_matches_plain_python(spark, category):
    tables = data_dir("odd")
    rows = duckdb.sql(f"select file_path, line_no, value from '{tables}/log_lines.parquet'").fetchall()
    want = Counter((p, n, brute.strip_cr(v)) for p, n, v in rows if brute.classify(v) == ("categorized", category))
    got = Counter(tuple(r) for r in P.filter_logs(spark, tables, category).collect())
    assert got == want


def test_filter_finds_escaped_names(spark):
    lines = ['{"labels":{"%s":"\\u0063heckout"}}' % K, '{"labels":{"%s":"checkout"}}' % K, '{"labels":{"%s":7}}' % K]
    got = ops.filter_category(_frame(spark, lines), "checkout").collect()
    assert sorted(r.line_no for r in got) == [1, 2]
    assert [r.line_no for r in ops.filter_category(_frame(spark, lines), "7").collect()] == [3]


def test_routing_outputs(spark):
    tables = data_dir("odd")
    rows = duckdb.sql(f"select file_path, line_no, value from '{tables}/log_lines.parquet'").fetchall()
    unc = Counter((p, n, brute.strip_cr(v)) for p, n, v in rows if brute.classify(v)[0] == "uncategorized")
    err = Counter((p, n, v) for p, n, v in rows if brute.classify(v)[0] == "parse_error")
    assert Counter(tuple(r) for r in P.uncategorized_logs(spark, tables).collect()) == unc
    assert Counter(tuple(r) for r in P.log_parse_errors(spark, tables).collect()) == err


def test_uncategorized_reasons(spark):
    tables = data_dir("odd")
    rows = duckdb.sql(f"select value from '{tables}/log_lines.parquet'").fetchall()
    want = Counter(brute.reason(v) for (v,) in rows if brute.classify(v)[0] == "uncategorized")
    got = {r.reason: r.num_lines for r in P.uncategorized_reasons(spark, tables).collect()}
    assert got == dict(want)
    lines = ["{}", '{"labels":null}', '{"labels":{}}', '{"labels":{"%s":null}}' % K, '{"labels":{"%s":""}}' % K,
             '{"labels":{"%s":"x"},"labels":{}}' % K, '{"labels":{},"labels":{"%s":null}}' % K]
    got = {r.reason: r.num_lines for r in ops.missing_reasons(ops.classify_lines(_frame(spark, lines), with_reason=True)).collect()}
    assert got == {"no_labels": 1, "null_labels": 1, "no_service": 2, "null_service": 2, "empty_service": 1}
    assert Counter(brute.reason(v) for v in lines) == Counter(got)


def _existing(tables):
    rows = duckdb.sql(f"select object_name, body from '{tables}/category_lists.parquet'").fetchall()
    names = set()
    for name, body in rows:
        if name == "categories/registry.txt" or name.startswith("categories/categories-"):
            names.update(body.split())
    return names


def _categorized(tables, prefix=""):
    rows = duckdb.sql(f"select file_path, value from '{tables}/log_lines.parquet'").fetchall()
    return [(p, brute.classify(v)[1]) for p, v in rows if p.startswith(prefix) and brute.classify(v)[0] == "categorized"]


def test_registry_queries(spark):
    tables = data_dir("odd")
    existing = _existing(tables)
    cats = _categorized(tables)
    seen = {c for _, c in cats}
    hour = [c for p, c in _categorized(tables, "2025/03/06/09")]
    assert {r.category for r in P.refresh_category_registry(spark, tables).collect()} == existing | set(hour)
    assert {r.category for r in P.idle_categories(spark, tables).collect()} == existing - seen
    new = {r.category: r.num_lines for r in P.new_categories(spark, tables).collect()}
    assert new == {c: n for c, n in Counter(hour).items() if c not in existing}
    unreg = {r.category: (r.num_lines, r.first_file) for r in P.unregistered_categories(spark, tables).collect()}
    assert unreg == {c: (sum(1 for _, x in cats if x == c), min(p for p, x in cats if x == c))
                     for c in seen - existing}
    history = {r.category: r.first_hour for r in P.registry_history(spark, tables).collect()}
    assert set(history) == existing | seen
    for c, h in history.items():
        assert h == (None if c in existing else min(p[:13] for p, x in cats if x == c))


def test_merge_names_from_whitespace_lists(spark):
    objects = spark.createDataFrame(
        [("categories/registry.txt", "cart\nweb"), ("categories/categories-2025-03-06-09", " web\n\ncheck-out "),
         ("categories/notes/README", "not a list")], "object_name string, body string")
    names = {r.category for r in reg.existing_names(objects).collect()}
    assert names == {"cart", "web", "check-out"}
    twice = reg.merge_names(reg.existing_names(objects), reg.existing_names(objects))
    assert {r.category for r in twice.collect()} == names
    empty = spark.createDataFrame([], "object_name string, body string")
    new = spark.createDataFrame([("a b",)], "category string")
    assert [r.category for r in reg.merge_names(reg.existing_names(empty), new).collect()] == ["a b"]


def test_split_equals_filter_per_registered_service(spark):
    tables = data_dir("odd")
    split = P.split_logs_by_service(spark, tables)
    existing = _existing(tables)
    rows = duckdb.sql(f"select file_path, line_no, value from '{tables}/log_lines.parquet'").fetchall()
    want = Counter()
    for p, n, v in rows:
        s, c = brute.classify(v)
        if s == "categorized" and c in existing:
            want[(c, f"{p[0:4]}-{p[5:7]}-{p[8:10]}", p[11:13], p, n, brute.strip_cr(v))] += 1
    assert Counter(tuple(r) for r in split.collect()) == want


def test_split_job_round_trips_folder_names(spark, scratch):
    names = ["007", "a/b", "a-b", "7", "Checkout", "ünïcode"]
    lines = ['{"labels":{"%s":"%s"}}' % (K, n) for n in names] + ['{"labels":{"%s":7}}' % K]
    registry = spark.createDataFrame([(n,) for n in names], "category string")
    out = os.path.join(scratch, "split")
    first = P.run_split_logs(spark, _frame(spark, lines), registry, out)
    back = P.read_split_logs(spark, out).collect()
    assert Counter((r.category, r.day, r.hour) for r in back) == Counter(
        {(n, "2025-03-06", "09"): 1 for n in names if n != "7"} | {("7", "2025-03-06", "09"): 2})
    second = P.run_split_logs(spark, _frame(spark, lines[:1]), registry, out)
    assert second > first
    assert [(r.category, r.value) for r in P.read_split_logs(spark, out).collect()] == [("007", lines[0])]


def test_categorize_and_filter_jobs_on_text_files(spark, scratch):
    from rivulet.sources.files import scan_log_hour

    # Made-up log files for the test, with CRLF endings and a broken line.
    root = os.path.join(scratch, "logs")
    os.makedirs(os.path.join(root, "2025/03/06"))
    content = "\r\n".join(['{"labels":{"%s":"cart"}}' % K, "{}", "oops", '{"labels":{"%s":"web"}}' % K]) + "\r\n"
    with open(os.path.join(root, "2025/03/06/09-00.json"), "w", newline="") as f:
        f.write(content)
    with open(os.path.join(root, "2025/03/06/10-00.json"), "w") as f:
        f.write('{"labels":{"%s":"late"}}\n' % K)
    lines = scan_log_hour(spark, root, "2025/03/06", 9)
    counts = P.run_categorize_logs(spark, lines, os.path.join(scratch, "cats"))
    assert counts == {"categorized": 2, "uncategorized": 1, "parse_error": 1}
    assert sorted(r.value for r in spark.read.text(os.path.join(scratch, "cats")).collect()) == ["cart", "web"]
    P.run_filter_logs(spark, lines, "cart", os.path.join(scratch, "cart"))
    assert [r.value for r in spark.read.text(os.path.join(scratch, "cart")).collect()] == ['{"labels":{"%s":"cart"}}' % K]


def test_registry_versions(spark, scratch):
    root = os.path.join(scratch, "registry")
    assert P.read_registry(spark, root).count() == 0
    v1 = P.run_refresh_registry(spark, root, _frame(spark, ['{"labels":{"%s":"cart"}}' % K]))
    v2 = P.run_refresh_registry(spark, root, _frame(spark, ['{"labels":{"%s":"web"}}' % K]))
    v3 = P.run_refresh_registry(spark, root, _frame(spark, ['{"labels":{"%s":"web"}}' % K]))
    assert v1 < v2 < v3
    assert sorted(r.category for r in P.read_registry(spark, root).collect()) == ["cart", "web"]


def test_case_conflicts(spark):
    names = ["Checkout", "checkout", " checkout", "cart", "CART ", "web"]
    lines = ['{"labels":{"%s":%s}}' % (K, json.dumps(n)) for n in names]
    got = {(r.category, r.folded) for r in ops.case_conflicts(ops.classify_lines(_frame(spark, lines))).collect()}
    assert got == {("Checkout", "checkout"), ("checkout", "checkout"), (" checkout", "checkout"),
                   ("cart", "cart"), ("CART ", "cart")}


def test_sample_per_service(spark):
    tables = data_dir("odd")
    a = P.log_sample_per_service(spark, tables, k=5, seed=1).collect()
    b = P.log_sample_per_service(spark, tables, k=5, seed=1).collect()
    c = P.log_sample_per_service(spark, tables, k=5, seed=2).collect()
    assert sorted(a) == sorted(b) and sorted(a) != sorted(c)
    sizes = Counter(r.category for r in a)
    totals = Counter(c for _, c in _categorized(tables))
    assert sizes == Counter({c: min(5, n) for c, n in totals.items()})
    assert len({(r.file_path, r.line_no) for r in a}) == len(a)


def test_volume_anomalies_match_dense_grid(spark):
    import numpy as np
    import pandas as pd

    tables = data_dir("odd")
    rows = duckdb.sql(f"select file_path, value from '{tables}/log_lines.parquet'").fetchall()
    hours = pd.date_range(pd.to_datetime(min(p[:13] for p, _ in rows), format="%Y/%m/%d/%H"),
                          pd.to_datetime(max(p[:13] for p, _ in rows), format="%Y/%m/%d/%H"), freq="h")
    counts = Counter((c, p[:13]) for p, c in _categorized(tables))
    want = {}
    for cat in {c for c, _ in counts}:
        series = np.array([counts.get((cat, h.strftime("%Y/%m/%d/%H")), 0) for h in hours], dtype=float)
        m, s = series.mean(), series.std()
        for h, n in zip(hours, series):
            if s > 0 and abs(n - m) > 3 * s:
                want[(cat, h.strftime("%Y/%m/%d/%H"))] = (int(n), m, (n - m) / s)
    got = {(r.category, r.hour): (r.num_lines, r.expected, r.z) for r in P.log_volume_anomalies(spark, tables).collect()}
    assert set(got) == set(want)
    for key, (n, m, z) in want.items():
        assert got[key][0] == n and got[key][1] == pytest.approx(m) and got[key][2] == pytest.approx(z)


def test_late_entries_match_plain_python(spark):
    import re
    from datetime import datetime, timezone

    tables = data_dir("odd")
    rows = duckdb.sql(f"select file_path, value from '{tables}/log_lines.parquet'").fetchall()
    pattern = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}Z$")
    want = {}
    for p, v in rows:
        try:
            o = brute.strict_loads(brute.strip_cr(v))
        except ValueError:
            continue
        if not isinstance(o, dict) or not isinstance(o.get("timestamp"), str) or not pattern.match(o["timestamp"]):
            continue
        ts = datetime.strptime(o["timestamp"], "%Y-%m-%dT%H:%M:%S.%fZ").replace(tzinfo=timezone.utc)
        start = datetime.strptime(p[:13], "%Y/%m/%d/%H").replace(tzinfo=timezone.utc)
        e, n, d = want.get(p, (0, 0, None))
        delay = (start - ts).total_seconds()
        if ts < start:
            n, d = n + 1, max(d or delay, delay)
        want[p] = (e + 1, n, d)
    got = {r.file_path: (r.num_entries, r.num_late, r.max_delay_s) for r in P.late_log_entries(spark, tables).collect()}
    assert set(got) == set(want)
    for p, (e, n, d) in want.items():
        assert got[p][:2] == (e, n)
        assert (got[p][2] is None) == (d is None) and (d is None or got[p][2] == pytest.approx(d))


def test_categories_by_hour_equal_per_hour_categorize(spark):
    tables = data_dir("odd")
    by_hour = P.hourly_category_discovery(spark, tables)
    hour = "2025/03/06/09"
    one = {r.category for r in by_hour.where(F.col("hour") == hour).collect()}
    assert one == {r.category for r in P.categorize_logs(spark, tables, files=hour + "*").collect()}


def test_severity_counts_match_plain_python(spark):
    tables = data_dir("odd")
    rows = duckdb.sql(f"select file_path, value from '{tables}/log_lines.parquet'").fetchall()
    want = Counter()
    for p, v in rows:
        status, category = brute.classify(v)
        if status == "categorized":
            sev = brute.strict_loads(brute.strip_cr(v)).get("severity")
            sev = sev if sev is None or isinstance(sev, str) else json.dumps(sev, separators=(",", ":"))
            want[(category, p[:13], sev)] += 1
    got = {(r.category, r.hour, r.severity): r.num_lines for r in P.service_severity_counts(spark, tables).collect()}
    assert got == dict(want)


def test_registry_history_job_resumes(spark, scratch):
    def line(name):
        return '{"labels":{"%s":"%s"}}' % (K, name)

    existing = spark.createDataFrame([("cart",)], "category string")
    early = spark.createDataFrame(
        [("2025/03/06/09:00:00_09:59:59_S0.json", 1, line("web")), ("2025/03/06/09:00:00_09:59:59_S0.json", 2, line("cart")),
         ("2025/03/06/10:00:00_10:59:59_S0.json", 1, line("auth"))], "file_path string, line_no bigint, value string")
    root = f"{scratch}/history"
    assert P.run_registry_history(spark, early, existing, root) == "2025/03/06/10"
    more = early.unionByName(spark.createDataFrame(
        [("2025/03/06/11:00:00_11:59:59_S0.json", 1, line("web")), ("2025/03/06/11:00:00_11:59:59_S0.json", 2, line("geo"))],
        "file_path string, line_no bigint, value string"))
    assert P.run_registry_history(spark, more, existing, root) == "2025/03/06/11"
    assert P.run_registry_history(spark, more, existing, root) == "2025/03/06/11"
    got = {r.category: r.first_hour for r in P.read_registry_history(spark, root).collect()}
    assert got == {"cart": None, "web": "2025/03/06/09", "auth": "2025/03/06/10", "geo": "2025/03/06/11"}
    want = {r.category: r.first_hour for r in reg.history(existing, ops.classify_lines(more)).collect()}
    assert got == want


def test_route_job_writes_both_outputs(spark, scratch):
    lines = [l for l, _, _ in EDGE_LINES]
    P.run_route_lines(ops.classify_lines(_frame(spark, lines)), f"{scratch}/unc", f"{scratch}/bad")
    unc = sorted(r.value for r in spark.read.option("lineSep", "\n").text(f"{scratch}/unc").collect())
    assert unc == sorted(brute.strip_cr(l) for l, s, _ in EDGE_LINES if s == "uncategorized")
    bad = sorted(r.value for r in spark.read.parquet(f"{scratch}/bad").collect())
    assert bad == sorted(l for l, s, _ in EDGE_LINES if s == "parse_error")


def test_log_file_inventory(spark):
    tables = data_dir("odd")
    rows = duckdb.sql(f"select file_path, line_no, value from '{tables}/log_lines.parquet'").fetchall()
    want = {}
    for p, n, v in rows:
        s, c = brute.classify(v)
        t, cat, unc, err, names, lo, hi = want.get(p, (0, 0, 0, 0, set(), n, n))
        names = names | ({c} if c is not None else set())
        want[p] = (t + 1, cat + (s == "categorized"), unc + (s == "uncategorized"), err + (s == "parse_error"),
                   names, min(lo, n), max(hi, n))
    got = {r.file_path: (r.num_lines, r.num_categorized, r.num_uncategorized, r.num_parse_errors, r.num_services,
                         r.first_line_no, r.last_line_no) for r in P.log_file_inventory(spark, tables).collect()}
    assert got == {p: (t, a, b, c, len(ns), lo, hi) for p, (t, a, b, c, ns, lo, hi) in want.items()}


def test_split_hour_range_is_pushed_and_exact(spark):
    tables = data_dir("odd")
    ranged = P.split_logs_by_service(spark, tables, first_hour="2025/03/06/09", last_hour="2025/03/06/11")
    plan = ranged._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(file_path,2025/03/06/09)" in plan
    full = P.split_logs_by_service(spark, tables).where(F.col("file_path").substr(1, 13).between("2025/03/06/09", "2025/03/06/11"))
    assert Counter(tuple(r) for r in ranged.collect()) == Counter(tuple(r) for r in full.collect()) != Counter()
