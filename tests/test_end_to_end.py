"""The log jobs over raw hourly files, as a deployment runs them."""

import os
from collections import Counter

import duckdb

from rivulet.operators import logs as ops
from rivulet.operators.registry import existing_names
from rivulet.plans import logs as P
from rivulet.sources.files import scan_list_objects, scan_log_hour
from tests import brute
from tests.conftest import data_dir


def _export(tables, root, hour_prefix):
    """Write the table's lines of one hour as raw files named like the hourly exports."""
    rows = duckdb.sql(f"select file_path, value from '{tables}/log_lines.parquet' "
                      f"where file_path like '{hour_prefix}%' order by file_path, line_no").fetchall()
    files = {}
    for path, value in rows:
        files.setdefault(path, []).append(value)
    for path, values in files.items():
        os.makedirs(os.path.dirname(f"{root}/{path}"), exist_ok=True)
        with open(f"{root}/{path}", "w", newline="") as f:
            f.write("\n".join(values) + "\n")
    return rows


def _export_lists(tables, root):
    for name, body in duckdb.sql(f"select object_name, body from '{tables}/category_lists.parquet'").fetchall():
        os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
        with open(f"{root}/{name}", "w", newline="") as f:
            f.write(body)


def test_hourly_log_jobs_on_raw_files(spark, scratch):
    tables = data_dir("sf0.01")
    rows = _export(tables, f"{scratch}/logs", "2025/03/06/09")
    _export_lists(tables, f"{scratch}/store")
    lines = scan_log_hour(spark, f"{scratch}/logs", "2025/03/06", 9)
    statuses = Counter(brute.classify(v)[0] for _, v in rows)

    counts = P.run_categorize_logs(spark, lines, f"{scratch}/categories-2025-03-06-09")
    assert counts == {s: statuses.get(s, 0) for s in ("categorized", "uncategorized", "parse_error")}
    names = {r.value for r in spark.read.text(f"{scratch}/categories-2025-03-06-09").collect()}
    assert names == {c for c in (brute.classify(v)[1] for _, v in rows) if c is not None}

    existing = existing_names(scan_list_objects(spark, f"{scratch}/store"))
    P.run_refresh_registry(spark, f"{scratch}/registry", lines, extra_existing=existing)
    registry = {r.category for r in P.read_registry(spark, f"{scratch}/registry").collect()}
    assert registry == {r.category for r in P.refresh_category_registry(spark, tables).collect()}

    P.run_split_logs(spark, lines, P.read_registry(spark, f"{scratch}/registry"), f"{scratch}/split")
    split = Counter((r.category, r.day, r.hour, r.value) for r in P.read_split_logs(spark, f"{scratch}/split").collect())
    want = Counter((c, "2025-03-06", "09", brute.strip_cr(v)) for _, v in rows
                   for s, c in [brute.classify(v)] if s == "categorized" and c in registry)
    assert split == want

    P.run_registry_history(spark, lines, existing, f"{scratch}/history")
    history = {r.category for r in P.read_registry_history(spark, f"{scratch}/history").collect()}
    assert history == registry
    assert ops.classify_lines(lines).where("status = 'parse_error'").count() == statuses.get("parse_error", 0)
