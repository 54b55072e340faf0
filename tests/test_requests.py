"""Service health and error groups against plain sorts of the parsed lines."""

import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from rivulet.operators import logs as ops
from rivulet.plans import logs
from tests.brute import classify, strict_loads, strip_cr
from tests.conftest import data_dir

KEY = "k8s-pod/app_kubernetes_io/instance"


def number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def health(lines):
    found = defaultdict(list)
    for path, value in lines:
        status, category = classify(value)
        payload = strict_loads(strip_cr(value)).get("jsonPayload") if status == "categorized" else None
        if isinstance(payload, dict) and number(payload.get("status")) and number(payload.get("latencyMs")):
            found[category, path[:13]].append((float(payload["latencyMs"]), payload["status"]))
    rows = set()
    for (category, hour), requests in found.items():
        requests.sort()
        p50, p95 = (requests[-(-len(requests) * share // 100) - 1][0] for share in (50, 95))
        rows.add((category, hour, len(requests), sum(500 <= s <= 599 for _, s in requests), p50, p95))
    return rows


def groups(lines):
    found = defaultdict(list)
    for path, value in lines:
        status, category = classify(value)
        entry = strict_loads(strip_cr(value)) if status == "categorized" else {}
        if entry.get("severity") not in ("ERROR", "CRITICAL", "ALERT", "EMERGENCY"):
            continue
        message = entry.get("textPayload")
        if not isinstance(message, str):
            message = entry["jsonPayload"].get("message") if isinstance(entry.get("jsonPayload"), dict) else None
        if isinstance(message, str):
            group = re.sub("[A-Za-z0-9_-]+", lambda m: "#" if re.search("[0-9]", m[0]) else m[0], message.split("\n")[0])
            found[category, group].append(path[:13])
    return {(*key, len(hours), min(hours), max(hours)) for key, hours in found.items()}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_reports_equal_plain_ones(spark, scale):
    table = pq.read_table(f"{data_dir(scale)}/log_lines.parquet").to_pydict()
    lines = list(zip(table["file_path"], table["value"]))
    assert {tuple(r) for r in logs.service_health_report(spark, data_dir(scale)).collect()} == health(lines) != set()
    assert {tuple(r) for r in logs.service_error_groups(spark, data_dir(scale)).collect()} == groups(lines) != set()


def test_odd_entries(spark):
    # Made-up log entries.
    payloads = [
        '{"status":200,"latencyMs":3}', '{"status":503,"latencyMs":1.5}', '{"status":599.0,"latencyMs":2}', '{"status":"500","latencyMs":1}',
        '{"status":500}', '{"status":1,"status":500,"latencyMs":"x","latencyMs":9}', '{"status":500,"latencyMs":9,"latencyMs":"x"}', "null", "[1]", '"x"',
        '"{\\"status\\":500,\\"latencyMs\\":1}"', '{"status":500,"latencyMs":null}', '{"status":{"a":1,"a":2},"latencyMs":7}', '{"status":true,"latencyMs":7}',
    ]
    texts = ["a-1 b_2 c\nd 3", "née 7é x", "-", "", "x" * 100_000, "id=4f-9 (12)", "1\\n2"]
    rows = [("2025/03/06/09:00", '{"labels":{"%s":"s"},"jsonPayload":%s}' % (KEY, p)) for p in payloads]
    rows += [("2025/03/06/10:00", '{"severity":"ALERT","labels":{"%s":"s"},"jsonPayload":{"message":"m 1"},"textPayload":%s}' % (KEY, t))
             for t in ["5", "null", '{"a":1,"a":2}', *(('"%s"' % t.replace("\n", "\\n")) for t in texts)]]
    lines = spark.createDataFrame([(p, i, v) for i, (p, v) in enumerate(rows)], "file_path string, line_no long, value string")
    assert {tuple(r) for r in ops.service_health(ops.classify_lines(lines)).collect()} == health(rows)
    assert {tuple(r) for r in ops.error_groups(ops.classify_lines(lines, extra=("severity",))).collect()} == groups(rows)
