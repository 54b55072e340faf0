"""Plain-Python versions of the classification and parsing rules, for checking the Spark jobs."""

from __future__ import annotations

import json

SERVICE = "k8s-pod/app_kubernetes_io/instance"


def _reject_constant(c):
    raise ValueError(c)


def strict_loads(text: str):
    return json.loads(text, parse_constant=_reject_constant)


def strip_cr(v: str) -> str:
    return v[:-1] if v.endswith("\r") else v


def classify(value: str) -> tuple[str, str | None]:
    line = strip_cr(value)
    try:
        o = strict_loads(line)
    except ValueError:
        return "parse_error", None
    if not isinstance(o, dict):
        return "parse_error", None
    labels = o.get("labels")
    if "labels" in o and labels is not None and not isinstance(labels, dict):
        return "parse_error", None
    if labels is None or labels.get(SERVICE) is None or labels.get(SERVICE) == "":
        return "uncategorized", None
    s = labels[SERVICE]
    return "categorized", s if isinstance(s, str) else json.dumps(s, separators=(",", ":"), ensure_ascii=False)


def reason(value: str) -> str | None:
    line = strip_cr(value)
    o = strict_loads(line)
    if "labels" not in o:
        return "no_labels"
    if o["labels"] is None:
        return "null_labels"
    if SERVICE not in o["labels"]:
        return "no_service"
    if o["labels"][SERVICE] is None:
        return "null_service"
    if o["labels"][SERVICE] == "":
        return "empty_service"
    return None


def review(payload: bytes) -> tuple[str | None, tuple | None]:
    """``(reason, (url, score, post_time))`` of a review payload."""
    try:
        text = bytes(payload).decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8", None
    try:
        o = strict_loads(text)
    except ValueError:
        return "bad_json", None
    if not isinstance(o, dict):
        return "bad_json", None
    if any(o.get(k) is None for k in ("url", "review", "post_time")):
        return "missing_field", None
    url, score, pt = o["url"], o["review"], o["post_time"]
    if (not isinstance(url, str) or isinstance(score, bool) or not isinstance(score, (int, float))
            or isinstance(pt, bool) or not isinstance(pt, int)):
        return "wrong_type", None
    return None, (url, float(score), pt)
