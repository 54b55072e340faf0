"""Random JSON documents and mutations: Spark's strict checks agree with Python's parser."""

import json
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rivulet.operators.logs import classify_lines
from rivulet.operators.reviews import decode_messages
from tests import brute

K = "k8s-pod/app_kubernetes_io/instance"

scalars = st.one_of(st.none(), st.booleans(), st.integers(-10**6, 10**6),
                    st.floats(allow_nan=False, allow_infinity=False, width=32),
                    st.text(alphabet=st.characters(codec="utf-8", exclude_categories=["Cs"]), max_size=8))
values = st.recursive(scalars, lambda kids: st.one_of(st.lists(kids, max_size=3),
                                                      st.dictionaries(st.text(max_size=4), kids, max_size=3)),
                      max_leaves=6)
services = st.one_of(st.none(), st.just(""), st.sampled_from(["cart", "Checkout", " web", "007", "svc/legacy"]),
                     st.integers(0, 99), values)


@st.composite
def log_lines(draw):
    doc = draw(st.dictionaries(st.text(max_size=4), values, max_size=3))
    shape = draw(st.sampled_from(["labels", "no_labels", "null_labels", "bad_labels"]))
    if shape == "labels":
        labels = draw(st.dictionaries(st.text(max_size=4), values, max_size=2))
        if draw(st.booleans()):
            labels[K] = draw(services)
        doc["labels"] = labels
    elif shape == "null_labels":
        doc["labels"] = None
    elif shape == "bad_labels":
        doc["labels"] = draw(st.one_of(st.text(max_size=3), st.lists(scalars, max_size=2), st.integers()))
    sep = draw(st.sampled_from([(",", ":"), (", ", ": "), (" ,", " : ")]))
    text = json.dumps(doc, separators=sep, ensure_ascii=draw(st.booleans()))
    mutation = draw(st.sampled_from(["none", "none", "truncate", "junk", "nan", "quotes", "array", "space", "cr"]))
    rnd = random.Random(draw(st.integers(0, 10**6)))
    if mutation == "truncate" and text:
        text = text[: rnd.randrange(len(text))]
    elif mutation == "junk":
        text += rnd.choice(["x", "]", "}", ",{}", " 1", "\t", "\n", "\r\r", " ]junk"])
    elif mutation == "nan":
        text = text.replace("null", "NaN", 1) if "null" in text else text[:-1] + ',"n":NaN}'
    elif mutation == "quotes":
        text = text.replace('"', "'")
    elif mutation == "array":
        text = "[" + text + "]"
    elif mutation == "space":
        text = "  " + text + " \t "
    elif mutation == "cr":
        text += "\r"
    return text


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(log_lines(), min_size=60, max_size=60))
def test_log_classification_agrees_with_python(spark, lines):
    df = spark.createDataFrame([("p", i, v) for i, v in enumerate(lines)], "file_path string, line_no bigint, value string")
    got = {r.line_no: (r.status, r.category) for r in classify_lines(df).collect()}
    for i, v in enumerate(lines):
        want = brute.classify(v)
        if want[0] == "categorized" and not isinstance(json.loads(brute.strip_cr(v))["labels"][K], (str, int)):
            # Nested non-string services: compare the status only (text forms of floats may differ).
            assert got[i][0] == want[0], v
        else:
            assert got[i] == want, v


@st.composite
def payloads(draw):
    doc = {}
    for key, strat in (("url", st.one_of(st.text(max_size=6), st.integers(), st.none())),
                       ("review", st.one_of(st.floats(allow_nan=False, allow_infinity=False, width=32),
                                            st.integers(-5, 10), st.text(max_size=3), st.booleans(), st.none())),
                       ("post_time", st.one_of(st.integers(0, 2**50), st.floats(0, 1e6, width=32), st.text(max_size=3), st.none()))):
        if draw(st.integers(0, 5)) > 0:
            doc[key] = draw(strat)
    if draw(st.booleans()):
        doc["extra"] = draw(values)
    text = json.dumps(doc, separators=draw(st.sampled_from([(",", ":"), (", ", ": ")])), ensure_ascii=draw(st.booleans()))
    mutation = draw(st.sampled_from(["none", "none", "none", "truncate", "junk", "nan", "bytes"]))
    data = text.encode()
    if mutation == "truncate" and data:
        data = data[: draw(st.integers(0, len(data) - 1))]
    elif mutation == "junk":
        data += draw(st.sampled_from([b"x", b"]", b" {}", b"\n"]))
    elif mutation == "nan":
        data = data[:-1] + b', "z": NaN}'
    elif mutation == "bytes":
        data = data + b"\xff"
    return data


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(payloads(), min_size=60, max_size=60))
def test_review_decoding_agrees_with_python(spark, items):
    from datetime import datetime

    df = spark.createDataFrame([(i, datetime(2025, 3, 6), bytearray(p)) for i, p in enumerate(items)],
                               "message_id bigint, publish_time timestamp, payload binary")
    got = {r.message_id: (r.reason, None if r.reason else (r.url, r.score, r.post_time)) for r in decode_messages(df).collect()}
    for i, p in enumerate(items):
        want = brute.review(p)
        if want[1] is not None:
            want = (None, (want[1][0], float(want[1][1]), want[1][2]))
        assert got[i][0] == want[0], p
        if want[0] is None:
            assert got[i][1][0] == want[1][0] and got[i][1][2] == want[1][2], p
            assert abs(got[i][1][1] - want[1][1]) <= 1e-9 * max(1.0, abs(want[1][1])), p
