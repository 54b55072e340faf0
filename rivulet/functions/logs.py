"""Classification of JSON log lines by the service that wrote them.

A line (after dropping one trailing carriage return) is

* ``parse_error`` unless it is exactly one strict JSON object whose ``labels``
  member, when present and not null, is an object;
* ``uncategorized`` when ``labels`` is absent or null, or its service member
  is absent, null or the empty string;
* ``categorized`` otherwise; the category is the service member's string value
  exactly, or the compact JSON text of a non-string value (``7`` gives ``'7'``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.functions.json_strict import CORRUPT, is_number, is_string, parse_object, single_object

# The label that names the Kubernetes deployment which wrote a log entry.
SERVICE_LABEL = "k8s-pod/app_kubernetes_io/instance"

CATEGORIZED = "categorized"
UNCATEGORIZED = "uncategorized"
PARSE_ERROR = "parse_error"
STATUSES = (CATEGORIZED, UNCATEGORIZED, PARSE_ERROR)


def strip_one_cr(value: Column) -> Column:
    """The line without one trailing carriage return (CRLF files keep it when split on LF)."""
    return F.when(value.endswith("\r"), value.substr(F.lit(1), F.length(value) - 1)).otherwise(value)


def labels_schema(label_key: str = SERVICE_LABEL, extra: tuple[str, ...] = ()) -> T.StructType:
    """Fields read from a log entry: the service label, plus top-level members kept as text.

    A text field accepts any JSON value (non-strings keep their JSON text), so
    extra members never change a line's status.
    """
    return T.StructType(
        [T.StructField("labels", T.StructType([T.StructField(label_key, T.StringType())]))]
        + [T.StructField(name, T.StringType()) for name in extra]
    )


def parse_labels(line: Column, label_key: str = SERVICE_LABEL, extra: tuple[str, ...] = ()) -> Column:
    """Strictly parsed ``labels`` (and ``extra`` members) of a line, with the corrupt-record marker."""
    return parse_object(line, labels_schema(label_key, extra))


def _status(guard: Column, parsed: Column, label_key: str) -> Column:
    service = parsed["labels"][label_key]
    valid = guard & parsed.isNotNull() & parsed[CORRUPT].isNull()
    return (
        F.when(~valid, F.lit(PARSE_ERROR))
        .when(service.isNull() | (service == ""), F.lit(UNCATEGORIZED))
        .otherwise(F.lit(CATEGORIZED))
    )


def _missing_reason(line: Column, parsed: Column, label_key: str) -> Column:
    labels = parsed["labels"]
    service = labels[label_key]
    has_labels = F.array_contains(F.json_object_keys(line), "labels")
    # The raw text of the last ``labels`` member, so repeated keys resolve as in the classification.
    labels_text = F.from_json(line, T.StructType([T.StructField("labels", T.StringType())]))["labels"]
    has_service = F.array_contains(F.json_object_keys(labels_text), label_key)
    return (
        F.when(~F.coalesce(has_labels, F.lit(False)), F.lit("no_labels"))
        .when(labels.isNull(), F.lit("null_labels"))
        .when(~F.coalesce(has_service, F.lit(False)), F.lit("no_service"))
        .when(service.isNull(), F.lit("null_service"))
        .when(service == "", F.lit("empty_service"))
    )


def classification(line: Column, label_key: str = SERVICE_LABEL, with_reason: bool = False,
                   extra: tuple[str, ...] = ()) -> Column:
    """``struct<status, category[, reason]>`` of a stripped log line.

    The strictness guard and the parse are evaluated once per line and bound
    to a lambda variable, so the result costs one parse however often its
    fields are used. ``reason`` (why an uncategorized line has no service:
    ``no_labels``, ``null_labels``, ``no_service``, ``null_service`` or
    ``empty_service``) is only computed for uncategorized lines. ``extra``
    top-level members are returned as text for lines that parse.
    """
    inputs = F.struct(single_object(line).alias("g"), parse_labels(line, label_key, extra).alias("p"))

    def decide(s: Column) -> Column:
        status = _status(s["g"], s["p"], label_key)
        fields = [
            status.alias("status"),
            F.when(status == CATEGORIZED, s["p"]["labels"][label_key]).alias("category"),
        ]
        if with_reason:
            fields.append(F.when(status == UNCATEGORIZED, _missing_reason(line, s["p"], label_key)).alias("reason"))
        fields += [F.when(status != PARSE_ERROR, s["p"][name]).alias(name) for name in extra]
        return F.struct(*fields)

    return F.transform(F.array(inputs), decide)[0]


def hour_of_path(file_path: Column) -> Column:
    """``YYYY/MM/DD/HH``: the hour of receipt encoded in a log file path."""
    return F.substring(file_path, 1, 13)


# ``YYYY-MM-DDTHH:MM:SS.ffffffZ``: UTC time with microseconds.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}Z$"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def entry_time(line: Column) -> Column:
    """``struct<ts>``: the entry's own ``timestamp`` member, when the line is one strict JSON object."""
    inputs = F.struct(single_object(line).alias("g"),
                      parse_object(line, T.StructType([T.StructField("timestamp", T.StringType())])).alias("p"))

    def decide(s: Column) -> Column:
        valid = s["g"] & s["p"].isNotNull() & s["p"][CORRUPT].isNull()
        text = s["p"]["timestamp"]
        return F.struct(F.when(valid & text.rlike(TIMESTAMP_PATTERN),
                               F.try_to_timestamp(text, F.lit(TIMESTAMP_FORMAT))).alias("ts"))

    return F.transform(F.array(inputs), decide)[0]


def payload_members(line: Column, *names: str) -> Column:
    """Members of an entry's ``jsonPayload`` object as variants, so their JSON kind is known; null where there is none.

    Where a member is repeated, the last one counts. An object that repeats a member fits no variant,
    so its members are then read one by one.
    """
    whole = parse_object(line, T.StructType([T.StructField("jsonPayload", T.VariantType())]))
    each = T.StructType([T.StructField(name, T.VariantType()) for name in names])
    single = parse_object(line, T.StructType([T.StructField("jsonPayload", each)]))

    def decide(p: Column) -> Column:
        found = F.struct(*(F.variant_get(p["jsonPayload"], f"$.{name}", "variant").alias(name) for name in names))
        return F.when(p[CORRUPT].isNull(), found).otherwise(single["jsonPayload"])

    return F.transform(F.array(whole), decide)[0]


def request(line: Column) -> Column:
    """``struct<status, latency>`` of an entry that reports a request: both are JSON numbers; else null."""
    def decide(p: Column) -> Column:
        status, latency = p["status"], p["latencyMs"]
        found = F.struct(F.variant_get(status, "$", "double").alias("status"), F.variant_get(latency, "$", "double").alias("latency"))
        return F.when(is_number(status) & is_number(latency), found)

    return F.transform(F.array(payload_members(line, "status", "latencyMs")), decide)[0]


# Severities that report a fault.
ERROR_SEVERITIES = ("ERROR", "CRITICAL", "ALERT", "EMERGENCY")


def entry_message(line: Column) -> Column:
    """``textPayload`` if it is a string, else the ``message`` of ``jsonPayload`` if that is one, else null."""
    text = parse_object(line, T.StructType([T.StructField("textPayload", T.VariantType())]))

    def string(value: Column) -> Column:
        return F.when(is_string(value), F.variant_get(value, "$", "string"))

    message = F.transform(F.array(payload_members(line, "message")), lambda p: string(p["message"]))[0]
    return F.coalesce(F.transform(F.array(text), lambda p: string(p["textPayload"]))[0], message)


def error_group(message: Column) -> Column:
    """The first line of a message with ``#`` for every run of letters, digits, hyphens and underscores that holds a digit."""
    first = F.substring_index(message, "\n", 1)
    return F.regexp_replace(first, "(?<![A-Za-z0-9_-])[A-Za-z_-]*+[0-9][A-Za-z0-9_-]*+", "#")
