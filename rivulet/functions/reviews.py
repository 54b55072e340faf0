"""Review message codec: decode and validate payloads, and encode reviews as messages.

A payload is valid when it is well-formed UTF-8 and, as text, exactly one
strict JSON object in which ``url`` is a JSON string, ``review`` a JSON number
and ``post_time`` a JSON integer. Other fields are ignored. The first reason
that applies to an invalid payload is reported:

``not_utf8`` -> ``bad_json`` -> ``missing_field`` -> ``wrong_type``.

The three fields are parsed as variants so their JSON kind is known exactly
(a quoted ``"4.5"`` is a string, ``1.0`` is not an integer).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.functions.json_strict import is_integer, is_number, is_object, is_string, parse_object, parse_single

REVIEW_FIELDS = T.StructType([
    T.StructField("url", T.VariantType()),
    T.StructField("review", T.VariantType()),
    T.StructField("post_time", T.VariantType()),
])

NOT_UTF8 = "not_utf8"
BAD_JSON = "bad_json"
MISSING_FIELD = "missing_field"
WRONG_TYPE = "wrong_type"
REASONS = (NOT_UTF8, BAD_JSON, MISSING_FIELD, WRONG_TYPE)

# The text of a JSON number and of a JSON integer, and nothing else.
NUMBER_TEXT = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
INTEGER_TEXT = r"^-?(0|[1-9][0-9]*)\z"


def decode_payload(payload: Column) -> Column:
    """Payload bytes as text (invalid UTF-8 is detected separately by :func:`is_utf8`)."""
    return payload.cast("string")


def is_utf8(text: Column) -> Column:
    """True when the text decoded from payload bytes is well-formed UTF-8 (null input counts as invalid)."""
    return F.coalesce(F.is_valid_utf8(text), F.lit(False))


def reject_reason(text: Column) -> Column:
    """Why a payload is not a valid review; only for payloads known to be invalid."""
    # Fields read as text tell absent ones from others, whatever they hold.
    names = REVIEW_FIELDS.fieldNames()
    parsed = parse_object(text, T.StructType([T.StructField(name, T.StringType()) for name in names]))

    def decide(p: Column) -> Column:
        absent = p["url"].isNull() | p["review"].isNull() | p["post_time"].isNull()
        return F.when(~is_object(text, p), F.lit(BAD_JSON)).when(absent, F.lit(MISSING_FIELD)).otherwise(F.lit(WRONG_TYPE))

    return F.when(~is_utf8(text), F.lit(NOT_UTF8)).otherwise(F.transform(F.array(parsed), decide)[0])


def decoded_review(payload: Column) -> Column:
    """``struct<reason, url, score, post_time>`` of a payload; the fields are null unless it is valid.

    A valid payload is parsed once, which also checks that it is strict JSON. The reason is worked out
    only for the others.
    """
    text = decode_payload(payload)

    def decide(p: Column) -> Column:
        right = is_string(p["url"]) & is_number(p["review"]) & is_integer(p["post_time"])
        return F.struct((is_utf8(text) & F.coalesce(right, F.lit(False))).alias("ok"), p.alias("p"))

    def fields(s: Column) -> Column:
        return F.struct(
            F.when(~s["ok"], reject_reason(text)).alias("reason"),
            F.when(s["ok"], F.variant_get(s["p"]["url"], "$", "string")).alias("url"),
            F.when(s["ok"], F.variant_get(s["p"]["review"], "$", "double")).alias("score"),
            F.when(s["ok"], F.variant_get(s["p"]["post_time"], "$", "bigint")).alias("post_time"),
        )

    return F.transform(F.transform(F.array(parse_single(text, REVIEW_FIELDS)), decide), fields)[0]


def recovered_review(payload: Column) -> Column:
    """``struct<url, score, post_time>`` of a payload whose numbers may be sent as text; null if it holds no review."""
    text = decode_payload(payload)

    def read(value: Column, right: Column, pattern: str, kind: str) -> Column:
        written = F.when(is_string(value), F.variant_get(value, "$", "string"))
        return F.when(right, F.variant_get(value, "$", kind)).when(written.rlike(pattern), written.try_cast(kind))

    def fields(p: Column) -> Column:
        found = F.struct(
            F.when(is_string(p["url"]), F.variant_get(p["url"], "$", "string")).alias("url"),
            read(p["review"], is_number(p["review"]), NUMBER_TEXT, "double").alias("score"),
            read(p["post_time"], is_integer(p["post_time"]), INTEGER_TEXT, "bigint").alias("post_time"),
        )
        whole = found["url"].isNotNull() & found["score"].isNotNull() & found["post_time"].isNotNull()
        return F.when(is_utf8(text) & whole, found)

    return F.transform(F.array(parse_single(text, REVIEW_FIELDS)), fields)[0]


# --- encoding -------------------------------------------------------------

def _escape_non_ascii(json_text: Column) -> Column:
    """Replace every non-ASCII character of JSON text by ``\\uXXXX`` escapes (UTF-16 units)."""
    units = F.regexp_extract_all(F.hex(F.encode(json_text, "UTF-16BE")), F.lit("(....)"), 1)
    as_text = F.transform(
        units,
        lambda u: F.when(u < F.lit("0080"), F.decode(F.unhex(u), "UTF-16BE"))
        .otherwise(F.concat(F.lit("\\u"), F.lower(u))),
    )
    return F.when(json_text.rlike("[^\\x00-\\x7F]"), F.array_join(as_text, "")).otherwise(json_text)


def json_string(s: Column) -> Column:
    """``s`` as a JSON string literal, quotes included, with non-ASCII escaped as ``\\uXXXX``."""
    listed = F.to_json(F.array(s))
    quoted = F.substring(listed, F.lit(2), F.char_length(listed) - 2)
    return _escape_non_ascii(quoted)


def shortest_float_text(x: Column) -> Column:
    """Shortest round-trip decimal text of a double, always with a digit after the point.

    The digits are the fewest significant digits (1 to 17) whose correctly
    rounded value reads back as the same double; the candidates are tried in
    order and evaluation stops at the first that round-trips. The layout is
    the common ``repr`` form: plain notation for exponents -4 to 15
    (``4.0``, ``0.0001``), otherwise ``<digit>[.<digits>]e<sign><two or more digits>``.
    An exact decimal tie at the last digit (possible only for very large
    integral values) rounds half up.
    """
    first = None
    for p in range(1, 18):
        candidate = F.format_string(f"%.{p - 1}e", x)
        hit = candidate.try_cast("double") == x
        first = F.when(hit, candidate) if first is None else first.when(hit, candidate)
    parts = r"^(-?)([0-9])(?:\.([0-9]+))?e([+-][0-9]+)$"

    def split(sci: Column) -> Column:
        return F.struct(
            F.regexp_extract(sci, parts, 1).alias("sign"),
            F.regexp_extract(sci, parts, 2).alias("lead"),
            F.regexp_extract(sci, parts, 3).alias("rest"),
            F.regexp_extract(sci, parts, 4).cast("int").alias("e"),
        )

    def layout(t: Column) -> Column:
        digits = F.concat(t["lead"], t["rest"])
        e, n = t["e"], F.length(F.concat(t["lead"], t["rest"]))
        whole = F.when(n > e + 1, digits.substr(F.lit(1), e + 1)).otherwise(F.concat(digits, F.repeat(F.lit("0"), e + 1 - n)))
        fraction = F.when(n > e + 1, digits.substr(e + 2, n)).otherwise(F.lit("0"))
        plain = F.when(e >= 0, F.concat(whole, F.lit("."), fraction)).otherwise(
            F.concat(F.lit("0."), F.repeat(F.lit("0"), -e - 1), digits))
        exp_digits = F.abs(e).cast("string")
        scientific = F.concat(
            t["lead"], F.when(t["rest"] != "", F.concat(F.lit("."), t["rest"])).otherwise(F.lit("")),
            F.lit("e"), F.when(e < 0, F.lit("-")).otherwise(F.lit("+")),
            F.when(F.length(exp_digits) < 2, F.concat(F.lit("0"), exp_digits)).otherwise(exp_digits),
        )
        return F.concat(t["sign"], F.when((e >= -4) & (e < 16), plain).otherwise(scientific))

    laid_out = F.transform(F.array(F.transform(F.array(first), split)[0]), layout)[0]
    return (
        F.when(F.isnan(x), F.lit("NaN"))
        .when(x == F.lit(float("inf")), F.lit("Infinity"))
        .when(x == F.lit(float("-inf")), F.lit("-Infinity"))
        .otherwise(laid_out)
    )


def review_message(url: Column, score: Column, post_time: Column) -> Column:
    """``{"url": U, "review": S, "post_time": T}`` as UTF-8 bytes."""
    url, score, post_time = (F.col(c) if isinstance(c, str) else c for c in (url, score, post_time))
    text = F.concat(
        F.lit('{"url": '), json_string(url),
        F.lit(', "review": '), shortest_float_text(score),
        F.lit(', "post_time": '), post_time.cast("string"),
        F.lit("}"),
    )
    return F.encode(text, "UTF-8")
