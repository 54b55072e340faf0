"""Strict JSON checks as column expressions.

Spark's JSON readers are lenient in ways strict JSON is not: ``from_json``
accepts trailing text after the value, ``NaN`` and single quotes by default.
A line is one strict JSON object when both checks below pass:

* ``[line,{"_end":h}]``, with a hash of the line for ``h``, parses as an array of
  two objects of which the second has that hash. Text left after the line's
  object breaks the array or changes its length, and text that closes the
  array early can't know its own hash.
* ``from_json`` with single quotes, non-numeric numbers and unescaped control
  characters disallowed sets no corrupt-record column. That column is also
  set when the top-level value is not an object, or when a declared field
  holds a value of the wrong JSON kind (for example an object field given a
  string).

Repeated keys are allowed; the last occurrence wins, as in most JSON readers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt"
END = "_end"

STRICT_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    # Strict JSON sets no limits, so these are as high as they go.
    "maxNestingDepth": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
    "maxStringLen": str(2**31 - 1),
    "columnNameOfCorruptRecord": CORRUPT,
}


def parse_single(text: Column, fields: T.StructType) -> Column:
    """The declared fields of the one strict JSON object in ``text``; null if it holds anything else.

    One pass over the text. A field may come out null where it holds a value of the wrong JSON kind,
    so only values that are there count as checked; :func:`is_object` settles the others.
    """
    mark = F.xxhash64(text)
    ended = F.concat(F.lit("["), text, F.lit(f',{{"{END}":'), mark.cast("string"), F.lit("}]"))
    schema = T.ArrayType(T.StructType(list(fields.fields) + [T.StructField(END, T.LongType())]))
    found = F.from_json(ended, schema, STRICT_OPTIONS)
    return F.transform(F.array(found), lambda f: F.when((F.size(f) == 2) & (f[1][END] == mark), f[0]))[0]


def single_object(text: Column) -> Column:
    """True when ``text`` holds exactly one JSON object and nothing but white space after it."""
    return parse_single(text, T.StructType([])).isNotNull()


def parse_object(text: Column, fields: T.StructType) -> Column:
    """``from_json`` with strict options; the result carries a ``_corrupt`` field."""
    schema = T.StructType(list(fields.fields) + [T.StructField(CORRUPT, T.StringType())])
    return F.from_json(text, schema, STRICT_OPTIONS)


def is_object(text: Column, parsed: Column) -> Column:
    """True when ``text`` is exactly one strict JSON object whose declared fields have the right kind."""
    return single_object(text) & parsed.isNotNull() & parsed[CORRUPT].isNull()


_INTEGERS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def is_integer(value: Column) -> Column:
    """True for a variant that holds a JSON integer within 64 bits; null for an absent one."""
    return F.schema_of_variant(value).isin(*_INTEGERS)


def is_number(value: Column) -> Column:
    """True for a variant that holds a JSON number; null for an absent one."""
    kind = F.schema_of_variant(value)
    return kind.isin(*_INTEGERS, "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")


def is_string(value: Column) -> Column:
    """True for a variant that holds a JSON string; null for an absent one."""
    return F.schema_of_variant(value) == "STRING"
