"""Find personal data in texts: addresses, card and phone numbers, logins and accounts."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from itertools import product

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIGITS = "0123456789"
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
KINDS = ("email", "ip", "card", "phone", "login", "account")
# Words that announce an account or the key to one, before a colon, equals sign or number sign.
ACCOUNT_CUES = ("account", "iban", "passport", "ssn", "token", "password", "api_key", "secret")

DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
NUMBER = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(r"[^\s/?#@:]+:[^\s/?#@]+(?=@)")
ACCOUNT = re.compile(r"[\"']? ?[:=#] ?[\"']?([A-Za-z0-9_+/.-]*[0-9][A-Za-z0-9_+/-]*)")


@cache
def _anchors() -> ahocorasick.Automaton:
    """The strings that betray each kind; the value is the kind and the string's length."""
    found = ahocorasick.Automaton()
    found.add_word("@", ("email", 1))
    found.add_word("://", ("login", 3))
    for first in DIGITS:
        found.add_word(f"+{first}", ("phone", 2))
    for first, gap, second in product(DIGITS, ("", " ", "-", "."), DIGITS):
        found.add_word(first + gap + second, ("ip" if gap == "." else "card", 2 + len(gap)))
    for cue in ACCOUNT_CUES:
        for word in {cue, cue.upper(), cue.capitalize()}:
            found.add_word(word, ("account", len(word)))
    found.make_automaton()
    return found


def _back(text: str, at: int, least: int, allowed: frozenset | str) -> int:
    """The start of the run of ``allowed`` characters that ends before ``at``, at ``least`` or later."""
    while at > least and text[at - 1] in allowed:
        at -= 1
    return at


def passes_luhn(digits: str) -> bool:
    """The check digit of payment cards."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _email(text: str, at: int, past: int) -> tuple[int, int, bool] | None:
    start = _back(text, at, past, LOCAL)
    domain = DOMAIN.match(text, at + 1) if start < at else None
    return domain and (start, domain.end(), True)


def _ip(text: str, at: int, past: int) -> tuple[int, int, bool] | None:
    found = IP.match(text, _back(text, at, past, DIGITS))
    return found and (*found.span(), all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in found.groups()))


def _card(text: str, at: int, past: int) -> tuple[int, int, bool] | None:
    found = NUMBER.match(text, at)
    if found.end() - at < 13:
        return *found.span(), False
    digits = found[0].replace(" ", "").replace("-", "")
    return *found.span(), 13 <= len(digits) <= 19 and passes_luhn(digits)


def _phone(text: str, at: int, past: int) -> tuple[int, int, bool] | None:
    found = PHONE.match(text, at)
    return found and (*found.span(), 9 <= sum(c in DIGITS for c in found[0]) <= 15)


def _login(text: str, at: int, past: int) -> tuple[int, int, bool] | None:
    found = LOGIN.match(text, at + 3)
    return found and (*found.span(), True)


def _account(text: str, at: int, past: int) -> tuple[int, int, bool] | None:
    if at and text[at - 1].isalnum():
        return None
    cue = next(c for c in ACCOUNT_CUES if text[at : at + len(c)].lower() == c)
    found = ACCOUNT.match(text, at + len(cue))
    return found and (*found.span(1), found.end(1) - found.start(1) >= 6)


PARSERS = {"email": _email, "ip": _ip, "card": _card, "phone": _phone, "login": _login, "account": _account}


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """``kind, start, end`` of all personal data in a text, by kind as in ``KINDS``, then by start.

    One pass of an Aho-Corasick automaton finds the anchors. At each, a parser of its kind expands to
    the boundaries, which gives the leftmost longest candidates without overlaps, and validates: IP
    parts up to 255, 13 to 19 digits and the check digit for cards, 9 to 15 digits for phones, six
    characters with a digit for accounts. A candidate that fails is passed over as a whole.
    """
    past, found = dict.fromkeys(KINDS, 0), {kind: [] for kind in KINDS}
    for last, (kind, length) in _anchors().iter(text):
        at = last - length + 1
        if at >= past[kind]:
            span = PARSERS[kind](text, at, past[kind])
            if span:
                start, past[kind], valid = span
                if valid:
                    found[kind].append((kind, start, past[kind]))
    return [span for kind in KINDS for span in found[kind]]


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col`` and ``spans``, an array of ``kind, start, end``.

    Positions count code points from 0, ``end`` is exclusive. Texts are read whole; null counts as
    empty and has no spans. Repeated rows and ids, null ones too, each keep their row. Rows are
    independent, so nothing is shuffled.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                spans = [[dict(zip(("kind", "start", "end"), s)) for s in find_spans(t.as_py() or "")] for t in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(spans, kind)], [id_col, "spans"])

    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col), F.col(text_col))
    return rows.mapInArrow(scan, f"`{id_col}` {id_type}, spans array<struct<kind: string, start: long, `end`: long>>")
