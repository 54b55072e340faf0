"""Personal data found from anchors against plain patterns over the whole text."""

import random
import re
from collections import Counter

from rivulet.llm.personal_data import KINDS, find_personal_data, find_spans, passes_luhn
from tests.llm.rows import SCHEMA, odd_documents

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind: str, text: str) -> bool:
    digits = re.sub("[^0-9]", "", text)
    if kind == "ip":
        return all(int(p) <= 255 for p in text.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(digits[::-1])) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text: str) -> list[tuple]:
    return [(kind, *m.span()) for kind, p in PATTERNS.items() for m in re.finditer(p, text) if valid(kind, m[0])]


def test_anchored_spans_equal_plain_patterns():
    r = random.Random(4)
    letters = "0123456789" * 2 + "...@@  --+()ab_%é\n"
    texts = ["".join(r.choices(letters, k=r.randrange(45))) for _ in range(30_000)]
    # Made-up numbers and addresses.
    texts += ["a@b.c@d.e", "4111 1111 1111 1111 x 4111-1111-1111-1112", "+1 (555) 010-9999)) +", "1.2.3.4.5.6.7.8", "0001.2.3.256", "9" * 4000 + ".1.1.1", "x@" + "a." * 3000]
    for text in texts:
        assert [s for s in find_spans(text) if s[0] in PATTERNS] == plain_spans(text), text
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")


def test_logins_and_accounts_are_found_by_their_cues():
    # Made-up credentials.
    text = 'see ftp://joe:pa55@host/x, Token = "ab12cd34", IBAN: XX00123456; password:none account=12 mytoken=99999999'
    found = [(kind, text[a:b]) for kind, a, b in find_spans(text)]
    assert found == [("login", "joe:pa55"), ("account", "ab12cd34"), ("account", "XX00123456")]
    assert find_spans("The account of 1066, and a token of 12 pence: ratio 3.14 at 10:45.") == []


def test_every_row_keeps_its_place(spark):
    rows = odd_documents() + [(90, "é日 me@example.org " + "x" * 300_000 + " you@example.org", None, None, None, None)]
    found = find_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()
    got = Counter((r.doc_id, tuple(map(tuple, r.spans))) for r in found)
    assert got == Counter((r[0], tuple(find_spans(r[1] or ""))) for r in rows)
    assert find_personal_data(spark.createDataFrame([], SCHEMA)).count() == 0 and len(KINDS) == 6
