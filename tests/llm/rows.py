"""Small made-up documents with the oddities that the corpus operators must handle."""

import random

SHARED = "This line is found in many of the documents, word for word."


def prose(seed: int, n: int = 60) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(["the", "of", "and"]) if r.random() < 0.3 else "".join(r.choices("abcdefgh", k=r.randint(2, 9))) for _ in range(n))


def odd_documents() -> list[tuple]:
    """``doc_id, text, source, row, size, name``; the last three clash with names used inside operators."""
    texts = [prose(i) for i in range(24)]
    texts += [prose(1), prose(1), None, "", "", " \t\n\x0b", "one", "Ärger\n" + prose(3), prose(5, 9000), prose(5, 9000)]
    texts += [f"{prose(40 + i, 12)}\n  {SHARED.upper() if i % 2 else SHARED}\t\n{prose(80 + i, 8)}" for i in range(7)]
    texts += [prose(7) + " extra", f"{SHARED}\n{SHARED}", "x " * 300, "日本語 のテキスト " * 9]
    rows = [(i, t, [None, "a", "b", "c"][i % 4], f"r{i}", i, "n") for i, t in enumerate(texts)]
    return rows + [rows[3], rows[27], rows[-3], (None, prose(1), None, None, None, None), (None, None, "a", None, None, None)]


SCHEMA = "doc_id long, text string, source string, row string, size int, name string"
