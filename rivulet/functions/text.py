"""Tokenising and formatting of text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of ASCII letters and apostrophes; case is kept, and
# digits, hyphens and accented or non-Latin letters separate words.
WORD_PATTERN = "[A-Za-z']+"

# Any run of white space separates names in a category list, no-break and ideographic spaces included.
NAME_PATTERN = r"(?U)[^\s\x{1C}-\x{1F}]+"


def words(line: Column) -> Column:
    """Array of the words of a line, in order."""
    return F.regexp_extract_all(line, F.lit(WORD_PATTERN), 0)


def whitespace_tokens(text: Column) -> Column:
    """Array of white-space separated tokens, with no empty tokens."""
    return F.regexp_extract_all(text, F.lit(NAME_PATTERN), 0)


def word_count_line(word: Column, count: Column) -> Column:
    """``word: count`` as one text line."""
    return F.concat(word, F.lit(": "), count.cast("string"))


def glob_regex(pattern: str) -> str:
    """Regular expression matching the same paths as a shell-style glob (``*``, ``?``, ``[...]``)."""
    out = ["^"]
    i = 0
    while i < len(pattern):
        c = pattern[i]
        if c == "*":
            out.append(".*")
        elif c == "?":
            out.append(".")
        elif c == "[":
            j = pattern.find("]", i + 1)
            if j == -1:
                out.append(r"\[")
            else:
                members = pattern[i + 1:j].replace("\\", "\\\\").replace("[", "\\[").replace("&", "\\&")
                out.append("[" + ("^" + members[1:] if members.startswith("!") else members) + "]")
                i = j
        else:
            out.append("\\" + c if not c.isalnum() else c)
        i += 1
    out.append("$")
    return "".join(out)


def glob_prefix(pattern: str) -> str:
    """The literal text before the first wildcard of a glob (``2025/03/06/09*`` gives ``2025/03/06/09``)."""
    for i, c in enumerate(pattern):
        if c in "*?[":
            return pattern[:i]
    return pattern


def matches_glob(path: Column, pattern: str) -> Column:
    """Exact glob match; the literal prefix is also stated on its own, so the scan can skip row groups."""
    exact = path.rlike(glob_regex(pattern))
    prefix = glob_prefix(pattern)
    return path.startswith(prefix) & exact if prefix else exact
