"""Grade texts with an ordinal regression fitted on rated documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 15
WORDS, SHAPES, REPEATS = 1 << BITS, 1 << BITS, 1
SIZE = WORDS + SHAPES + REPEATS
VOCABULARY = 1 << 18
PRESENT = 0.3
LEAST_TEXTS = 5

# A class for each byte: 0 white space, 1 lower case and bytes of other scripts, 2 upper case,
# 3 digits, 4 full stop and comma, 5 to 7 further punctuation by code.
_CLASSES = np.array(
    [0 if c in b" \t\n\x0b\x0c\r" else 2 if 65 <= c <= 90 else 1 if 97 <= c <= 122 or c > 127 else 3 if 48 <= c <= 57 else 4 if c in b".," else 5 + c % 3 for c in range(256)],
    np.int64,
)


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of a whole text, as sorted indices and values.

    Three parts: words (A-Z lower-cased), runs of five byte classes, which show how words are
    written, and the share of words equal to the one before. The first two have length 1 each, by
    square roots of their counts.
    """
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.lower().split()
    if not words:
        return np.empty(0, np.int64), np.empty(0)
    hashed = np.fromiter(map(crc32, words), np.int64, len(words)) & (WORDS - 1)
    again = np.count_nonzero(hashed[1:] == hashed[:-1]) / len(words)
    kinds = _CLASSES[np.frombuffer(raw, np.uint8)]
    shapes = np.zeros(max(1, len(kinds) - 4), np.int64)
    for k in range(min(5, len(kinds))):
        shapes = shapes << 3 | kinds[k : k + len(shapes)]
    parts = []
    for found, start in ((hashed, 0), (shapes, WORDS)):
        counts = np.bincount(found)
        index = np.flatnonzero(counts)
        parts.append((index + start, np.sqrt(counts[index] / len(found))))
    parts.append((np.array([SIZE - 1]), np.array([again])))
    return np.concatenate([i for i, _ in parts]), np.concatenate([v for _, v in parts])


_LETTERS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def vocabulary(text: str) -> np.ndarray:
    """Sorted hashes of the distinct words of a text, without case (A-Z) and ASCII punctuation."""
    words = set(text.encode("utf-8", "surrogatepass").lower().translate(_LETTERS).split())
    return np.unique(np.fromiter(map(crc32, words), np.int64, len(words)) & (VOCABULARY - 1))


class GradeModel(NamedTuple):
    """P(grade > k) = sigmoid(weights · features - thresholds[k]), with thresholds in rising order.

    With three grades or more, the top one is told from the next by single words instead, which say
    little about the other grades: P(top | top or next) = sigmoid(sum of top_words - top_threshold).
    """

    weights: np.ndarray
    thresholds: np.ndarray
    top_words: np.ndarray | None = None
    top_threshold: float = 0.0

    def tails(self, texts: Iterable[str]) -> np.ndarray:
        """P(grade > k) for each text (rows) and k (columns)."""
        found = []
        for text in texts:
            index, value = features(text)
            tail = 1 / (1 + np.exp(self.thresholds - self.weights[index] @ value))
            if self.top_words is not None:
                tail[-1] = tail[-2] / (1 + np.exp(self.top_threshold - self.top_words[vocabulary(text)].sum()))
            found.append(tail)
        return np.array(found)


def fit_top(words: list[np.ndarray], is_top: np.ndarray) -> tuple[np.ndarray, float]:
    """``top_words, top_threshold`` of a model, from texts of the two highest grades.

    Words of fewer than ``LEAST_TEXTS`` texts are left out: they would be learnt by heart.
    """
    common = np.bincount(np.concatenate(words), minlength=VOCABULARY) >= LEAST_TEXTS
    words = [w[common[w]] for w in words]
    texts = [(w, np.full(len(w), PRESENT)) for w in words]
    model = fit_grades(texts, is_top.astype(np.int64), decay=1e-3, size=VOCABULARY)
    return model.weights * PRESENT, float(model.thresholds[0])


def fit_grades(
    texts: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray, steps: int = 200, decay: float = 1e-5, size: int = SIZE
) -> GradeModel:
    """Maximum likelihood of a cumulative-link model by full-batch Adam; deterministic.

    Every grade has the same total weight, so a rare grade is learnt as well as a common one.
    """
    n, top = len(texts), int(grades.max(initial=0))
    row = np.repeat(np.arange(n), [len(i) for i, _ in texts])
    index = np.concatenate([i for i, _ in texts] or [np.empty(0, np.int64)])
    value = np.concatenate([v for _, v in texts] or [np.empty(0)])
    share = np.bincount(grades, minlength=top + 1)
    weight = (1 / share[grades]) / np.count_nonzero(share)
    # Free parameters: weights, the first threshold and the logarithms of the gaps between them.
    x = np.zeros(size + top)
    m, v = np.zeros_like(x), np.zeros_like(x)

    def thresholds() -> np.ndarray:
        return x[size] + np.append(0, np.cumsum(np.exp(x[size + 1 :]))) if top else np.empty(0)

    for step in range(1, steps + 1 if top else 1):
        cuts = np.concatenate([[-np.inf], thresholds(), [np.inf]])
        score = np.bincount(row, value * x[index], n)
        above = 1 / (1 + np.exp(np.clip(cuts[grades] - score, -700, 700)))
        beyond = 1 / (1 + np.exp(np.clip(cuts[grades + 1] - score, -700, 700)))
        chance = np.maximum(above - beyond, 1e-12)
        low, high = weight * above * (1 - above) / chance, weight * beyond * (1 - beyond) / chance
        slope = np.zeros_like(x)
        slope[:size] = np.bincount(index, value * (high - low)[row], size) + decay * x[:size]
        cut = np.bincount(grades, low, top + 1)[1:] - np.bincount(grades, high, top + 1)[:-1]
        slope[size] = cut.sum()
        slope[size + 1 :] = np.cumsum(cut[::-1])[::-1][1:] * np.exp(x[size + 1 :])
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
        x -= 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-9)
    return GradeModel(x[:size], thresholds())


def train(docs: DataFrame, ratings: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_rated: int = 6000) -> GradeModel:
    """Fit a model on documents rated in ``ratings`` (``id_col``, ``grade`` from 0).

    At most ``max_rated`` ratings are used, chosen by a hash of the id, so the model and the memory
    it is fitted in don't grow with the corpus. Null ids and grades are ignored. Without two
    different grades the model has no thresholds and everything is taken for the top grade.
    """
    rated = ratings.where(F.col("grade").isNotNull() & F.col(id_col).isNotNull()).select(F.col(id_col).alias("rated"), "grade")
    rated = rated.orderBy(F.xxhash64("rated"), "grade").limit(max_rated)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows = rows.join(F.broadcast(rated), F.col("id") == F.col("rated")).select("id", "text", F.col("grade").cast("int").alias("grade"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(t.as_py()) for t in batch.column("text")]
            packed = [(i.astype("<i4").tobytes(), v.astype("<f4").tobytes()) for i, v in found]
            words = [vocabulary(t.as_py()).astype("<i4").tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("grade"), pa.array([i for i, _ in packed], pa.binary()), pa.array([v for _, v in packed], pa.binary()), pa.array(words, pa.binary())],
                ["id", "grade", "index", "value", "words"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    found = sorted(rows.mapInArrow(extract, f"id {kind}, grade int, index binary, value binary, words binary").collect())
    texts = [(np.frombuffer(r["index"], "<i4").astype(np.int64), np.frombuffer(r["value"], "<f4").astype(float)) for r in found]
    grades = np.array([r["grade"] for r in found], np.int64)
    model, top = fit_grades(texts, grades), grades.max(initial=0)
    if top < 2:
        return model
    words = [np.frombuffer(r["words"], "<i4").astype(np.int64) for r in found if r["grade"] >= top - 1]
    return GradeModel(*model[:2], *fit_top(words, grades[grades >= top - 1] == top))


def grade_documents(docs: DataFrame, model: GradeModel, text_col: str = "text", at_least: int = 1, chance: float = 0.5) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability``, ``top_probability`` and ``kept`` to every row of ``docs``.

    ``tail_probability`` is that of a grade of ``at_least``, ``top_probability`` that of the highest
    grade; a document is kept when both reach ``chance``. A null or empty text has no features and is judged by the thresholds alone. Columns
    of the added names are replaced. One pass over the texts, without a shuffle.
    """
    names = [c for c in docs.columns if c not in ("expected_grade", "tail_probability", "top_probability", "kept")]
    rows = docs.select(F.struct(*names).alias("row"), F.coalesce(text_col, F.lit("")).alias("text"))
    cuts = model.thresholds
    model = model._replace(weights=model.weights.astype(np.float32))
    if model.top_words is not None:
        model = model._replace(top_words=model.top_words.astype(np.float32))

    @F.pandas_udf("array<double>")
    def tails(texts):
        return type(texts)(list(model.tails(texts)))

    if not len(cuts):
        found = F.array().cast("array<double>")
    else:
        found = tails("text")
    rows = rows.withColumn("tails", found)
    tail = F.coalesce(F.get("tails", F.lit(at_least - 1)), F.lit(1.0))
    top = F.coalesce(F.get("tails", F.lit(len(cuts) - 1)), F.lit(1.0))
    return rows.select(
        *[F.col("row")[c].alias(c) for c in names],
        F.aggregate("tails", F.lit(0.0), lambda total, p: total + p).alias("expected_grade"),
        tail.alias("tail_probability"),
        top.alias("top_probability"),
        ((tail >= chance) & (top >= chance)).alias("kept"),
    )
