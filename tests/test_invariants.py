"""Results do not depend on how the input is split into partitions."""

from collections import Counter

import pytest

from rivulet.operators import archive as A
from rivulet.operators import logs as L
from rivulet.operators import reviews as R
from rivulet.operators import words as W
from rivulet.sources.tables import read_table
from tests.conftest import data_dir

CASES = [
    ("text_lines", lambda df: W.word_counts(df)),
    ("text_lines", lambda df: W.document_frequency(df)),
    ("review_archive", lambda df: A.hourly_stats(df)),
    ("review_archive", lambda df: A.window_backfill(df)),
    ("log_lines", lambda df: L.entries(L.classify_lines(df))),
    ("log_lines", lambda df: L.duplicate_lines(df)),
    ("log_lines", lambda df: L.sample_per_category(L.classify_lines(df), 3, 11)),
    ("review_messages", lambda df: R.once_per_message(R.valid_reviews(R.decode_messages(df)))),
]


def _rows(df):
    return Counter(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


@pytest.mark.parametrize("table, query", CASES, ids=[f"{t}-{i}" for i, (t, _) in enumerate(CASES)])
def test_same_result_however_split(spark, table, query):
    source = read_table(spark, data_dir("odd"), table)
    assert _rows(query(source)) == _rows(query(source.repartition(7))) == _rows(query(source.coalesce(1)))
