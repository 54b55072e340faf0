"""The queries over a folder of tables, column by column, against plain versions."""

import hashlib

import pytest

from rivulet.llm import queries
from tests.llm.rows import SCHEMA, odd_documents
from tests.llm.test_importance import plain_sample
from tests.llm.test_personal_data import PATTERNS, plain_spans


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with odd documents, some with made-up personal data, and benchmark texts."""
    root = tmp_path_factory.mktemp("tables")
    docs = [r for r in odd_documents() if r[0] is not None]
    docs += [(300 + i, f"é me{i}@example.org or +1 (555) 010-{i:04} from 10.0.0.{i * 9} token=abc{i:05}", None, None, None, None) for i in range(40)]
    docs = list({r[0]: r for r in docs}.values())
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{root}/documents.parquet")
    texts = [docs[0][1], None, docs[5][1]]
    spark.createDataFrame(list(enumerate(texts)), "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return str(root), docs, texts


def test_personal_data_columns(spark, tables):
    root, docs, _ = tables
    found = {r.doc_id: r for r in queries.private_spans(spark, root).collect()}
    assert len(found) == len(docs)
    for doc_id, text, *_ in docs:
        base, row = plain_spans(text or ""), found[doc_id]
        listed = ",".join(f"{kind}:{a}:{b}" for kind, a, b in base)
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in PATTERNS] == [sum(k == kind for k, *_ in base) for kind in PATTERNS]
        assert row.spans.startswith(listed) and ("account" in row.spans) == ("token=" in (text or ""))


def test_resampled_columns(spark, tables):
    root, docs, texts = tables
    found = queries.benchmark_like(spark, root)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    expected = plain_sample([d[:2] for d in docs], texts, 10, 20, 10_000, 1)
    assert {tuple(r) for r in found.collect()} == set(expected)
