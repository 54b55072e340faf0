"""The classifier on held-out documents, and the whole pipeline on small tables."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rivulet.llm import quality_classifier as classifier
from rivulet.llm import queries
from tests.llm.rows import SCHEMA, odd_documents


@pytest.fixture(scope="module")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_grades_of_held_out_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    rated = queries.rated_documents(spark, tables)
    held = F.xxhash64(F.lit(5), "doc_id") % 4 == 0
    model = classifier.train(docs, rated.where(~held))
    assert np.all(np.diff(model.thresholds) > 0)
    found = classifier.grade_documents(docs, model).join(rated.where(held), "doc_id").collect()
    right = np.mean([(r.tail_probability >= 0.5) == (r.grade > 0) for r in found])
    assert len(found) > 50 and right >= 0.95
    mean = {g: np.mean([r.expected_grade for r in found if r.grade == g]) for g in (0, 2)}
    assert mean[0] + 1 < mean[2]


def test_toxic_documents_are_rejected_and_clean_ones_kept(spark, tables):
    larger = os.path.join(os.path.dirname(tables), "sf0.1")
    rated = queries.rated_documents(spark, larger)
    docs = spark.read.parquet(f"{larger}/documents.parquet").join(rated.select("doc_id"), "doc_id")
    held = F.xxhash64(F.lit(5), "doc_id") % 4 == 0
    model = classifier.train(docs, rated.where(~held))
    found = classifier.grade_documents(docs, model).join(rated.where(held), "doc_id").collect()
    kept = {g: np.mean([r.kept for r in found if r.grade == g]) for g in (0, 1, 2)}
    mean = {g: np.mean([r.expected_grade for r in found if r.grade == g]) for g in (0, 1, 2)}
    assert kept[0] <= 0.05 and kept[1] <= 0.4 and kept[2] >= 0.97
    assert mean[0] < mean[1] < mean[2]


def test_odd_rows_and_missing_grades(spark):
    docs = spark.createDataFrame(odd_documents(), SCHEMA).withColumnRenamed("name", "kept")
    rated = spark.createDataFrame([(0, 1), (33, 0), (None, 0), (2, None), (999, 1)], "doc_id long, grade int")
    found = classifier.grade_documents(docs, classifier.train(docs, rated))
    assert found.count() == docs.count() and found.where("tail_probability IS NULL").isEmpty()
    alone = classifier.train(docs, rated.limit(0))
    assert classifier.grade_documents(docs, alone).where("NOT kept").isEmpty()
    assert classifier.grade_documents(docs.limit(0), alone).count() == 0


def test_stages_take_effect(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns = docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, tables), "stage")
        assert docs.dtypes == columns, name
        if name == "near-copy removal":
            assert 500 < docs.count() < 950
            assert docs.select("doc_id").distinct().count() == docs.count()
    times = {r["count"] for r in docs.groupBy("doc_id").count().collect()}
    assert times <= {1, 2, 3} and len(times) > 1
    packed = corpus_pipeline.pack_sequences(spark, docs, tables).agg(F.sum("length"), F.count_distinct("sequence_id")).first()
    assert packed[0] / (2048 * packed[1]) > 0.95


def test_an_odd_table_passes_all_stages(spark, scratch):
    rows = [(i, t, "en", s, 5) for i, t, s, *_ in odd_documents()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(0, 1, 0), (34, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).count() > 10


def test_columns_of_any_name_come_out_unchanged(spark, tables):
    names = ["time", "size", "sources", "kept", "n_lines", "row", "id", "of", "copies", "component_id", "carried", "h1", "line"]
    docs = spark.read.parquet(f"{tables}/documents.parquet").where("doc_id < 300")
    docs = docs.select("*", *(F.concat(F.lit(name), F.col("doc_id")).alias(name) for name in names))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, tables)
        assert found.dtypes == docs.dtypes, name
        rows = found.select("doc_id", *names).collect()
        assert rows and all(r[n] == f"{n}{r.doc_id}" for r in rows for n in names), name
