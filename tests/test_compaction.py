"""Merging the archive's small files while the archive stream goes on."""

import os
import time
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from rivulet.plans import streams
from rivulet.schemas import ARCHIVE_OUTPUT
from rivulet.sources.tables import read_table, stream_files
from rivulet.streaming import compaction
from rivulet.streaming import reviews as SR
from rivulet.streaming.common import wait
from tests.conftest import data_dir


def rows_of(df):
    return Counter(map(tuple, df.collect()))


@pytest.fixture()
def arriving(spark, scratch):
    """A function that lets the next third of a message table arrive, late messages included, and archives it."""
    os.makedirs(f"{scratch}/in")
    messages = read_table(spark, data_dir("sf0.001"), "review_messages")
    paths = SR.ReviewStreamPaths.under(f"{scratch}/job")

    def arrive(part):
        rows = messages.where(F.pmod(F.xxhash64("message_id"), F.lit(3)) == part)
        rows.coalesce(1).write.parquet(f"{scratch}/tmp{part}")
        name = next(n for n in os.listdir(f"{scratch}/tmp{part}") if n.endswith(".parquet"))
        os.link(f"{scratch}/tmp{part}/{name}", f"{scratch}/in/{part}.parquet")
        SR.run_review_stream(stream_files(spark, f"{scratch}/in", "review_messages"), paths, stats=False)

    return arrive, paths


def test_readers_see_every_row_once_throughout(spark, scratch, arriving):
    arrive, paths = arriving
    root = f"{scratch}/merged"

    def merge():
        wait(compaction.start_compaction(spark, paths, root, f"{scratch}/ck"))

    def check():
        stored = compaction.stored_rows(spark, paths, root, slack_seconds=0)
        assert rows_of(stored) == rows_of(spark.read.schema(ARCHIVE_OUTPUT).parquet(paths.archive).select(stored.columns))
        return stored.inputFiles()

    arrive(0)
    small = len(check())
    merge()
    time.sleep(3)
    arrive(1)
    files = check()
    assert any("/merged/" in f for f in files) and any("/job/" in f for f in files)
    merge()
    # The run was lost after it had merged and before the stream noted it.
    for lost in ("1", ".1.crc"):
        if os.path.exists(f"{scratch}/ck/commits/{lost}"):
            os.remove(f"{scratch}/ck/commits/{lost}")
    check()
    merge()
    time.sleep(3)
    arrive(2)
    before = len(check())
    merge()
    assert sum("/merged/" in f for f in check()) < small < before + small


def test_compacted_stream_equals_the_archive_stream(spark):
    columns = [c for c in ARCHIVE_OUTPUT.fieldNames() if c != "processing_time"]
    found = streams.compacted_archive_stream(spark, data_dir("odd")).select(columns)
    assert rows_of(found) == rows_of(streams.review_archive_stream(spark, data_dir("odd")).select(columns))


def test_a_busy_window_gets_more_files(spark, scratch):
    # Made-up messages: one window holds a hundred times as many as the next.
    start = datetime(2025, 3, 3)
    rows = spark.range(0, 40_400, 1, 8).select(
        F.col("id").alias("message_id"),
        F.when(F.col("id") % 101 == 0, F.lit(start + timedelta(hours=1))).otherwise(F.lit(start)).alias("publish_time"),
        F.encode(F.format_string('{"url": "u%d", "review": 1.5, "post_time": 1}', "id"), "utf-8").alias("payload"))
    rows.write.parquet(f"{scratch}/in")
    paths = SR.ReviewStreamPaths.under(f"{scratch}/job")
    name = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    old = spark.conf.get(name)
    spark.conf.set(name, "100k")
    try:
        SR.run_review_stream(stream_files(spark, f"{scratch}/in", "review_messages"), paths, stats=False)
    finally:
        spark.conf.set(name, old)
    files = Counter(f.split("hhmm=")[1][:4] for f in spark.read.parquet(paths.archive).inputFiles())
    assert files["0100"] == 1 and files["0000"] >= 3
    assert SR.read_archive(spark, paths.archive).count() == 40_400
