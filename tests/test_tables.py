"""Named result tables: created on first use, replaced by reruns, complete after late messages."""

import os
from collections import Counter

from pyspark.sql import functions as F

from rivulet.plans import reviews
from rivulet.sources.tables import read_table, stream_files
from rivulet.sources.versions import publish_view, write_slots
from rivulet.streaming.reviews import run_load_tables
from tests.conftest import data_dir


def counted(df, mean):
    return Counter((r[0], r.url, r.num_reviews, round(r[mean], 9)) for r in df.collect())


def test_tables_follow_the_messages(spark, scratch):
    messages = read_table(spark, data_dir("odd"), "review_messages")
    os.makedirs(f"{scratch}/in")

    def load(part):
        messages.where(F.col("message_id") % 2 == part).coalesce(1).write.parquet(f"{scratch}/tmp{part}")
        name = next(n for n in os.listdir(f"{scratch}/tmp{part}") if n.endswith(".parquet"))
        os.link(f"{scratch}/tmp{part}/{name}", f"{scratch}/in/{part}.parquet")
        run()
        return counted(spark.table("test_windows"), "score"), counted(spark.table("test_hours"), "avg_score")

    def run():
        run_load_tables(stream_files(spark, f"{scratch}/in", "review_messages"), f"{scratch}/job", "test_windows", "test_hours")

    load(0)
    windows, hours = load(1)
    assert windows == counted(reviews.window_url_stats(spark, data_dir("odd")).drop("window_end"), "score")
    valid = reviews.parse_reviews(spark, data_dir("odd")).count()
    assert sum(r[2] * n for r, n in windows.items()) == sum(r[2] * n for r, n in hours.items()) == valid > 0
    run()
    assert (counted(spark.table("test_windows"), "score"), counted(spark.table("test_hours"), "avg_score")) == (windows, hours)


def test_a_name_shows_the_newest_slots(spark, scratch):
    rows = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "day string, n int")
    write_slots(rows, scratch, rows.select("day"), [])
    publish_view(spark, "test_slots", scratch, ["day", "n"], "day")
    assert {tuple(r) for r in spark.table("test_slots").collect()} == {("a", 1), ("b", 2), (None, 3)}
    write_slots(rows.where("day = 'a'").withColumn("n", F.lit(9)), scratch, rows.select("day").where("day IS NOT NULL"), [])
    assert {tuple(r) for r in spark.table("test_slots").collect()} == {("a", 9), (None, 3)}
