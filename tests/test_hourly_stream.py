"""The hourly table merged from arriving archive files against a recomputation of all of them."""

import os
from collections import Counter

from pyspark.sql import functions as F

from rivulet.plans import reviews, streams
from rivulet.sources.tables import read_table, stream_files
from rivulet.streaming import hourly
from rivulet.streaming.common import wait
from tests.conftest import data_dir


def rows_of(df):
    return Counter((r.date, r.url, r.num_reviews, round(r.avg_score, 9)) for r in df.collect())


def test_stream_equals_the_backfill(spark):
    found = streams.streaming_hourly_stats(spark, data_dir("odd"))
    assert rows_of(found) == rows_of(reviews.hourly_backfill(spark, data_dir("odd")))
    assert found.where("abs(total_score - avg_score * num_reviews) > 1e-6").count() == 0


def test_late_files_reruns_and_repeated_batches(spark, scratch):
    os.makedirs(f"{scratch}/in")
    archive = read_table(spark, data_dir("sf0.001"), "review_archive")
    parts = archive.withColumn("part", F.pmod(F.xxhash64("post_time"), F.lit(4)))

    def arrive(part):
        parts.where(F.col("part") == part).drop("part").coalesce(1).write.parquet(f"{scratch}/tmp{part}")
        name = next(n for n in os.listdir(f"{scratch}/tmp{part}") if n.endswith(".parquet"))
        os.link(f"{scratch}/tmp{part}/{name}", f"{scratch}/in/{part}.parquet")

    def run():
        wait(hourly.start_hourly_stream(stream_files(spark, f"{scratch}/in", "review_archive"), f"{scratch}/table", f"{scratch}/ck"))
        return rows_of(hourly.read_hourly_stats(spark, f"{scratch}/table"))

    for part in range(4):
        arrive(part)
        found = run()
        assert found == rows_of(reviews.A.hourly_stats(parts.where(F.col("part") <= part)))
        if part == 1:
            hourly.merge_batches(spark, f"{scratch}/table")
        if part == 2:
            # The run was lost after its last batch was written and before the stream noted it.
            commits = sorted(os.listdir(f"{scratch}/ck/commits"))
            for name in (commits[-1], f".{commits[-1]}.crc"):
                if os.path.exists(f"{scratch}/ck/commits/{name}"):
                    os.remove(f"{scratch}/ck/commits/{name}")
            hourly.merge_batches(spark, f"{scratch}/table")
            assert run() == found
    assert run() == found == rows_of(reviews.A.hourly_stats(archive))
