"""Commands that start the jobs: ``spark-submit rivulet/jobs.py <command> --help``."""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from rivulet.plans import logs, reviews, words
from rivulet.sources.files import scan_log_hour, scan_text_lines
from rivulet.sources.messages import stream_kafka
from rivulet.sources.tables import stream_files
from rivulet.streaming.common import wait
from rivulet.streaming.reviews import ReviewStreamPaths, start_review_stream


def _hour_lines(spark: SparkSession, a: argparse.Namespace):
    return scan_log_hour(spark, a.input, a.day, a.hour)


def streaming_reviews(spark: SparkSession, a: argparse.Namespace) -> None:
    """Archive a review stream and compute window statistics."""
    if a.servers:
        messages = stream_kafka(spark, a.servers, a.input)
    else:
        messages = stream_files(spark, a.input, "review_messages")
    wait(*start_review_stream(messages, ReviewStreamPaths.under(a.output), a.window_seconds, a.archive_seconds,
                              a.delay, a.shards, trigger=a.trigger))


def batch_reviews(spark: SparkSession, a: argparse.Namespace) -> int:
    """Load one hour of the archive into the hourly table."""
    return reviews.run_batch_reviews(spark, a.input, a.output, a.day, a.hour)


def categorize_logs(spark: SparkSession, a: argparse.Namespace) -> dict:
    """List the services found in log files."""
    return logs.run_categorize_logs(spark, scan_text_lines(spark, a.input), a.output)


def filter_logs(spark: SparkSession, a: argparse.Namespace) -> dict:
    """Extract one service's log lines."""
    return logs.run_filter_logs(spark, scan_text_lines(spark, a.input), a.category, a.output)


def wordcount(spark: SparkSession, a: argparse.Namespace) -> None:
    """Count the words of text files."""
    words.run_wordcount(spark, scan_text_lines(spark, a.input), a.output)


def refresh_registry(spark: SparkSession, a: argparse.Namespace) -> str:
    """Add one hour's services to the registry."""
    return logs.run_refresh_registry(spark, a.output, _hour_lines(spark, a))


def split_logs(spark: SparkSession, a: argparse.Namespace) -> str:
    """Split one hour's log lines into a folder per registered service."""
    return logs.run_split_logs(spark, _hour_lines(spark, a), logs.read_registry(spark, a.registry), a.output)


def parser() -> argparse.ArgumentParser:
    """The commands with their arguments."""
    top = argparse.ArgumentParser(description=__doc__)
    commands = top.add_subparsers(required=True)

    def add(job, *required: str) -> argparse.ArgumentParser:
        command = commands.add_parser(job.__name__.replace("_", "-"), help=job.__doc__)
        command.set_defaults(job=job)
        for name in ("input", "output", *required):
            command.add_argument(f"--{name}", required=True, type=int if name == "hour" else str)
        return command

    stream = add(streaming_reviews)
    stream.add_argument("--servers", help="Kafka servers; --input is then a topic, else a folder of Parquet files")
    stream.add_argument("--window-seconds", type=int, default=300)
    stream.add_argument("--archive-seconds", type=int, default=900)
    stream.add_argument("--delay", default="30 minutes")
    stream.add_argument("--shards", type=int, help="files per window and batch; by volume if not given")
    stream.add_argument("--trigger", default="1 minute", help="interval, or available_now to stop after what is there")
    add(batch_reviews, "day", "hour")
    add(categorize_logs)
    add(filter_logs, "category")
    add(wordcount)
    add(refresh_registry, "day", "hour")
    add(split_logs, "day", "hour", "registry")
    return top


def main(arguments: list[str] | None = None) -> None:
    """Run one command and print what the job returns."""
    a = parser().parse_args(arguments)
    print(json.dumps(a.job(SparkSession.builder.getOrCreate(), a)))


if __name__ == "__main__":
    main()
