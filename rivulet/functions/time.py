"""Time labels and slots. Every label is UTC (the session zone is set to UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hour_of_millis(epoch_ms: Column) -> Column:
    """UTC hour of day (0-23) of an epoch-millisecond column."""
    return F.floor(F.pmod(epoch_ms, F.lit(86_400_000)) / F.lit(3_600_000)).cast("int")


def day_label(ts: Column) -> Column:
    """``yyyyMMdd`` of a timestamp."""
    return F.date_format(ts, "yyyyMMdd")


def hhmm_label(ts: Column) -> Column:
    """``HHmm`` of a timestamp."""
    return F.date_format(ts, "HHmm")


def day_start(day: Column) -> Column:
    """Midnight UTC of a ``yyyyMMdd`` day label (null when malformed)."""
    return F.try_to_timestamp(day, F.lit("yyyyMMdd"))


def hour_slot(day: Column, hour: Column) -> Column:
    """A ``yyyyMMdd`` day plus a number of hours, as the slot's start timestamp."""
    return F.timestamp_seconds(F.unix_seconds(day_start(day)) + hour.cast("bigint") * 3600)


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding a timestamp."""
    return F.date_trunc("hour", ts)


def path_hour_start(hour_label: Column) -> Column:
    """Timestamp of a ``YYYY/MM/DD/HH`` path hour."""
    return F.try_to_timestamp(hour_label, F.lit("yyyy/MM/dd/HH"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds as a double, with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def log_path_hour(ts: Column) -> Column:
    """``yyyy/MM/dd/HH``: the hour folder of exported log files."""
    return F.date_format(ts, "yyyy/MM/dd/HH")


def list_hour_label(ts: Column) -> Column:
    """``yyyy-MM-dd-HH``: the hour label in the name of an hourly category list."""
    return F.date_format(ts, "yyyy-MM-dd-HH")


def shard_label(shard: Column) -> Column:
    """Two-digit shard number (``04``)."""
    return F.format_string("%02d", shard)
