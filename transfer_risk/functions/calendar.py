"""SQL expressions for timestamps, local dates and times, and chronological splits.

All of them are independent of the session time zone.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from transfer_risk.settings import Periods

# Durations in microseconds, the resolution of Spark timestamps.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

MODELLED_SPLITS = ("train", "val", "test")


def timestamp_literal(timestamp: datetime) -> str:
    """Return a SQL timestamp literal for a timezone-aware datetime."""
    return f"TIMESTAMP '{timestamp.isoformat(sep=' ')}'"


def local_midnight(day: date, zone: str) -> str:
    """Return SQL for the timestamp at the start of ``day`` in the given time zone."""
    return f"to_utc_timestamp(TIMESTAMP '{day} 00:00:00Z', '{zone}')"


def time_bucket(epoch_micros: str, bucket_size: int) -> str:
    """Return SQL for the index of a timestamp's epoch-aligned bucket. Supports timestamps before 1970."""
    # div truncates towards zero, so first shift the timestamp by enough whole buckets to make it positive.
    offset = 2**61 // bucket_size
    return (
        f"(({epoch_micros} + {offset * bucket_size}L) div {bucket_size}L - {offset}L)"
    )


def _local_micros(timestamp: str, zone: str) -> str:
    return f"unix_micros(from_utc_timestamp({timestamp}, '{zone}'))"


def local_hour(timestamp: str, zone: str) -> str:
    return f"int(pmod({_local_micros(timestamp, zone)}, {DAY}L) div {HOUR}L)"


def local_date(timestamp: str, zone: str) -> str:
    return (
        f"date_from_unix_date(int({time_bucket(_local_micros(timestamp, zone), DAY)}))"
    )


def local_weekday(timestamp: str, zone: str) -> str:
    """Return SQL for the local day of the week, where Monday is 0 and Sunday is 6."""
    return f"weekday({local_date(timestamp, zone)})"


def local_week_start(timestamp: str, zone: str) -> str:
    """Return SQL for the date of the Monday that starts the local week."""
    return f"date_sub({local_date(timestamp, zone)}, {local_weekday(timestamp, zone)})"


def hours_between(start: str, end: str) -> str:
    return f"(unix_micros({end}) - unix_micros({start})) / {HOUR}D"


def in_warmup(periods: Periods) -> str:
    """Return a SQL predicate for rows dated before the end of the warm-up."""
    return f"event_time < {timestamp_literal(periods.warmup_end)}"


def after_warmup(periods: Periods) -> str:
    """Return a SQL predicate for the modelled rows: those dated at or after the end of the warm-up."""
    return f"event_time >= {timestamp_literal(periods.warmup_end)}"


def split_expr(periods: Periods) -> str:
    """Return SQL that assigns a split by ``event_time``: warmup, train, val, test, or unknown if null."""
    return f"""CASE WHEN event_time IS NULL THEN 'unknown'
                    WHEN event_time < {timestamp_literal(periods.warmup_end)} THEN 'warmup'
                    WHEN event_time < {timestamp_literal(periods.train_end)} THEN 'train'
                    WHEN event_time < {timestamp_literal(periods.val_end)} THEN 'val'
                    ELSE 'test' END"""


def with_split(df: DataFrame, periods: Periods = Periods()) -> DataFrame:
    return df.withColumn("split", expr(split_expr(periods)))
