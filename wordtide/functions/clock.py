"""UTC time buckets, computed from epoch time so they are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 60 * SECONDS_PER_MINUTE
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_SECOND = 1_000_000


def bucket_number(instant: Column, bucket_seconds: int) -> Column:
    """Return the number of whole buckets between the Unix epoch and the timestamp."""
    return floor(unix_seconds(instant) / bucket_seconds)


def bucket_start(instant: Column, bucket_seconds: int) -> Column:
    """Truncate the timestamp to the start of its bucket."""
    return timestamp_seconds(bucket_number(instant, bucket_seconds) * bucket_seconds)


def utc_date(instant: Column) -> Column:
    """Return the UTC calendar date of the timestamp."""
    return date_from_unix_date(bucket_number(instant, SECONDS_PER_DAY).cast("int"))


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact elapsed time from ``start`` to ``end`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def arrival_minute() -> Column:
    """Return the broker arrival time truncated to the minute, as ``minute_ts``."""
    return bucket_start(col("arrived_at"), SECONDS_PER_MINUTE).alias("minute_ts")


def arrival_hour() -> Column:
    """Return the broker arrival time truncated to the hour, as ``hour_ts``."""
    return bucket_start(col("arrived_at"), SECONDS_PER_HOUR).alias("hour_ts")
