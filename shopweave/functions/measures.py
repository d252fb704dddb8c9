"""Rates and time arithmetic. Timestamps are TIMESTAMP_NTZ, independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``100 * numerator / denominator`` as a double, or 0 if the denominator is 0."""
    return F.coalesce(F.try_divide(numerator * 100.0, denominator), F.lit(0.0))


def days(num_days: int) -> Column:
    """Return an interval of ``num_days`` days."""
    return F.make_dt_interval(F.lit(num_days))


def timestamp_or_now(value: datetime | date | str | None) -> Column:
    """Convert a value to TIMESTAMP_NTZ, defaulting to the query execution time in UTC."""
    if value is None:
        return to_utc_ntz(F.current_timestamp())
    return F.lit(str(value)).cast("timestamp_ntz")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to TIMESTAMP_NTZ in UTC."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(timestamp), timestamp_or_now("1970-01-01")
    )


def time_bucket(time_col: str, bucket_days: int) -> Column:
    """Return the index of a timestamp's fixed-width time bucket, counted from the Unix epoch."""
    return F.floor(F.unix_date(F.col(time_col).cast("date")) / bucket_days)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of seconds from ``start`` to ``end``, truncated towards zero."""
    return (end - start).cast("bigint")
