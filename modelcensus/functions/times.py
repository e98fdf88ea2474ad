"""UTC date and time helpers that don't depend on the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    quarter,
    timestamp_micros,
    trunc,
    unix_micros,
    year,
)

from modelcensus.functions.values import ColumnOrName, column

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
DAY_MS = 86_400_000

# Format of extraction timestamps in file and directory names.
FILE_TIMESTAMP_FORMAT = "%Y%m%d_%H%M%S"


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def epoch_ms(dt: datetime) -> int:
    """Convert a datetime to epoch milliseconds, the unit of all registry timestamps."""
    return (as_utc(dt) - EPOCH) // timedelta(milliseconds=1)


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def format_iso_timestamp(dt: datetime) -> str:
    """Format a datetime as ISO 8601 in UTC, without an offset."""
    return as_utc(dt).replace(tzinfo=None).isoformat()


def format_file_timestamp(dt: datetime) -> str:
    """Format a datetime in UTC for use in file names."""
    return as_utc(dt).strftime(FILE_TIMESTAMP_FORMAT)


def format_file_timestamp_micros(dt: datetime) -> str:
    """Append microseconds to ``format_file_timestamp`` so that distinct times never collide."""
    return f"{format_file_timestamp(dt)}_{dt.microsecond:06d}"


def utc_date(millis: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return date_from_unix_date(floor(column(millis) / DAY_MS).cast("int"))


def utc_month(millis: ColumnOrName) -> Column:
    """Truncate epoch milliseconds to the first day of the UTC month."""
    return trunc(utc_date(millis), "month")


def utc_quarter(millis: ColumnOrName) -> Column:
    """Format epoch milliseconds as a UTC quarter, such as ``2024-Q3``."""
    day = utc_date(millis)
    return concat(year(day).cast("string"), lit("-Q"), quarter(day).cast("string"))


def time_bucket_start(timestamp: ColumnOrName, bucket_size: timedelta) -> Column:
    """Round a timestamp down to the start of its bucket. Buckets are aligned to the Unix epoch."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(to_microseconds(bucket_size))))
