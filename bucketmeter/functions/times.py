"""UTC timestamp arithmetic, parsing and formatting for access logs and published records."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from bucketmeter.periods import (
    GRID_ORIGIN,
    MICROSECOND,
    SECOND,
    TimestampLike,
    epoch_micros,
    epoch_seconds,
)

DAY_SECONDS = 86_400

# Request timestamp format and month abbreviations used in the access log.
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"
LOG_MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)


def parse_log_time(column: str) -> Column:
    """The instant written like ``05/Mar/2025:14:03:09 +0100``; null for any other text."""
    return F.expr(log_time_sql(column))


def log_time_sql(column: str) -> str:
    """Return ``parse_log_time`` as SQL. Rejects ``mar``, signed years and year zero, which Spark's parser accepts."""
    return f"""
        CASE WHEN substr({column}, 4, 3) IN {LOG_MONTHS} AND substr({column}, 8, 4) > '0000'
        THEN try_to_timestamp({column}, '{LOG_TIME_FORMAT}') END
    """


def timestamp_literal(timestamp: TimestampLike) -> Column:
    """Create a timestamp literal."""
    return F.expr(f"timestamp_micros({epoch_micros(timestamp)})")


def timestamp_array_literal(timestamps: Sequence[TimestampLike]) -> Column:
    """Create an array literal of timestamps."""
    elements = ", ".join(
        f"timestamp_micros({epoch_micros(timestamp)})" for timestamp in timestamps
    )
    return F.expr(f"CAST(array({elements}) AS array<timestamp>)")


def shift_timestamp(timestamp: Column | str, offset: timedelta) -> Column:
    """Shift ``timestamp`` by an exact duration, regardless of daylight saving in the session time zone."""
    return F.timestamp_micros(F.unix_micros(timestamp) + offset // MICROSECOND)


def interval_floor(
    timestamp: Column | str, duration: timedelta, origin: TimestampLike = GRID_ORIGIN
) -> Column:
    """Round ``timestamp`` down to the start of its interval, with intervals aligned to ``origin``."""
    seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(
        seconds - F.pmod(seconds - epoch_seconds(origin), F.lit(duration // SECOND))
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / DAY_SECONDS).cast("int")
    )


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp at the start of the given date in UTC."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * DAY_SECONDS)


def format_iso_timestamp(column: str) -> Column:
    """Format a timestamp as ``2025-03-05T00:00:00+00:00``, adding six-digit microseconds only if nonzero.

    Record IDs are hashes of this string, so the format must never change.
    """
    truncated = (
        f"timestampadd(SECOND, unix_seconds({column}), TIMESTAMP_NTZ '1970-01-01')"
    )
    micros = f"nullif(pmod(unix_micros({column}), 1000000), 0)"
    return F.expr(f"""
        replace(string({truncated}), ' ', 'T') || coalesce('.' || lpad(string({micros}), 6, '0'), '') || '+00:00'
    """)


def parse_iso_timestamp(column: str) -> Column:
    """Parse a record's ISO 8601 string as a timestamp."""
    return F.expr(f"try_cast({column} AS timestamp)")


def parse_iso_date(column: str) -> Column:
    """Parse the date part of a record's ISO 8601 string."""
    return F.expr(f"try_cast(left({column}, 10) AS date)")


def iso_month(column: str) -> Column:
    """Return the month of an ISO 8601 string or a date as ``yyyy-MM``."""
    return F.expr(f"left(string({column}), 7)")
