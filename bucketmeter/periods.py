"""Billing calendar utilities: fixed-length, grid-aligned intervals and their due times.

This module never reads the wall clock. The run time is always passed in, so runs are reproducible.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
MICROSECOND = timedelta(microseconds=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# The origin of the interval grid, and the default time to wait for late logs before billing an interval.
GRID_ORIGIN = datetime(2020, 1, 1, tzinfo=UTC)
DELIVERY_GRACE_PERIOD = 3 * HOUR
DUE_AFTER = DELIVERY_GRACE_PERIOD + SECOND

_UNITS = {"s": SECOND, "m": 60 * SECOND, "h": HOUR, "d": DAY}

TimestampLike = datetime | str
DurationLike = timedelta | str


def utc(moment: TimestampLike) -> datetime:
    """Convert a datetime or ISO string to a UTC datetime. Naive values are assumed to be UTC."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def epoch_seconds(moment: TimestampLike) -> int:
    """Return the seconds since the Unix epoch, rounded down."""
    return (utc(moment) - EPOCH) // SECOND


def epoch_micros(moment: TimestampLike) -> int:
    """Return the microseconds since the Unix epoch."""
    return (utc(moment) - EPOCH) // MICROSECOND


def from_micros(micros: int) -> datetime:
    """Convert microseconds since the Unix epoch to a UTC datetime."""
    return EPOCH + micros * MICROSECOND


def parse_interval(interval: DurationLike) -> timedelta:
    """Parse a duration such as ``30m`` or ``1d``. It must be a positive whole number of seconds."""
    if isinstance(interval, str):
        match = re.fullmatch(r"([0-9]{1,9})([smhd])", interval)
        if not match:
            raise ValueError(
                f"an interval is a positive integer followed by s, m, h or d, not {interval!r}"
            )
        interval = int(match[1]) * _UNITS[match[2]]
    if interval < SECOND or interval % SECOND:
        raise ValueError(
            f"an interval lasts a positive number of whole seconds, not {interval}"
        )
    return interval


def parse_allowance(allowance: str) -> timedelta:
    """Parse a delivery grace period, which uses the interval format but may be zero."""
    return (
        timedelta()
        if re.fullmatch("0+[smhd]", allowance)
        else parse_interval(allowance)
    )


def floor_to_interval(moment: TimestampLike, interval: DurationLike) -> datetime:
    """Return the start of the grid interval containing ``moment``."""
    return utc(moment) - (utc(moment) - GRID_ORIGIN) % parse_interval(interval)


def next_due_time(
    as_of: TimestampLike,
    interval: DurationLike,
    allowance: timedelta = DELIVERY_GRACE_PERIOD,
) -> datetime:
    """Return the due time of the earliest interval still open at ``as_of``."""
    return (
        _last_closed_end(as_of, interval, allowance)
        + parse_interval(interval)
        + allowance
        + SECOND
    )


def _last_closed_end(
    as_of: TimestampLike, interval: DurationLike, allowance: timedelta
) -> datetime:
    return floor_to_interval(utc(as_of) - allowance - MICROSECOND, interval)


@dataclass(frozen=True)
class Intervals:
    """A possibly empty range of consecutive, equal-length intervals from ``start`` to ``end``.

    Three values define the whole range, so operators assign rows to intervals arithmetically, without a join.
    """

    start: datetime
    end: datetime
    length: timedelta

    def __post_init__(self) -> None:
        if (
            self.start.microsecond
            or self.end < self.start
            or (self.end - self.start) % self.length
        ):
            raise ValueError(
                f"{self.start} to {self.end} does not divide into intervals of {self.length}"
            )

    @classmethod
    def between(
        cls, start: TimestampLike, end: TimestampLike, interval: DurationLike = DAY
    ) -> Intervals:
        """Return the intervals that exactly cover the range from ``start`` to ``end``."""
        return cls(utc(start), utc(end), parse_interval(interval))

    @classmethod
    def closed(
        cls,
        since: TimestampLike,
        as_of: TimestampLike,
        interval: DurationLike = DAY,
        allowance: timedelta = DELIVERY_GRACE_PERIOD,
    ) -> Intervals:
        """Return the grid intervals from the one containing ``since`` through the last one closed at ``as_of``.

        An interval is closed once the time since its end exceeds the delivery grace period.
        """
        start = floor_to_interval(since, interval)
        return cls(
            start,
            max(start, _last_closed_end(as_of, interval, allowance)),
            parse_interval(interval),
        )

    @classmethod
    def onwards(cls, since: TimestampLike, interval: DurationLike = DAY) -> Intervals:
        """Return the grid intervals from the one containing ``since`` into the far future, for continuous jobs."""
        return cls.closed(since, "9999-01-01", interval)

    def __len__(self) -> int:
        return (self.end - self.start) // self.length

    @property
    def seconds(self) -> int:
        """The length of one interval in seconds."""
        return self.length // SECOND

    def part(self, start_index: int, end_index: int) -> Intervals:
        """Return the slice of intervals from ``start_index`` (inclusive) to ``end_index`` (exclusive)."""
        return Intervals(
            self.start + start_index * self.length,
            self.start + end_index * self.length,
            self.length,
        )

    def start_days(self) -> list[date]:
        """Return every date from the start of the first interval through the start of the last."""
        if not self:
            return []
        first_date = self.start.date()
        last_date = (self.end - self.length).date()
        return [
            first_date + offset * DAY
            for offset in range((last_date - first_date).days + 1)
        ]
