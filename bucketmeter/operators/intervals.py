"""Filter rows by time and assign them to billing intervals."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketmeter.functions.planning import once
from bucketmeter.functions.times import (
    interval_floor,
    parse_log_time,
    shift_timestamp,
    utc_date,
)
from bucketmeter.operators.workspaces import Workspaces
from bucketmeter.periods import (
    DAY,
    DELIVERY_GRACE_PERIOD,
    EPOCH,
    SECOND,
    Intervals,
    DurationLike,
    TimestampLike,
    epoch_seconds,
    parse_interval,
    utc,
)


def with_request_time(logs: DataFrame) -> DataFrame:
    """Add ``request_time``, which is null where the logged timestamp cannot be parsed."""
    return logs.withColumn("request_time", once(parse_log_time("requestdatetime")))


def filter_valid_time_requests(logs: DataFrame) -> DataFrame:
    """Add ``request_time`` and drop log rows whose timestamp cannot be parsed."""
    return with_request_time(logs).filter("request_time IS NOT NULL")


def filter_partitions_between(
    logs: DataFrame, start: TimestampLike, end: TimestampLike
) -> DataFrame:
    """Filter to the ``log_date`` partitions that overlap a period. Other partitions are pruned at the scan."""
    return logs.filter(
        f"log_date BETWEEN DATE '{utc(start).date()}' AND DATE '{utc(end).date()}'"
    )


def filter_partitions_on(logs: DataFrame, days: Iterable[date]) -> DataFrame:
    """Filter to the given ``log_date`` partitions. Partitions in between are pruned at the scan."""
    return logs.filter(
        f"log_date IN ({', '.join(f"DATE '{day}'" for day in sorted(days)) or 'NULL'})"
    )


def get_billable_days(logs: DataFrame) -> Intervals:
    """Return the days the logged requests can be billed in: the partition date range and the preceding day."""
    min_date, max_date = logs.agg(F.min("log_date"), F.max("log_date")).first()
    return (
        Intervals.between(str(min_date - DAY), str(max_date + DAY))
        if min_date
        else Intervals.between(EPOCH, EPOCH)
    )


def filter_period(
    logs: DataFrame, start: TimestampLike, end: TimestampLike
) -> DataFrame:
    """Keep requests whose time and partition date are within a period. Bounds are inclusive, truncated to seconds."""
    return with_request_time(filter_partitions_between(logs, start, end)).filter(
        f"unix_seconds(request_time) BETWEEN {epoch_seconds(start)} AND {epoch_seconds(end)}"
    )


def with_interval_end(df: DataFrame, length: timedelta) -> DataFrame:
    """Add ``interval_end`` to rows that have an ``interval_start``."""
    return df.withColumn("interval_end", shift_timestamp("interval_start", length))


def bucket_times(df: DataFrame, column: str, interval: DurationLike) -> DataFrame:
    """Add the inclusive start and exclusive end of the tumbling window that contains each row's timestamp."""
    length = parse_interval(interval)
    return with_interval_end(
        df.withColumn("interval_start", interval_floor(column, length)), length
    )


def with_due_time(
    df: DataFrame, grace_period: timedelta = DELIVERY_GRACE_PERIOD
) -> DataFrame:
    """Add ``due_time``, the first second at which the interval ending at ``interval_end`` may be billed."""
    return df.withColumn(
        "due_time", shift_timestamp("interval_end", grace_period + SECOND)
    )


def closed_intervals(
    spark: SparkSession,
    since: TimestampLike,
    as_of: TimestampLike,
    interval: DurationLike,
) -> DataFrame:
    """Return one row per interval, from the one containing ``since`` to the last one closed at ``as_of``."""
    closed = Intervals.closed(since, as_of, interval)
    starts = spark.range(
        epoch_seconds(closed.start), epoch_seconds(closed.end), closed.seconds
    )
    return with_interval_end(
        starts.selectExpr("timestamp_seconds(id) AS interval_start"), closed.length
    )


def assign_intervals(
    logs: DataFrame, intervals: Intervals, strict: bool = False
) -> DataFrame:
    """Return one row per request and matching interval, adding ``request_time`` and the interval bounds.

    A request matches an interval if its time is between the bounds and its ``log_date`` is between their dates.
    Both bounds are inclusive, so a request in a boundary second matches two intervals; under strict accounting
    it matches only the later one.
    """
    aligned_start = f"_second - pmod(_second - {epoch_seconds(intervals.start)}, {intervals.seconds})"
    is_double_counted = "false" if strict else "_own = _second"
    starts = (
        f"if({is_double_counted}, array(_own, _own - {intervals.seconds}), array(_own))"
    )
    bucketed_logs = (
        with_request_time(
            filter_partitions_between(logs, intervals.start, intervals.end)
        )
        .withColumn("_second", F.unix_seconds("request_time"))
        .withColumn("_own", F.expr(aligned_start))
        .withColumn("_start", F.expr(f"explode({starts})"))
        .filter(
            f"_start >= {epoch_seconds(intervals.start)} AND _start < {epoch_seconds(intervals.end)}"
        )
        .withColumn("interval_start", F.timestamp_seconds("_start"))
        .drop("_second", "_own", "_start")
    )
    log_date_in_range = F.col("log_date").between(
        utc_date("interval_start"), utc_date("interval_end")
    )
    return with_interval_end(bucketed_logs, intervals.length).filter(log_date_in_range)


def build_work_items(workspaces: Workspaces, intervals: Intervals) -> DataFrame:
    """Build a run's work items: the cross product of workspaces and intervals, with the interval bounds."""
    bounds = f"sequence({epoch_seconds(intervals.start)}L, {epoch_seconds(intervals.end)}L, {intervals.seconds})"
    work_items = workspaces.each_with(
        "start", F.expr(f"slice({bounds}, 1, {len(intervals)})"), len(intervals)
    )
    work_items = work_items.selectExpr(
        "workspace", "timestamp_seconds(start) AS interval_start"
    )
    return with_interval_end(work_items, intervals.length)


def build_workspace_days(workspaces: Workspaces, days: Intervals) -> DataFrame:
    """Return one row per workspace and ``usage_date`` in the daily intervals."""
    return build_work_items(workspaces, days).select(
        "workspace", utc_date("interval_start").alias("usage_date")
    )
