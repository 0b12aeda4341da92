"""Test billing interval logic in Python and on DataFrames."""

from datetime import timedelta

import pytest

from bucketmeter.operators.intervals import (
    build_work_items,
    bucket_times,
    closed_intervals,
    filter_period,
    with_due_time,
)
from bucketmeter.periods import (
    Intervals,
    floor_to_interval,
    next_due_time,
    parse_interval,
    utc,
)
from tests.building import make_df, logs, to_naive_utc, make_request, workspaces
from tests.comparing import collect_rows


@pytest.mark.parametrize(
    ("text", "seconds"), [("30s", 30), ("30m", 1_800), ("2h", 7_200), ("7d", 604_800)]
)
def test_parse_interval(text, seconds):
    assert parse_interval(text) == timedelta(seconds=seconds)


@pytest.mark.parametrize(
    "text",
    ["", "d", "0d", "-1h", "+1h", "1.5h", "1w", "1D", " 1d", "1d\n", "1_0s", "٣h"],
)
def test_parse_interval_rejects_invalid_input(text):
    with pytest.raises(ValueError):
        parse_interval(text)


@pytest.mark.parametrize(
    ("moment", "interval", "start"),
    [
        ("2024-01-02T11:43", "1d", "2024-01-02"),
        ("2024-01-02T11:43", "1h", "2024-01-02T11:00"),
        ("2024-01-02T00:30+01:00", "1d", "2024-01-01"),
        ("2020-01-01T05:00", "7d", "2020-01-01"),
        ("2019-12-31T23:59:59.9", "7d", "2019-12-25"),
    ],
)
def test_intervals_align_to_2020_epoch(spark, moment, interval, start):
    assert floor_to_interval(moment, interval) == utc(start)
    bucketed_df = bucket_times(
        make_df(spark, "time timestamp", [(utc(moment),)]), "time", interval
    )
    assert collect_rows(bucketed_df, "interval_start", "interval_end") == [
        (to_naive_utc(start), to_naive_utc(start) + parse_interval(interval))
    ]


@pytest.mark.parametrize(
    ("clock", "count"),
    [
        ("2024-01-01", 0),
        ("2024-01-05T02:00", 2),
        ("2024-01-05T03:00", 2),
        ("2024-01-05T03:00:00.000001", 3),
    ],
)
def test_interval_closes_strictly_after_delivery_allowance(spark, clock, count):
    assert len(Intervals.closed("2024-01-02", clock)) == count
    assert closed_intervals(spark, "2024-01-02", clock, "1d").count() == count


@pytest.mark.parametrize("interval", ["1d", "1h", "30m", "300s"])
def test_closed_intervals_are_contiguous(spark, interval):
    starts, ends = zip(
        *collect_rows(closed_intervals(spark, "2025-03-07", "2025-03-12", interval))
    )
    assert starts[0] == to_naive_utc("2025-03-07")
    assert starts[1:] == ends[:-1]


@pytest.mark.parametrize(
    ("clock", "interval", "due"),
    [
        ("2025-01-01T12:00", "1d", "2025-01-02T03:00:01"),
        ("2025-01-02T03:00:01", "1d", "2025-01-03T03:00:01"),
        ("2025-01-02T01:00", "1d", "2025-01-02T03:00:01"),
        ("2025-01-01T12:00:01", "1h", "2025-01-01T13:00:01"),
    ],
)
def test_next_due_time(clock, interval, due):
    assert next_due_time(clock, interval) == utc(due)


def test_with_due_time(spark):
    times_df = make_df(spark, "time timestamp", [(utc("2025-01-01T12:00"),), (None,)])
    result_df = with_due_time(bucket_times(times_df, "time", "1d"))
    assert collect_rows(result_df, "due_time") == [
        (None,),
        (to_naive_utc("2025-01-02T03:00:01"),),
    ]


@pytest.mark.parametrize(
    ("start", "end"), [("2025-03-02", "2025-03-01"), ("2025-03-01", "2025-03-02T01:00")]
)
def test_period_rejects_reversed_bounds_and_partial_intervals(start, end):
    with pytest.raises(ValueError):
        Intervals.between(start, end)


def test_work_items_cross_join_distinct_workspaces_with_intervals(spark):
    two_days = Intervals.between("2025-01-01", "2025-01-03")
    no_days = Intervals.between("2025-01-01", "2025-01-01")
    assert (
        build_work_items(workspaces(spark, "a", "b", "c", "a"), two_days).count() == 6
    )
    assert build_work_items(workspaces(spark, "a"), no_days).isEmpty()
    assert build_work_items(workspaces(spark), two_days).isEmpty()


def test_period_bounds_are_inclusive_and_truncated_to_seconds(spark):
    requests_df = logs(
        spark,
        *(
            make_request(f"2025-03-05T12:00:0{second}", requestid=str(second))
            for second in range(4)
        ),
    )
    filtered_df = filter_period(
        requests_df, "2025-03-05T12:00:01.9", "2025-03-05T12:00:02.9"
    )
    assert collect_rows(filtered_df, "requestid") == [("1",), ("2",)]
