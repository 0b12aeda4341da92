"""The metering service: runs one cycle per invocation and is meant to be triggered by a scheduler."""

from datetime import UTC, datetime

from pyspark.sql import SparkSession

from bucketmeter.metering.cycles import CycleTracker
from bucketmeter.metering.runs import Locations, run_metering
from bucketmeter.periods import Intervals, TimestampLike
from bucketmeter.settings import Settings


def now() -> datetime:
    """Return the current UTC time. No other module reads the wall clock."""
    return datetime.now(UTC)


def run_cycle(
    spark: SparkSession,
    cycles: CycleTracker,
    locations: Locations,
    settings: Settings,
    clock: TimestampLike | None = None,
) -> None:
    """Run one metering cycle for the intervals due at ``clock``, which defaults to the current time."""

    def bill_intervals(intervals: Intervals, cycle_time: datetime) -> None:
        run_metering(
            spark,
            locations,
            intervals.start,
            cycle_time,
            intervals.length,
            settings,
            cycles.republish,
        )

    cycles.run(clock or now(), bill_intervals)
