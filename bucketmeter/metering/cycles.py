"""Track which intervals each metering cycle must bill, and record the events it publishes."""

from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketmeter.functions.times import timestamp_literal, utc_date
from bucketmeter.operators.usage import billing_events
from bucketmeter.periods import (
    DELIVERY_GRACE_PERIOD,
    Intervals,
    DurationLike,
    TimestampLike,
    parse_interval,
    utc,
)
from bucketmeter.schemas import EVENTS, TIMESTAMP, build_schema
from bucketmeter.settings import DEFAULTS, Settings
from bucketmeter.sinks.journal import Journal
from bucketmeter.sinks.versioned import VersionedTable
from bucketmeter.sources.tables import Tables

CYCLE_EVENTS_SCHEMA = build_schema(build_schema(cycle_time=TIMESTAMP), EVENTS.schema)


class CycleTracker:
    """Checkpoints the billing progress of one running service. A new instance on the same path acts as a restart.

    The first cycle after startup goes back ``backfill`` intervals, or further if the checkpoint is older,
    so outages leave no gaps. Later cycles resume from the end of the last billed interval.
    ``republish`` controls whether backfilled events are published again or keep their original quantity.
    """

    def __init__(
        self,
        spark: SparkSession,
        checkpoint_path: str,
        interval: DurationLike = "1d",
        backfill: int = 3,
        allowance: timedelta = DELIVERY_GRACE_PERIOD,
        republish: bool = False,
    ):
        if backfill < 0:
            raise ValueError(f"backfill is a number of intervals, not {backfill}")
        self.interval = parse_interval(interval)
        self.allowance = allowance
        self.republish = republish
        self._backfill = backfill * self.interval
        self._journal = Journal(spark, checkpoint_path)
        self._since: datetime | None = None

    @property
    def billed_until(self) -> datetime | None:
        """The high-water mark: the end of the latest interval billed by any successful cycle."""
        checkpoint = self._journal.state.get("billed_until")
        return utc(checkpoint) if checkpoint else None

    def run(
        self, clock: TimestampLike, bill_fn: Callable[[Intervals, datetime], object]
    ) -> Intervals:
        """Call ``bill_fn`` with the intervals that are due at ``clock``, and return them.

        The checkpoint advances only if ``bill_fn`` succeeds. If it raises, the next cycle starts at the same interval.
        """
        clock = utc(clock)
        if self._since is None:
            self._since = min(clock - self._backfill, self.billed_until or clock)
        due_intervals = Intervals.closed(
            self._since, clock, self.interval, self.allowance
        )
        bill_fn(due_intervals, clock)
        self._journal.commit(
            billed_until=max(
                due_intervals.end, self.billed_until or due_intervals.end
            ).isoformat()
        )
        self._since = due_intervals.end
        return due_intervals


class CycleBilling:
    """Bills cycles from a deployment's tables and stores the events tagged with their cycle time."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        target_path: str,
        settings: Settings = DEFAULTS,
    ):
        self._open_tables = partial(Tables, spark, data_dir, settings)
        self._target = VersionedTable(
            spark, target_path, CYCLE_EVENTS_SCHEMA, utc_date("cycle_time")
        )

    def bill(self, intervals: Intervals, clock: datetime) -> None:
        """Atomically publish events for ``intervals``, using current workspaces and logs delivered by ``clock``."""
        tables = self._open_tables()
        delivered_logs = tables.logs.filter(
            F.col("delivered_at") <= timestamp_literal(clock)
        )
        events = billing_events(
            delivered_logs,
            tables.workspaces,
            tables.ranges,
            intervals,
            tables.settings.strict,
        )
        self._target.append(events.withColumn("cycle_time", timestamp_literal(clock)))

    def published(self) -> DataFrame:
        """Return the events of all cycles so far. Re-billed intervals appear once per billing, with the same ids."""
        return self._target.read()
