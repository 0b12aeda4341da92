"""Publish billing events on schedule and correct them for late-arriving logs."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType

from bucketmeter.functions.quantities import round_six_decimals
from bucketmeter.functions.times import (
    timestamp_literal,
    interval_floor,
    shift_timestamp,
    utc_date,
)
from bucketmeter.operators.egress import NetworkRanges
from bucketmeter.operators.intervals import (
    assign_intervals,
    build_work_items,
    with_due_time,
)
from bucketmeter.operators.records import to_billing_events
from bucketmeter.operators.usage import (
    MEASURE_COLUMNS,
    WORK_ITEM_COLUMNS,
    aggregate_calls_by_egress_class,
    unpivot_sku_quantities,
    build_usage_aggregates,
)
from bucketmeter.operators.workspaces import Workspaces
from bucketmeter.periods import MICROSECOND, SECOND, Intervals, from_micros, utc
from bucketmeter.schemas import (
    BILLED_FIELDS,
    EVENTS,
    LONG,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from bucketmeter.session import cached
from bucketmeter.settings import DEFAULTS, Settings
from bucketmeter.sinks.versioned import VersionedTable
from bucketmeter.streaming.runtime import StreamOptions

INCREMENTS = build_schema(
    workspace=TEXT,
    interval_start=TIMESTAMP,
    interval_end=TIMESTAMP,
    cycle_time=TIMESTAMP,
    **dict.fromkeys(MEASURE_COLUMNS, LONG),
)
REVISIONS = build_schema(EVENTS.schema, revision=IntegerType(), cycle_time=TIMESTAMP)


class LateCorrections:
    """Bills each interval when it is due, then republishes events changed by late-arriving logs.

    Each due time defines a billing cycle, which is published once the delivery watermark passes it. Each log row
    is read once and stored as an increment to its earliest eligible cycle. Corrections are running totals of
    those increments, so logs are never rescanned and there is no limit on lateness. ``discover_workspaces`` is
    called for every batch to refresh the workspaces.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        discover_workspaces: Callable[[], Workspaces],
        ranges: NetworkRanges,
        intervals: Intervals,
        settings: Settings = DEFAULTS,
    ):
        self._discover = discover_workspaces
        self._ranges = ranges
        self._intervals = intervals
        self._settings = settings
        self._due_after = settings.allowance + SECOND
        self._increments = VersionedTable(
            spark, f"{path}/increments", INCREMENTS, utc_date("interval_start")
        )
        self._revisions = VersionedTable(
            spark, f"{path}/revisions", REVISIONS, utc_date("cycle_time")
        )
        self._cycle_origin = intervals.start + self._due_after

    def start(self, logs: DataFrame, options: StreamOptions) -> StreamingQuery:
        """Consume a log stream. Records that arrive out of ``delivered_at`` order count toward the next cycle."""
        # Spark cannot prune columns across foreachBatch, so drop the unused ones here.
        pruned_logs = options.with_end(
            logs.select(*BILLED_FIELDS, "log_date", "delivered_at"), "delivered_at"
        )
        return options.start_with_end(
            logs.sparkSession,
            pruned_logs.writeStream.foreachBatch(self.process),
            "corrections",
        )

    def published(self) -> DataFrame:
        """Return all published event revisions, including ``revision`` and ``cycle_time``."""
        return self._revisions.read()

    def process(self, logs: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Each step commits its progress with its data, so retries are idempotent."""
        if batch_id > self._increments.notes.get("batch_id", -1):
            self._store_increments(logs, batch_id)
        published_cycle = self._last_cycle(self._revisions)
        completed_cycle = self._last_cycle(self._increments)
        if published_cycle < completed_cycle:
            is_new = (F.col("cycle_time") > timestamp_literal(published_cycle)) & (
                F.col("cycle_time") <= timestamp_literal(completed_cycle)
            )
            new_revisions = build_event_revisions(
                self._increments.read(self._pending_days())
            ).filter(is_new)
            self._revisions.append(new_revisions, cycle=completed_cycle.isoformat())

    def _last_cycle(self, table: VersionedTable) -> datetime:
        """Return the latest cycle for which the table is complete."""
        return utc(table.notes.get("cycle", self._cycle_origin))

    def _pending_days(self) -> dict[str, str]:
        """Map each billing day with unpublished increments to the cycle of its latest increment."""
        cycle_by_day = self._increments.notes.get("pending", {})
        return {
            day: cycle
            for day, cycle in cycle_by_day.items()
            if utc(cycle) > self._last_cycle(self._revisions)
        }

    def _store_increments(self, logs: DataFrame, batch_id: int) -> None:
        length = self._intervals.length
        previous_cycle = self._last_cycle(self._increments)
        watermark = from_micros(
            logs.selectExpr("unix_micros(max(delivered_at))").first()[0] or 0
        )
        completed_cycle = (
            previous_cycle
            + max((watermark - MICROSECOND - previous_cycle) // length, 0) * length
        )
        due_start, due_end = (
            min(cycle - self._due_after, self._intervals.end)
            for cycle in (previous_cycle, completed_cycle)
        )

        increments = self._increments_of(
            logs,
            Intervals(due_start, due_end, length),
            first_cycle=previous_cycle + length,
        )
        with cached(increments):
            latest_cycles = increments.groupBy(utc_date("interval_start")).agg(
                F.unix_micros(F.max("cycle_time"))
            )
            affected_days = {
                str(day): from_micros(cycle).isoformat()
                for day, cycle in latest_cycles.collect()
            }
            pending_days = self._pending_days()
            pending_days |= {
                day: max(cycle, pending_days.get(day, cycle))
                for day, cycle in affected_days.items()
            }
            self._increments.append(
                increments,
                batch_id=batch_id,
                cycle=completed_cycle.isoformat(),
                pending=pending_days,
            )

    def _increments_of(
        self, logs: DataFrame, due_intervals: Intervals, first_cycle: datetime
    ) -> DataFrame:
        """Aggregate a batch's usage by work item and unpublished cycle, zero-filling newly due work items."""
        length = self._intervals.length
        strict = self._settings.strict
        grace_period = self._settings.allowance
        next_cycle = interval_floor(
            shift_timestamp("delivered_at", length - MICROSECOND),
            length,
            self._cycle_origin,
        )
        cycle_time = F.greatest(
            "due_time", next_cycle, timestamp_literal(first_cycle)
        ).alias("cycle_time")
        workspaces = self._discover()
        interval_requests = with_due_time(
            assign_intervals(logs, self._intervals, strict), grace_period
        )
        due_work_items = with_due_time(
            build_work_items(workspaces, due_intervals), grace_period
        )
        return (
            aggregate_calls_by_egress_class(
                interval_requests,
                workspaces,
                self._ranges,
                ["interval_start", "interval_end", cycle_time],
                strict,
            )
            .unionByName(
                due_work_items.withColumnRenamed("due_time", "cycle_time"),
                allowMissingColumns=True,
            )
            .groupBy(*WORK_ITEM_COLUMNS, "cycle_time")
            .agg(*build_usage_aggregates())
        )


def build_event_revisions(increments: DataFrame) -> DataFrame:
    """Return a revision of each event for every cycle that changed its rounded quantity.

    ``increments`` must contain the full history of each work item it covers.
    """
    work_item_window = Window.partitionBy(*WORK_ITEM_COLUMNS).orderBy("cycle_time")
    event_window = Window.partitionBy(*WORK_ITEM_COLUMNS, "sku").orderBy("cycle_time")
    # Increments to the same cycle from different batches are window peers, so they get the same running total.
    cumulative_usage = increments.withColumns(
        {measure: F.sum(measure).over(work_item_window) for measure in MEASURE_COLUMNS}
    ).distinct()
    changes = (
        unpivot_sku_quantities(cumulative_usage)
        .withColumn("quantity", round_six_decimals(F.col("quantity")))
        .withColumn("previous", F.lag("quantity").over(event_window))
        .filter("quantity IS DISTINCT FROM previous")
        .withColumn("revision", F.row_number().over(event_window))
    )
    return to_billing_events(changes, keep=["revision", "cycle_time"])
