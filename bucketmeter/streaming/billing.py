"""Generate billing events from a stream of access logs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bucketmeter.functions.times import timestamp_literal, utc_date
from bucketmeter.operators.egress import NetworkRanges
from bucketmeter.operators.intervals import assign_intervals, with_due_time
from bucketmeter.operators.records import to_billing_events
from bucketmeter.operators.usage import (
    preaggregate_requests,
    rollup_interval_usage,
    unpivot_sku_quantities,
)
from bucketmeter.periods import MICROSECOND, SECOND, Intervals, from_micros
from bucketmeter.schemas import BILLED_FIELDS, LONG, TEXT, TIMESTAMP, build_schema
from bucketmeter.session import cached
from bucketmeter.settings import DEFAULTS, Settings
from bucketmeter.sinks.targets import RecordTarget
from bucketmeter.sinks.versioned import VersionedTable
from bucketmeter.sources.dated_exports import WorkspaceResolver
from bucketmeter.sources.log_folders import delivery_watermark
from bucketmeter.streaming.runtime import StreamOptions

PENDING_USAGE = build_schema(
    interval_start=TIMESTAMP,
    interval_end=TIMESTAMP,
    key=TEXT,
    request_uri=TEXT,
    egress_class=TEXT,
    requests=LONG,
    bytessent=LONG,
)


def stream_billing_events(
    logs: DataFrame,
    resolve_workspaces: WorkspaceResolver,
    ranges: NetworkRanges,
    intervals: Intervals,
    target: RecordTarget,
    options: StreamOptions,
    settings: Settings = DEFAULTS,
    bill_idle: bool = False,
) -> StreamingQuery:
    """Publish each interval's events once, when the delivery watermark or end of input passes its due time.

    Records, or their bundles, must arrive in delivery order; those delivered after the due time are dropped. Each
    batch is pre-aggregated by folder and attributed to workspaces only when an interval is due, so a newly added
    tenant is billed for the whole interval. Idle workspaces get events only if ``bill_idle`` is set.
    Partial aggregates for open intervals are stored alongside the checkpoint and removed after publication.
    """
    spark = logs.sparkSession
    state = get_pending_usage_table(spark, options)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > state.notes.get("batch_id", -1):
            with cached(batch_df):
                watermark_micros = batch_df.selectExpr(
                    "unix_micros(max(complete_before))"
                ).first()[0]
                interval_requests = with_due_time(
                    assign_intervals(batch_df, intervals, settings.strict),
                    settings.allowance,
                )
                partial_usage = preaggregate_requests(
                    interval_requests.filter("delivered_at <= due_time"), ranges
                )
                state.append(
                    partial_usage,
                    batch_id=batch_id,
                    clock=max(watermark_micros or 0, state.notes.get("clock", 0)),
                )
        # Stop just short of the watermark, since more files with the same timestamp may still arrive.
        publish_due_intervals(from_micros(state.notes["clock"]) - MICROSECOND)

    def publish_due_intervals(watermark: datetime) -> None:
        first_due_time = (
            intervals.start + intervals.length + settings.allowance + SECOND
        )
        num_published, num_due = (
            state.notes.get("published", 0),
            (watermark - first_due_time) // intervals.length + 1,
        )
        due_times = [
            first_due_time + i * intervals.length
            for i in range(num_published, min(num_due, len(intervals)))
        ]
        for workspaces, group_times in (
            resolve_workspaces(due_times) if due_times else ()
        ):
            due_intervals, num_published = intervals.part(
                num_published, num_published + len(group_times)
            ), num_published + len(group_times)
            in_range = F.col("interval_start").between(
                timestamp_literal(due_intervals.start),
                timestamp_literal(due_intervals.end - due_intervals.length),
            )
            usage = rollup_interval_usage(
                state.read(due_intervals.start_days()).filter(in_range),
                workspaces,
                due_intervals,
                settings.strict,
            )
            billable_usage = (
                usage if bill_idle else usage.filter("key_calls + listing_calls > 0")
            )
            target.publish(
                to_billing_events(unpivot_sku_quantities(billable_usage)),
                due_intervals.start_days(),
            )
            state.forget(
                [
                    day
                    for day in state.partitions
                    if day < str(due_intervals.end.date())
                ],
                published=num_published,
            )

    # Spark cannot prune columns across foreachBatch, so drop the unused ones here.
    pruned_logs = logs.select(
        *BILLED_FIELDS,
        "log_date",
        "delivered_at",
        delivery_watermark(logs).alias("complete_before"),
    )
    return options.start(
        spark,
        pruned_logs.writeStream.foreachBatch(process_batch),
        "events",
        at_end=publish_due_intervals,
    )


def get_pending_usage_table(
    spark: SparkSession, options: StreamOptions
) -> VersionedTable:
    """Return the billing stream's state table of pre-aggregated usage for unpublished intervals."""
    return VersionedTable(
        spark,
        f"{options.checkpoint}/open-usage",
        PENDING_USAGE,
        utc_date("interval_start"),
    )
