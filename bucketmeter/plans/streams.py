"""Streaming plans for a deployment's tables. Each query processes new input files as they arrive.

Where accepted, ``logs`` is the root of the ``yyyy/MM/dd`` log folders, and ``snapshots`` and ``listings`` are dated
exports of the inventory and the access points. These override the corresponding tables. Workspaces are resolved
again each time a stream needs them.
"""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from bucketmeter.metering.ledger import Ledger
from bucketmeter.periods import Intervals
from bucketmeter.plans.defaults import START
from bucketmeter.schemas import BILLED_FIELDS, EVENTS, SAMPLES
from bucketmeter.settings import DEFAULTS, Settings
from bucketmeter.sinks.targets import RecordTarget
from bucketmeter.sources.dated_exports import (
    DatedExports,
    WorkspaceResolver,
    current_workspace_resolver,
)
from bucketmeter.sources.log_folders import stream_log_lines
from bucketmeter.sources.log_lines import parse_access_logs
from bucketmeter.sources.tables import Tables
from bucketmeter.streaming import alerts
from bucketmeter.streaming.billing import stream_billing_events
from bucketmeter.streaming.corrections import LateCorrections
from bucketmeter.streaming.ingest import read_ingested_stream, stream_log_ingest
from bucketmeter.streaming.runtime import StreamOptions
from bucketmeter.streaming.storage import (
    stream_completed_snapshots,
    stream_storage_samples,
)
from bucketmeter.streaming.topics import MonthlyTotals, stream_merge_replays


def service(
    spark: SparkSession,
    data_dir: str,
    target: str,
    options: StreamOptions,
    logs: str | None = None,
    snapshots: str | None = None,
    listings: str | None = None,
    start: str = START,
    end: str | None = None,
    interval: str = "1d",
    settings: Settings = DEFAULTS,
) -> list[StreamingQuery]:
    """Run the full pipeline: ingest logs, bill every workspace when an interval is due, and sample each snapshot.

    Writes ``access_logs.parquet``, ``events`` and ``samples`` under ``target``.
    """
    tables = Tables(spark, data_dir, settings)
    log_table_path = f"{target}/access_logs.parquet"
    intervals = (
        Intervals.between(start, end, interval)
        if end
        else Intervals.onwards(start, interval)
    )
    (ingest_query,) = ingest(spark, logs or data_dir, log_table_path, options)
    (storage_query,) = storage(
        spark, data_dir, f"{target}/samples", options, snapshots, listings, settings
    )
    if options.once:
        ingest_query.awaitTermination()
    access_logs = read_ingested_stream(spark, log_table_path)
    resolver = _build_workspace_resolver(tables, listings)
    sink = RecordTarget(f"{target}/events", EVENTS)
    billing_query = stream_billing_events(
        access_logs,
        resolver,
        tables.ranges,
        intervals,
        sink,
        options,
        settings,
        bill_idle=True,
    )
    return [ingest_query, storage_query, billing_query]


def ingest(
    spark: SparkSession, data_dir: str, target: str, options: StreamOptions
) -> list[StreamingQuery]:
    """Parse the date-partitioned log files under ``data_dir`` into a log table, quarantining invalid lines."""
    return [
        stream_log_ingest(
            stream_log_lines(spark, data_dir, **options.source_options), target, options
        )
    ]


def billing(
    spark: SparkSession,
    data_dir: str,
    target: str,
    options: StreamOptions,
    logs: str | None = None,
    listings: str | None = None,
    start: str = START,
    interval: str = "1d",
    settings: Settings = DEFAULTS,
) -> list[StreamingQuery]:
    """Compute billing events from incoming log lines, publishing each interval's events once."""
    tables = Tables(spark, data_dir, settings)
    source_options = options.source_options
    raw_logs = (
        stream_log_lines(spark, logs, **source_options)
        if logs
        else tables.follow("raw_logs", **source_options)
    )
    access_logs = parse_access_logs(raw_logs, BILLED_FIELDS)
    resolver = _build_workspace_resolver(tables, listings)
    intervals = Intervals.onwards(start, interval)
    sink = RecordTarget(target, EVENTS)
    return [
        stream_billing_events(
            access_logs, resolver, tables.ranges, intervals, sink, options, settings
        )
    ]


def corrections(
    spark: SparkSession,
    data_dir: str,
    target: str,
    options: StreamOptions,
    start: str = START,
    interval: str = "1d",
    settings: Settings = DEFAULTS,
) -> list[StreamingQuery]:
    """Bill each interval when it is due, then publish corrected events with the same IDs as late logs arrive."""
    tables = Tables(spark, data_dir, settings)
    intervals = Intervals.onwards(start, interval)
    job = LateCorrections(
        spark, target, tables.discover_workspaces, tables.ranges, intervals, settings
    )
    return [job.start(tables.follow("access_logs", **options.source_options), options)]


def storage(
    spark: SparkSession,
    data_dir: str,
    target: str,
    options: StreamOptions,
    snapshots: str | None = None,
    listings: str | None = None,
    settings: Settings = DEFAULTS,
) -> list[StreamingQuery]:
    """Publish one storage sample per workspace whenever an inventory snapshot is complete."""
    tables = Tables(spark, data_dir, settings)
    sink = RecordTarget(target, SAMPLES)
    resolver = _build_workspace_resolver(tables, listings)
    if snapshots:
        return [
            stream_completed_snapshots(
                DatedExports(spark, snapshots), resolver, settings, sink, options
            )
        ]
    inventory = tables.follow("object_inventory", **options.source_options)
    return [stream_storage_samples(inventory, resolver, settings, sink, options)]


def first_records(
    spark: SparkSession, data_dir: str, target: str, options: StreamOptions
) -> list[StreamingQuery]:
    """Deduplicate the event and sample topics into one ledger each, keeping the first message per ID."""
    tables = Tables(spark, data_dir)
    source_options = options.source_options
    return [
        stream_merge_replays(
            tables.follow(table, **source_options),
            Ledger(spark, f"{target}/{kind.topic}", kind),
            options,
        )
        for table, kind in (("billing_ledger", EVENTS), ("sample_ledger", SAMPLES))
    ]


def monthly_totals(
    spark: SparkSession, data_dir: str, target: str, options: StreamOptions
) -> list[StreamingQuery]:
    """Maintain running monthly totals, with replayed events overwriting earlier quantities."""
    events = Tables(spark, data_dir).follow("billing_ledger", **options.source_options)
    return [MonthlyTotals(spark, target).start(events, options)]


def egress_alerts(
    spark: SparkSession,
    data_dir: str,
    target: str,
    options: StreamOptions,
    limit_bytes: int = alerts.EGRESS_LIMIT_BYTES,
    settings: Settings = DEFAULTS,
) -> list[StreamingQuery]:
    """Alert on high hourly internet egress per workspace, using ``limit_bytes`` as the threshold."""
    tables = Tables(spark, data_dir, settings)
    access_logs = options.with_end(
        tables.follow("access_logs", **options.source_options), "delivered_at"
    )
    alert_stream = alerts.build_egress_alerts(
        access_logs, tables.ranges, limit_bytes, allowance=settings.allowance
    )
    return [
        alerts.write_workspace_alerts(
            alert_stream, tables.discover_workspaces, target, options
        )
    ]


def missing_samples(
    spark: SparkSession,
    data_dir: str,
    target: str,
    options: StreamOptions,
    silence: str = "36h",
) -> list[StreamingQuery]:
    """Alert when a workspace's storage samples stop arriving."""
    samples = Tables(spark, data_dir).follow("sample_ledger", **options.source_options)
    alert_stream = alerts.build_missing_sample_alerts(
        options.with_end(samples, "published_at"), silence
    )
    return [alerts.write_alerts(alert_stream, target, options)]


def _build_workspace_resolver(
    tables: Tables, listings: str | None
) -> WorkspaceResolver:
    if listings:
        return DatedExports(tables.spark, listings).roster(tables.settings)
    return current_workspace_resolver(tables.discover_workspaces)
