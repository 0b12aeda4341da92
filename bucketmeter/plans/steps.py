"""Jobs that expose the intermediate results of a metering run, for tracing how a value was computed.

Daily billing steps cover the whole log unless ``start`` or ``end`` narrows the range.
"""

from pyspark.sql import DataFrame, SparkSession

from bucketmeter.functions.quantities import bytes_to_gib
from bucketmeter.operators import (
    attribution,
    intervals,
    records,
    replays,
    storage,
    usage,
    workspaces,
)
from bucketmeter.periods import from_micros
from bucketmeter.plans.defaults import END, START
from bucketmeter.schemas import EVENTS, SAMPLES
from bucketmeter.session import new_scratch_path
from bucketmeter.settings import DEFAULTS, Settings
from bucketmeter.sinks import targets
from bucketmeter.sources.tables import Tables


def filter_access_points(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the listed access points that belong to this deployment."""
    return workspaces.filter_access_points(
        Tables(spark, data_dir).access_points, settings
    )


def derive_workspaces(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Derive a workspace name from each of the deployment's access points, including invalid names."""
    return workspaces.derive_workspaces(
        Tables(spark, data_dir).access_points, settings
    ).distinct()


def storage_targets(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the workspace, bucket and access point of each metered storage target."""
    return workspaces.get_storage_targets(
        Tables(spark, data_dir).access_points, settings
    )


def filter_period(
    spark: SparkSession, data_dir: str, start: str = START, end: str = END
) -> DataFrame:
    """Return the logged requests whose request time and date partition both fall within the period."""
    requests_df = intervals.filter_period(Tables(spark, data_dir).logs, start, end)
    return requests_df.select(
        "requestid", "operation", "key", "request_time", "log_date"
    )


def bucket_times(spark: SparkSession, data_dir: str, interval: str = "1d") -> DataFrame:
    """Assign each request with a valid timestamp to the single grid interval that contains it."""
    requests_df = intervals.filter_valid_time_requests(Tables(spark, data_dir).logs)
    bucketed_df = intervals.bucket_times(requests_df, "request_time", interval)
    return bucketed_df.select(
        "requestid", "request_time", "delivered_at", "interval_start", "interval_end"
    )


def with_due_time(
    spark: SparkSession, data_dir: str, interval: str = "1d"
) -> DataFrame:
    """Return the billing due time of each request with a valid timestamp, and whether its log arrived by then."""
    requests_df = intervals.with_due_time(bucket_times(spark, data_dir, interval))
    return requests_df.selectExpr(
        "requestid",
        "request_time",
        "due_time",
        "delivered_at <= due_time AS is_on_time",
    )


def closed_intervals(
    spark: SparkSession, data_dir: str, interval: str = "1h"
) -> DataFrame:
    """Return the intervals closed for billing as of the latest log delivery, starting from the earliest request."""
    requests_df = intervals.filter_valid_time_requests(Tables(spark, data_dir).logs)
    since_micros, as_of_micros = requests_df.selectExpr(
        "unix_micros(min(request_time))", "unix_micros(max(delivered_at))"
    ).first()
    return intervals.closed_intervals(
        spark, from_micros(since_micros or 0), from_micros(as_of_micros or 0), interval
    )


def assign_intervals(
    spark: SparkSession,
    data_dir: str,
    start: str | None = None,
    end: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Assign each request to every daily interval in which it is billed."""
    tables = Tables(spark, data_dir, settings)
    assigned_df = intervals.assign_intervals(
        tables.logs, tables.days(start, end), settings.strict
    )
    return assigned_df.select(
        "requestid", "request_time", "log_date", "interval_start", "interval_end"
    )


def attribute_by_key(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Attribute requests to the workspace whose folder contains the requested key."""
    tables = Tables(spark, data_dir, settings)
    return attribution.attribute_by_key(tables.logs, tables.workspaces).select(
        "workspace", "requestid", "key"
    )


def attribute_by_listing(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Attribute listing requests to each workspace that matches their prefix."""
    tables = Tables(spark, data_dir, settings)
    listings_df = attribution.attribute_by_listing(
        tables.logs, tables.workspaces, settings.strict
    )
    return listings_df.select("workspace", "requestid", "request_uri")


def api_calls(
    spark: SparkSession,
    data_dir: str,
    start: str | None = None,
    end: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count API calls for every workspace and day."""
    tables = Tables(spark, data_dir, settings)
    days = tables.days(start, end)
    assigned_df = intervals.assign_intervals(tables.logs, days, settings.strict)
    calls_df = attribution.aggregate_calls(
        assigned_df,
        tables.workspaces,
        ["interval_start", "interval_end"],
        settings.strict,
    )
    return usage.count_api_calls(
        calls_df, intervals.build_work_items(tables.workspaces, days)
    )


def filter_billable_transfer(
    spark: SparkSession,
    data_dir: str,
    start: str | None = None,
    end: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return billable transfer per workspace, day and IP address, excluding traffic billed by the CDN."""
    tables = Tables(spark, data_dir, settings)
    days = tables.days(start, end)
    return usage.filter_billable_transfer(
        usage.transfer_by_ip(tables.logs, tables.workspaces, days, settings.strict)
    )


def transfer_by_sku(
    spark: SparkSession,
    data_dir: str,
    start: str | None = None,
    end: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Aggregate billable bytes and unrounded GiB per workspace, day and transfer SKU."""
    billable_df = filter_billable_transfer(spark, data_dir, start, end, settings)
    return usage.aggregate_transfer_by_sku(
        Tables(spark, data_dir, settings).ranges.classify(billable_df)
    )


def sku_quantities(
    spark: SparkSession,
    data_dir: str,
    start: str | None = None,
    end: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the unrounded quantity per workspace, day and SKU."""
    tables = Tables(spark, data_dir, settings)
    days = tables.days(start, end)
    usage_df = usage.aggregate_interval_usage(
        tables.logs, tables.workspaces, tables.ranges, days, settings.strict
    )
    return usage.unpivot_sku_quantities(usage_df)


def to_billing_events(
    spark: SparkSession,
    data_dir: str,
    start: str | None = None,
    end: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Convert usage per workspace, day and SKU to billing events with IDs and rounded quantities."""
    return records.to_billing_events(
        sku_quantities(spark, data_dir, start, end, settings)
    )


def storage_size(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute billable bytes and unrounded GiB per workspace and inventory snapshot."""
    tables = Tables(spark, data_dir, settings)
    return storage.compute_snapshot_sizes(
        tables.inventory, tables.workspaces, settings
    ).withColumn("gib", bytes_to_gib("bytes"))


def to_rate_samples(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Convert the sizes from all inventory snapshots to storage samples."""
    return records.to_rate_samples(storage_size(spark, data_dir, settings))


def with_record_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each received event's ID with the ID recomputed from its fields to detect corrupt messages."""
    received_df = Tables(spark, data_dir).events.withColumnRenamed(
        "uuid", "received_uuid"
    )
    recomputed_df = records.with_record_id(received_df, EVENTS.time_column)
    return recomputed_df.selectExpr(
        "message_id", "received_uuid", "uuid", "uuid = received_uuid AS is_intact"
    )


def merge_replays(
    spark: SparkSession, data_dir: str, keep: replays.KeepStrategy = "first"
) -> DataFrame:
    """Deduplicate the received storage samples by ID."""
    return replays.deduplicate_messages(Tables(spark, data_dir).samples, keep)


def write_billing_events(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    file_format: str = "json",
) -> DataFrame:
    """Write the billable events to ``target`` and return its resulting contents."""
    events_df = replays.get_billable_records(Tables(spark, data_dir).events).select(
        *EVENTS.schema.names
    )
    return targets.write_billing_events(
        events_df, target or new_scratch_path(spark, "events"), file_format
    )


def write_rate_samples(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    file_format: str = "json",
) -> DataFrame:
    """Write the billable samples to ``target`` and return its resulting contents."""
    samples_df = replays.get_billable_records(Tables(spark, data_dir).samples).select(
        *SAMPLES.schema.names
    )
    return targets.write_rate_samples(
        samples_df, target or new_scratch_path(spark, "samples"), file_format
    )
