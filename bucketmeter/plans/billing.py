"""Jobs that bill API calls and data transfer from the log table and audit the resulting charges."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketmeter.functions.quantities import bytes_to_gib, round_six_decimals
from bucketmeter.operators import attribution, intervals, usage
from bucketmeter.operators.requested import bill_work_items
from bucketmeter.operators.storage import aggregate_by_top_level_name
from bucketmeter.operators.workspaces import Workspaces, get_storage_targets
from bucketmeter.periods import Intervals
from bucketmeter.plans.defaults import END, START
from bucketmeter.reports import overcharges, transfer
from bucketmeter.schemas import EVENTS, STORAGE_SKU
from bucketmeter.session import materialize, new_scratch_path
from bucketmeter.settings import DEFAULTS, Settings
from bucketmeter.sinks.exports import write_table
from bucketmeter.sources.tables import Tables


def billing_events(
    spark: SparkSession,
    data_dir: str,
    start: str = START,
    end: str = END,
    interval: str = "1d",
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build billing events for API calls and outbound transfer per workspace and interval."""
    tables = Tables(spark, data_dir, settings)
    period = Intervals.between(start, end, interval)
    return usage.billing_events(
        tables.logs, tables.workspaces, tables.ranges, period, settings.strict
    )


def billing_events_strict(
    spark: SparkSession,
    data_dir: str,
    start: str = START,
    end: str = END,
    interval: str = "1d",
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build billing events with strict accounting: no request is billed twice or to a similarly named workspace."""
    return billing_events(
        spark, data_dir, start, end, interval, replace(settings, strict=True)
    )


def bill_requested_periods(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Process the queued billing requests and write their events to the new directory ``target``."""
    tables = Tables(spark, data_dir, settings)
    events_df = bill_work_items(
        tables.read("billing_requests"), tables.logs, tables.ranges
    )
    return write_table(
        events_df.select("request_id", *EVENTS.schema.names),
        target or new_scratch_path(spark, "requested"),
    )


def billing_grid(
    spark: SparkSession,
    data_dir: str,
    since: str = "2025-03-01T11:43",
    clock: str = "2025-04-01T03:00",
    interval: str = "12h",
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build a run's work items: one row per workspace and closed interval, with its due time."""
    tables = Tables(spark, data_dir, settings)
    workspace_intervals_df = intervals.build_work_items(
        tables.workspaces, Intervals.closed(since, clock, interval, settings.allowance)
    )
    bucket = F.lit(settings.bucket).alias("bucket_name")
    work_items_df = workspace_intervals_df.select(
        "workspace", bucket, "interval_start", "interval_end"
    )
    return intervals.with_due_time(work_items_df, settings.allowance)


def weekly_sku_quantities(
    spark: SparkSession,
    data_dir: str,
    start: str = "2025-02-26",
    end: str = "2025-04-02",
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Aggregate API calls and transfer per workspace and seven-day interval, with a GiB column per egress class."""
    tables = Tables(spark, data_dir, settings)
    weeks = Intervals.between(start, end, "7d")
    return usage.aggregate_interval_usage(
        tables.logs, tables.workspaces, tables.ranges, weeks, settings.strict
    ).select(
        "workspace",
        "interval_start",
        "key_calls",
        "listing_calls",
        F.expr("key_calls + listing_calls AS api_calls"),
        *(
            bytes_to_gib(name).alias(f"{egress_class.lower()}_gib")
            for egress_class, name in usage.EGRESS_BYTES_COLUMNS.items()
        ),
    )


def attributed_requests(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Attribute each logged request to the workspaces billed for it, by object key or listing prefix."""
    tables = Tables(spark, data_dir, settings)
    attributed_df = attribution.attributed_requests(
        tables.logs, tables.workspaces, settings.strict
    )
    return attributed_df.select(
        "workspace", "match_kind", "requestid", "operation", "bytessent"
    )


def itemized_transfer_bill(
    spark: SparkSession,
    data_dir: str,
    start: str = START,
    end: str = END,
    interval: str = "1h",
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Itemize the requests in each transfer event, as evidence when a tenant disputes a charge."""
    tables = Tables(spark, data_dir, settings)
    period = Intervals.between(start, end, interval)
    return transfer.build_itemized_bill(
        tables.logs, tables.workspaces, tables.ranges, period, settings.strict
    )


def billing_audit_sample(
    spark: SparkSession, data_dir: str, marks: int = 20, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a deterministic sample of each workspace's requests, weighted by billed bytes."""
    tables = Tables(spark, data_dir, settings)
    return transfer.sample_requests_for_audit(tables.logs, tables.workspaces, marks)


def call_overcount_by_cause(
    spark: SparkSession,
    data_dir: str,
    start: str = START,
    end: str = END,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count each workspace's overbilled calls by cause: interval boundaries, duplicate matches and similar names."""
    tables = Tables(spark, data_dir, settings)
    return overcharges.call_overcount_by_cause(
        tables.logs, tables.workspaces, Intervals.between(start, end)
    )


def unbilled_transfer_by_reason(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down the logged bytes in each date partition into billable bytes and unbilled bytes by reason."""
    tables = Tables(spark, data_dir, settings)
    return overcharges.unbilled_transfer_by_reason(tables.logs, tables.workspaces)


def workspace_name_conflicts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find pairs of workspace names that will cause incorrect or confusing charges."""
    return overcharges.find_name_conflicts(
        get_storage_targets(Tables(spark, data_dir).access_points, settings)
    )


def unlisted_tenant_usage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find folders that serve requests but go unbilled because they have no access point."""
    tables = Tables(spark, data_dir, settings)
    return overcharges.unlisted_tenant_usage(
        tables.logs, tables.events, tables.workspaces, settings
    )


def strict_accounting_impact(
    spark: SparkSession,
    data_dir: str,
    start: str | None = None,
    end: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report which workspaces' bills would change under strict accounting, and by how much.

    Calls and transfer are totals for the period (the whole log by default). Storage is the GiB in the live listing.
    """
    tables = Tables(spark, data_dir, settings)
    days = tables.days(start, end)
    is_boundary_copy = F.expr("request_time = interval_end AS is_boundary_copy")
    requests_df = usage.preaggregate_requests(
        intervals.assign_intervals(tables.logs, days), tables.ranges, [is_boundary_copy]
    )
    requests_df, folder_sizes_df = materialize(requests_df), materialize(
        aggregate_by_top_level_name(tables.objects, settings)
    )

    def compute_billed_quantities(billing_settings: Settings) -> DataFrame:
        workspaces = Workspaces.discover(tables.access_points, billing_settings)
        billable_df = (
            requests_df.filter("NOT is_boundary_copy")
            if billing_settings.strict
            else requests_df
        )
        usage_df = usage.unpivot_sku_quantities(
            usage.rollup_interval_usage(
                billable_df, workspaces, days, billing_settings.strict
            )
        )
        storage_by_workspace = attribution.attribute_by_top_level_name(
            folder_sizes_df, workspaces, billing_settings
        ).groupBy("workspace")
        storage_df = storage_by_workspace.agg(
            F.lit(STORAGE_SKU).alias("sku"),
            bytes_to_gib("sum(bytes)").alias("quantity"),
        )
        return (
            usage_df.select(*storage_df.columns)
            .union(storage_df)
            .withColumn("quantity", round_six_decimals(F.col("quantity")))
        )

    return overcharges.compare_strict_billing(
        *(
            compute_billed_quantities(replace(settings, strict=strict))
            for strict in (False, True)
        )
    )
