"""Plans for request activity and data transfer reports."""

from pyspark.sql import DataFrame, SparkSession

from bucketmeter.functions.requests import is_direct_request
from bucketmeter.functions.times import utc_date
from bucketmeter.operators import usage
from bucketmeter.operators.workspaces import get_storage_targets
from bucketmeter.periods import Intervals
from bucketmeter.plans.defaults import END, START
from bucketmeter.reports import activity, estimates, links, transfer
from bucketmeter.session import new_scratch_path
from bucketmeter.settings import DEFAULTS, Settings
from bucketmeter.sinks.exports import write_table
from bucketmeter.sources.tables import Tables


def classify_egress(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify each client IP as same-region, cross-region or internet."""
    tables = Tables(spark, data_dir, settings)
    return transfer.classify_egress(tables.logs, tables.ranges)


def transfer_by_ip(
    spark: SparkSession,
    data_dir: str,
    start: str = START,
    end: str = END,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Aggregate data transfer by workspace, day and remote IP, flagging direct requests as billable."""
    tables = Tables(spark, data_dir, settings)
    return usage.transfer_by_ip(
        tables.logs, tables.workspaces, Intervals.between(start, end), settings.strict
    ).select(
        "workspace",
        utc_date("interval_start").alias("usage_date"),
        "remoteip",
        "bytes",
        "total_gb_transferred",
        is_direct_request().alias("billable"),
    )


def transfer_by_destination_region(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate each workspace's data transfer by destination cloud region to guide replica placement."""
    tables = Tables(spark, data_dir, settings)
    return transfer.aggregate_transfer_by_region(
        tables.logs, tables.workspaces, tables.ranges
    )


def top_egress_objects(
    spark: SparkSession, data_dir: str, places: int = 10, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each workspace's top objects by internet egress."""
    tables = Tables(spark, data_dir, settings)
    return transfer.top_egress_objects(
        tables.logs, tables.workspaces, tables.ranges, places
    )


def cross_workspace_transfer(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find data transfer billed to one workspace but requested through another's access point."""
    tables = Tables(spark, data_dir, settings)
    targets = get_storage_targets(tables.access_points, settings)
    return transfer.cross_workspace_transfer(tables.logs, tables.workspaces, targets)


def usage_by_requester(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate API calls and data transfer by workspace and requester."""
    tables = Tables(spark, data_dir, settings)
    return activity.usage_by_requester(
        tables.logs, tables.workspaces, tables.ranges, settings.strict
    )


def calls_by_operation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count billed API calls by operation and outcome to show what tenants pay for failed requests."""
    tables = Tables(spark, data_dir, settings)
    return activity.count_calls_by_operation(
        tables.logs, tables.workspaces, settings.strict
    )


def peak_request_rates(
    spark: SparkSession,
    data_dir: str,
    window: str = "1m",
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute each workspace's peak request rate to detect runaway clients causing API charges and throttling."""
    tables = Tables(spark, data_dir, settings)
    return activity.peak_request_rates(tables.logs, tables.workspaces, window)


def client_sessions(
    spark: SparkSession,
    data_dir: str,
    max_pause: str = "30m",
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Sessionize requests by client so a charge can be traced to a single download or job."""
    tables = Tables(spark, data_dir, settings)
    return activity.client_sessions(tables.logs, tables.workspaces, max_pause)


def linked_workspace_groups(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group workspaces connected by shared writers as candidates for consolidated billing."""
    tables = Tables(spark, data_dir, settings)
    return links.find_connected_workspaces(tables.logs, tables.workspaces)


def approx_distinct_clients(
    spark: SparkSession,
    data_dir: str,
    summaries: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Estimate distinct clients by day and month from daily sketches written to the new directory ``summaries``."""
    tables = Tables(spark, data_dir, settings)
    sketches = estimates.build_client_sketches(tables.logs, tables.workspaces)
    return estimates.distinct_clients(
        write_table(sketches, summaries or new_scratch_path(spark, "client-sketches"))
    )


def approx_working_set(
    spark: SparkSession,
    data_dir: str,
    start: str = START,
    end: str = END,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Estimate distinct objects read per workspace and day over a trailing 7-day window."""
    tables = Tables(spark, data_dir, settings)
    return estimates.estimate_working_set(
        tables.logs, tables.workspaces, Intervals.between(start, end)
    )


def approx_response_size_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate response size quantiles per workspace to show whether API calls or transfer dominate its bill."""
    tables = Tables(spark, data_dir, settings)
    return estimates.estimate_response_size_quantiles(tables.logs, tables.workspaces)


def approx_heavy_clients(
    spark: SparkSession, data_dir: str, share: float = 0.0045
) -> DataFrame:
    """Find client IPs estimated to account for at least ``share`` of all direct requests."""
    return estimates.find_heavy_hitters(Tables(spark, data_dir).logs, share)
