"""Data transfer reports: egress by destination and client, and the audit trail for transfer charges."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bucketmeter.functions.requests import is_direct_request, is_object_read
from bucketmeter.functions.times import format_iso_timestamp
from bucketmeter.operators.attribution import attribute_by_key, with_candidate_owner
from bucketmeter.operators.egress import NetworkRanges
from bucketmeter.operators.intervals import assign_intervals
from bucketmeter.operators.records import with_record_id
from bucketmeter.operators.usage import aggregate_traffic, transfer_sku_column
from bucketmeter.operators.workspaces import Workspaces
from bucketmeter.periods import Intervals
from bucketmeter.session import materialize


def classify_egress(logs: DataFrame, ranges: NetworkRanges) -> DataFrame:
    """Return the egress class, request count and bytes for each client IP address."""
    traffic_by_ip = aggregate_traffic(logs.filter(is_direct_request()), "remoteip")
    return ranges.classify(traffic_by_ip).select(
        "remoteip", "egress_class", "requests", "bytes"
    )


def build_itemized_bill(
    logs: DataFrame,
    workspaces: Workspaces,
    ranges: NetworkRanges,
    intervals: Intervals,
    strict: bool = False,
) -> DataFrame:
    """Return each request that contributes to a transfer event, with the event ID. The logs are not shuffled."""
    requests = assign_intervals(
        attribute_by_key(logs.filter(is_direct_request()), workspaces),
        intervals,
        strict,
    )
    line_items = ranges.classify(requests).withColumns(
        {
            "sku": transfer_sku_column(),
            "event_start": format_iso_timestamp("interval_start"),
        }
    )
    return with_record_id(line_items, "event_start").selectExpr(
        "uuid AS event_uuid",
        "workspace",
        "sku",
        "event_start",
        "requestid",
        "request_time",
        "remoteip",
        "coalesce(bytessent, 0) AS bytes",
    )


def aggregate_transfer_by_region(
    logs: DataFrame, workspaces: Workspaces, ranges: NetworkRanges
) -> DataFrame:
    """Aggregate each workspace's transfer by destination region, or ``internet`` if no region matches.

    The home region takes precedence if it contains the address; otherwise the longest prefix match is used.
    """
    traffic_by_ip = _aggregate_transfer_by_owner(logs, workspaces, "remoteip")
    is_cross_region = F.col("region") != ranges.home_region
    egress_class = (
        F.when(is_cross_region, "INTERREGION")
        .when(~is_cross_region, "REGION")
        .otherwise("INTERNET")
    )
    return (
        ranges.holding(traffic_by_ip)
        .groupBy(*traffic_by_ip.columns)
        .agg(
            F.min_by(
                "region", F.struct(is_cross_region, F.expr("-range_length"), "region")
            ).alias("region")
        )
        .groupBy(
            "workspace",
            egress_class.alias("egress_class"),
            F.expr("coalesce(region, 'internet') AS destination"),
        )
        .agg(
            F.expr("sum(requests) AS requests"),
            F.expr("sum(bytes) AS bytes"),
            F.expr("count(*) AS addresses"),
        )
    )


def top_egress_objects(
    logs: DataFrame, workspaces: Workspaces, ranges: NetworkRanges, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` objects per workspace by bytes sent to the internet.

    Spark pushes the rank filter down as a per-task limit, so no single task sorts all of a workspace's keys.
    """
    rank_window = Window.partitionBy("workspace").orderBy(F.desc("bytes"), "key")
    return (
        ranges.classify(
            _aggregate_transfer_by_owner(
                logs.filter(is_object_read()), workspaces, "key", "remoteip"
            )
        )
        .filter("egress_class = 'INTERNET'")
        .groupBy("workspace", "key")
        .agg(
            F.expr("sum(bytes) AS bytes"),
            F.expr("sum(requests) AS requests"),
            F.expr("count(*) AS addresses"),
        )
        .filter("bytes != 0")
        .select(
            "workspace",
            F.row_number().over(rank_window).alias("place"),
            "key",
            "bytes",
            "requests",
            "addresses",
        )
        .filter(f"place <= {top_n}")
    )


def cross_workspace_transfer(
    logs: DataFrame, workspaces: Workspaces, targets: DataFrame
) -> DataFrame:
    """Find transfer billed to the owning workspace but requested through another workspace's access point."""
    access_point_sql = "if(contains(accesspointarn, '/'), substr(accesspointarn, instr(accesspointarn, '/') + 1), NULL)"
    access_point_traffic = materialize(
        _aggregate_transfer_by_owner(
            logs, workspaces, F.expr(f"{access_point_sql} AS access_point_name")
        )
    )
    caller_totals = (
        access_point_traffic.join(
            targets.selectExpr("access_point_name", "workspace AS caller_workspace"),
            "access_point_name",
        )
        .filter("caller_workspace != workspace")
        .groupBy("workspace", "caller_workspace")
        .agg(F.expr("sum(requests) AS requests"), F.expr("sum(bytes) AS bytes"))
    )
    owner_totals = access_point_traffic.groupBy("workspace").agg(
        F.expr("sum(bytes) AS owner_bytes")
    )
    return workspaces.attach(caller_totals, owner_totals).selectExpr(
        "workspace AS owner_workspace",
        "caller_workspace",
        "requests",
        "bytes",
        "try_divide(bytes, owner_bytes) AS owner_share",
    )


def sample_requests_for_audit(
    logs: DataFrame, workspaces: Workspaces, num_points: int = 20
) -> DataFrame:
    """Draw a deterministic, systematic sample of each workspace's requests, weighted by bytes.

    Requests are ordered by ID and selected if they cover one of ``num_points`` evenly spaced points in the
    workspace's cumulative bytes. To get running totals without sorting a workspace in one task, requests are
    range-partitioned into blocks. Block totals identify the few blocks containing a point, and only those are sorted.
    """

    def count_points_up_to(offset: str) -> str:
        return f"((CAST({offset} AS decimal(24)) * {2 * num_points} + workspace_bytes) div workspace_bytes div 2)"

    def count_points_within(size_col: str) -> str:
        return f"int({count_points_up_to('reached')} - {count_points_up_to(f'reached - {size_col}')})"

    requests = materialize(
        _aggregate_transfer_by_owner(
            logs.filter("requestid IS NOT NULL AND bytessent > 0"),
            workspaces,
            "requestid",
        )
        .repartitionByRange("workspace", "requestid")
        .select(
            "workspace", "requestid", "bytes", F.spark_partition_id().alias("block")
        )
    )
    workspace_window = Window.partitionBy("workspace")
    sampled_blocks = (
        requests.groupBy("workspace", "block")
        .agg(F.expr("sum(bytes) AS block_bytes"))
        .withColumns(
            {
                "reached": F.sum("block_bytes").over(workspace_window.orderBy("block")),
                "workspace_bytes": F.sum("block_bytes").over(workspace_window),
            }
        )
        .filter(f"{count_points_within('block_bytes')} > 0")
        .selectExpr(
            "workspace",
            "block",
            "reached - block_bytes AS bytes_before",
            "workspace_bytes",
        )
    )
    block_window = Window.partitionBy("workspace", "block").orderBy("requestid")
    return (
        requests.join(sampled_blocks, ["workspace", "block"])
        .withColumn(
            "reached", F.col("bytes_before") + F.sum("bytes").over(block_window)
        )
        .selectExpr(
            "workspace",
            "requestid",
            "bytes",
            f"{count_points_within('bytes')} AS marks",
            "workspace_bytes",
        )
        .filter("marks > 0")
    )


def _aggregate_transfer_by_owner(
    logs: DataFrame, workspaces: Workspaces, *group_cols: Column | str
) -> DataFrame:
    """Aggregate direct ``requests`` and their ``bytes`` by owning workspace and ``group_cols``."""
    return workspaces.keep(
        aggregate_traffic(
            with_candidate_owner(logs.filter(is_direct_request())),
            "workspace",
            *group_cols,
        )
    )
