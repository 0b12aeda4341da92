"""Request activity reports: usage by requester, call outcomes, peak rates and client sessions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bucketmeter.functions.quantities import sum_where
from bucketmeter.functions.requests import is_direct_request
from bucketmeter.functions.times import interval_floor
from bucketmeter.operators.attribution import aggregate_calls, with_candidate_owner
from bucketmeter.operators.egress import NetworkRanges
from bucketmeter.operators.intervals import filter_valid_time_requests
from bucketmeter.operators.usage import aggregate_calls_by_egress_class
from bucketmeter.operators.workspaces import Workspaces
from bucketmeter.periods import SECOND, DurationLike, parse_interval
from bucketmeter.session import materialize

_WINDOWS_PER_BLOCK = 60


def usage_by_requester(
    logs: DataFrame, workspaces: Workspaces, ranges: NetworkRanges, strict: bool = False
) -> DataFrame:
    """Aggregate API calls and data transfer by workspace and requester; ``-`` denotes anonymous requests."""
    usage = materialize(
        aggregate_calls_by_egress_class(
            logs,
            workspaces,
            ranges,
            [F.expr("coalesce(requester, '-') AS requester")],
            strict,
        )
        .groupBy("workspace", "requester")
        .agg(
            sum_where("calls").alias("calls"),
            sum_where("bytes", "egress_class IS NOT NULL").alias("transfer_bytes"),
            sum_where("bytes", "egress_class = 'INTERNET'").alias("internet_bytes"),
        )
    )
    workspace_totals = usage.groupBy("workspace").agg(
        F.expr("sum(transfer_bytes) AS workspace_bytes")
    )
    return workspaces.attach(usage, workspace_totals).selectExpr(
        *usage.columns, "try_divide(transfer_bytes, workspace_bytes) AS transfer_share"
    )


def count_calls_by_operation(
    logs: DataFrame, workspaces: Workspaces, strict: bool = False
) -> DataFrame:
    """Count each workspace's API calls by operation and outcome, and report each operation's most frequent error."""
    group_cols = [
        F.expr("coalesce(operation, '-') AS operation"),
        F.expr("if(errorcode = '-', NULL, errorcode) AS error"),
        F.expr("left(httpstatus, 1) AS status_class"),
    ]
    status_classes = {"succeeded": "2", "client_errors": "4", "server_errors": "5"}
    return (
        aggregate_calls(logs, workspaces, group_cols, strict)
        .groupBy("workspace", "operation", "error")
        .agg(
            sum_where("calls").alias("n"),
            *(
                sum_where("calls", f"status_class = '{digit}'").alias(name)
                for name, digit in status_classes.items()
            ),
        )
        .groupBy("workspace", "operation")
        .agg(
            F.expr("sum(n) AS calls"),
            *(F.expr(f"sum({name}) AS {name}") for name in status_classes),
            F.expr(f"sum(n - {' - '.join(status_classes)}) AS other_calls"),
            F.expr("min_by(error, struct(error IS NULL, -n, error)) AS top_error"),
        )
    )


def peak_request_rates(
    logs: DataFrame, workspaces: Workspaces, window: DurationLike = "1m"
) -> DataFrame:
    """Find each workspace's busiest sliding window, identified by its last second. Ties go to the earliest window.

    Requests are counted per second and partitioned into short time blocks. Rows at the end of a block are
    replicated into the next, so blocks can be processed independently and busy workspaces do not cause skew.
    """
    window_seconds = parse_interval(window) // SECOND
    block_seconds = window_seconds * _WINDOWS_PER_BLOCK
    sliding_window = (
        Window.partitionBy("workspace", "block")
        .orderBy("second")
        .rangeBetween(1 - window_seconds, 0)
    )
    metrics = ("peak_requests", "peak_bytes", "throttled")
    return (
        filter_valid_time_requests(with_candidate_owner(logs))
        .groupBy("workspace", F.unix_seconds("request_time").alias("second"))
        .agg(
            F.expr("count(*) AS peak_requests"),
            sum_where("bytessent").alias("peak_bytes"),
            F.expr("count_if(httpstatus = '503') AS throttled"),
        )
        .transform(workspaces.keep)
        .withColumn("own_block", F.expr(f"floor(second / {block_seconds})"))
        .withColumn(
            "block",
            F.expr(
                f"explode(sequence(own_block, floor((second + {window_seconds - 1}) / {block_seconds})))"
            ),
        )
        .withColumns({metric: F.sum(metric).over(sliding_window) for metric in metrics})
        .filter("block = own_block")
        .groupBy("workspace")
        .agg(
            F.max_by(
                F.struct("second", *metrics), F.expr("struct(peak_requests, -second)")
            ).alias("peak")
        )
        .selectExpr(
            "workspace",
            "timestamp_seconds(peak.second) AS peak_time",
            *(f"peak.{name}" for name in metrics),
        )
    )


def client_sessions(
    logs: DataFrame, workspaces: Workspaces, max_gap: DurationLike = "30m"
) -> DataFrame:
    """Sessionize requests by workspace and client IP; a gap longer than ``max_gap`` starts a new session.

    Requests are pre-aggregated into time slots of length ``max_gap``, since all requests in a slot belong to
    the same session. An object key is counted only if the client has no previous slot for it in that session.
    This turns the distinct count into a sum and avoids joining sessions back to requests. The per-client
    window sorts one row per slot, regardless of request volume.
    """
    gap = parse_interval(max_gap)
    client_cols = ["workspace", "remoteip"]
    time_range_aggs = [
        F.expr("min(first_time) AS first_time"),
        F.expr("max(last_time) AS last_time"),
    ]
    volume_aggs = [F.expr("sum(requests) AS requests"), F.expr("sum(bytes) AS bytes")]
    slot_pair_stats = materialize(
        filter_valid_time_requests(
            with_candidate_owner(logs.filter(is_direct_request()))
        )
        .groupBy(*client_cols, "key", interval_floor("request_time", gap).alias("slot"))
        .agg(
            F.expr("min(request_time) AS first_time"),
            F.expr("max(request_time) AS last_time"),
            F.expr("count(*) AS requests"),
            sum_where("bytessent").alias("bytes"),
        )
        .transform(workspaces.keep)
        .withColumn(
            "slot_before",
            F.lag("slot").over(Window.partitionBy(*client_cols, "key").orderBy("slot")),
        )
        .groupBy(*client_cols, "slot", "slot_before")
        .agg(*time_range_aggs, *volume_aggs, F.expr("count(*) AS keys"))
    )
    client_window = Window.partitionBy(*client_cols).orderBy("slot")
    is_same_session = (
        F.unix_seconds("first_time")
        - F.unix_seconds(F.lag("last_time").over(client_window))
        <= gap // SECOND
    )
    session_slots = (
        slot_pair_stats.groupBy(*client_cols, "slot")
        .agg(*time_range_aggs)
        .withColumn("continues", is_same_session)
        .select(
            *client_cols,
            "slot",
            F.max(F.expr("if(continues, NULL, slot)"))
            .over(client_window)
            .alias("first_slot"),
        )
    )
    return (
        slot_pair_stats.join(session_slots, [*client_cols, "slot"])
        .groupBy(*client_cols, "first_slot")
        .agg(
            *time_range_aggs,
            *volume_aggs,
            F.expr("sum(if(slot_before >= first_slot, 0, keys)) AS distinct_keys"),
        )
        .withColumnsRenamed({"first_time": "session_start", "last_time": "session_end"})
        .drop("first_slot")
    )
