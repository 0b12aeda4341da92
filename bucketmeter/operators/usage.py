"""Measure and bill API calls and outbound data transfer."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bucketmeter.functions.quantities import bytes_to_gib, sum_where
from bucketmeter.functions.requests import is_direct_request
from bucketmeter.functions.text import top_level_folder
from bucketmeter.operators.attribution import aggregate_calls, with_candidate_owner
from bucketmeter.operators.egress import NetworkRanges
from bucketmeter.operators.intervals import assign_intervals, build_work_items
from bucketmeter.operators.records import to_billing_events
from bucketmeter.operators.workspaces import Workspaces
from bucketmeter.periods import Intervals
from bucketmeter.schemas import CALLS_SKU, EGRESS_CLASSES, TRANSFER_SKU_PREFIX

WORK_ITEM_COLUMNS = ("workspace", "interval_start", "interval_end")
EGRESS_BYTES_COLUMNS = {
    egress_class: f"{egress_class.lower()}_bytes" for egress_class in EGRESS_CLASSES
}
MEASURE_COLUMNS = ("key_calls", "listing_calls", *EGRESS_BYTES_COLUMNS.values())


def billing_events(
    logs: DataFrame,
    workspaces: Workspaces,
    ranges: NetworkRanges,
    intervals: Intervals,
    strict: bool = False,
) -> DataFrame:
    """Build billing events for every workspace and interval in a single scan of the log.

    Each pair gets an event for its API calls, even if there were none, and one for each egress class
    with at least one direct request.
    """
    return to_billing_events(
        unpivot_sku_quantities(
            aggregate_interval_usage(logs, workspaces, ranges, intervals, strict)
        )
    )


def aggregate_calls_by_egress_class(
    logs: DataFrame,
    workspaces: Workspaces,
    ranges: NetworkRanges,
    by: Sequence[Column | str],
    strict: bool = False,
) -> DataFrame:
    """Run ``aggregate_calls`` and add ``egress_class`` for key matches, the only ones charged for transfer.

    Each IP address is classified once per group, not once per request.
    """
    billable_ip = F.expr("if(match_kind = 'key', remoteip, NULL) AS remoteip")
    return ranges.classify(
        aggregate_calls(logs, workspaces, [*by, billable_ip], strict)
    ).drop("remoteip")


def build_usage_aggregates() -> list[Column]:
    """Build the ``MEASURE_COLUMNS`` aggregates over ``match_kind``, ``egress_class``, ``calls`` and ``bytes``.

    An egress class's byte total is null if it had no requests, and 0 if its requests sent no bytes; only the
    latter produces an event.
    """
    call_aggs = [
        sum_where("calls", f"match_kind = '{kind}'").alias(f"{kind}_calls")
        for kind in ("key", "listing")
    ]
    transfer_aggs = [
        F.expr(
            f"sum(if(match_kind = 'key' AND egress_class = '{egress_class}', bytes, NULL)) AS {name}"
        )
        for egress_class, name in EGRESS_BYTES_COLUMNS.items()
    ]
    return call_aggs + transfer_aggs


def aggregate_interval_usage(
    logs: DataFrame,
    workspaces: Workspaces,
    ranges: NetworkRanges,
    intervals: Intervals,
    strict: bool = False,
) -> DataFrame:
    """Aggregate the usage measures for every workspace and interval, including idle ones.

    Map-side aggregation means only partial totals are shuffled, even if traffic is skewed to one workspace.
    Work items are unioned into the final aggregate as placeholder rows, which keeps idle pairs without a join.
    """
    bucketed_logs = assign_intervals(logs, intervals, strict)
    return (
        aggregate_calls_by_egress_class(
            bucketed_logs,
            workspaces,
            ranges,
            ["interval_start", "interval_end"],
            strict,
        )
        .unionByName(build_work_items(workspaces, intervals), allowMissingColumns=True)
        .groupBy(*WORK_ITEM_COLUMNS)
        .agg(*build_usage_aggregates())
    )


def preaggregate_requests(
    bucketed_logs: DataFrame, ranges: NetworkRanges, by: Sequence[Column | str] = ()
) -> DataFrame:
    """Pre-aggregate ``requests`` per interval and ``by``, keeping the dimensions needed for attribution.

    Default and strict accounting both need only the key's folder, the listing URI and the egress class.
    The workspace list is not required at this stage.
    """
    bounds = ["interval_start", "interval_end"]
    folder = F.concat(top_level_folder("key"), F.lit("/")).alias("key")
    listing_uri = F.expr(
        "if(contains(request_uri, 'prefix='), request_uri, NULL) AS request_uri"
    )
    traffic_by_ip = ranges.classify(
        aggregate_traffic(bucketed_logs, *bounds, *by, folder, listing_uri, "remoteip")
    ).drop("remoteip")
    group_keys = traffic_by_ip.drop("requests", "bytes").columns
    return traffic_by_ip.groupBy(*group_keys).agg(
        sum_where("requests").alias("requests"), sum_where("bytes").alias("bytessent")
    )


def rollup_interval_usage(
    preaggregated: DataFrame,
    workspaces: Workspaces,
    intervals: Intervals,
    strict: bool = False,
) -> DataFrame:
    """Compute the same result as ``aggregate_interval_usage`` from the pre-aggregated requests of ``intervals``."""
    return (
        aggregate_calls(
            preaggregated,
            workspaces,
            ["interval_start", "interval_end", "egress_class"],
            strict,
            "requests",
        )
        .unionByName(build_work_items(workspaces, intervals), allowMissingColumns=True)
        .groupBy(*WORK_ITEM_COLUMNS)
        .agg(*build_usage_aggregates())
    )


def unpivot_sku_quantities(usage: DataFrame) -> DataFrame:
    """Unpivot the usage measures into rows of ``sku`` and unrounded ``quantity``, preserving other columns."""
    quantities = {CALLS_SKU: F.expr("double(key_calls + listing_calls)")}
    quantities |= {
        TRANSFER_SKU_PREFIX + egress_class: bytes_to_gib(name)
        for egress_class, name in EGRESS_BYTES_COLUMNS.items()
    }
    sku_map = F.create_map(
        *(
            column
            for sku, quantity in quantities.items()
            for column in (F.lit(sku), quantity)
        )
    )
    unpivoted = usage.select("*", F.explode(sku_map).alias("sku", "quantity"))
    return unpivoted.filter("quantity IS NOT NULL").drop(*MEASURE_COLUMNS)


def aggregate_traffic(requests: DataFrame, *group_keys: Column | str) -> DataFrame:
    """Count ``requests`` and sum the ``bytes`` sent per group."""
    return requests.groupBy(*group_keys).agg(
        F.expr("count(*) AS requests"), sum_where("bytessent").alias("bytes")
    )


def transfer_sku_column() -> Column:
    """Return the SKU under which a row's ``egress_class`` is billed."""
    return F.expr(f"'{TRANSFER_SKU_PREFIX}' || egress_class")


def count_api_calls(calls: DataFrame, work_items: DataFrame) -> DataFrame:
    """Sum the call counts from ``aggregate_calls`` per work item; idle items get 0."""
    counts = calls.groupBy(*WORK_ITEM_COLUMNS).agg(F.expr("sum(calls) AS api_calls"))
    return work_items.join(counts, list(WORK_ITEM_COLUMNS), "left").fillna(
        {"api_calls": 0}
    )


def transfer_by_ip(
    logs: DataFrame, workspaces: Workspaces, intervals: Intervals, strict: bool = False
) -> DataFrame:
    """Sum the bytes and GiB sent from each workspace's keys, per interval and remote IP address."""
    requests = assign_intervals(
        with_candidate_owner(logs.filter("remoteip IS NOT NULL")), intervals, strict
    )
    traffic_by_ip = workspaces.keep(
        aggregate_traffic(requests, *WORK_ITEM_COLUMNS, "remoteip")
    )
    return traffic_by_ip.drop("requests").withColumn(
        "total_gb_transferred", bytes_to_gib("bytes")
    )


def filter_billable_transfer(transfer: DataFrame) -> DataFrame:
    """Drop transfer with no client IP address: it was served through the CDN, which bills it separately."""
    return transfer.filter(is_direct_request())


def aggregate_transfer_by_sku(classified: DataFrame) -> DataFrame:
    """Sum classified per-IP transfer into an unrounded GiB ``quantity`` per work item and ``sku``."""
    return (
        classified.groupBy(*WORK_ITEM_COLUMNS, transfer_sku_column().alias("sku"))
        .agg(sum_where("bytes").alias("bytes"))
        .withColumn("quantity", bytes_to_gib("bytes"))
    )
