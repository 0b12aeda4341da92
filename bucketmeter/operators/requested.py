"""Bill work items with arbitrary periods, which may be of any length, unaligned or overlapping."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bucketmeter.functions.quantities import sum_where
from bucketmeter.functions.text import top_level_folder
from bucketmeter.functions.times import utc_date
from bucketmeter.operators import usage
from bucketmeter.operators.egress import NetworkRanges
from bucketmeter.operators.intervals import (
    filter_partitions_on,
    filter_valid_time_requests,
)
from bucketmeter.operators.joins import lookup_join, sparse_salted_join
from bucketmeter.operators.records import to_billing_events
from bucketmeter.operators.workspaces import Workspaces, is_valid_workspace_name
from bucketmeter.session import materialize

_ITEM_KEYS = ("request_id", *usage.WORK_ITEM_COLUMNS)
_POINT_KEYS = ["workspace", "log_date", "second"]
_CLASS_CALLS = {
    egress_class: f"{egress_class.lower()}_calls"
    for egress_class in usage.EGRESS_BYTES_COLUMNS
}
_COUNTERS = (*usage.MEASURE_COLUMNS, *_CLASS_CALLS.values())

_HOUR_SECONDS = 3_600
_HOUR_SLOTS = 2**20


def bill_work_items(
    items: DataFrame, logs: DataFrame, ranges: NetworkRanges
) -> DataFrame:
    """Build the billing events for the workspace and period of each ``request_id``.

    A range join of requests to periods would cost O(requests * periods), which is prohibitive for a busy workspace.
    Instead, the log is reduced to running totals per workspace and date partition. An item's usage is the total
    at its end minus the total just before its start, summed over the partitions it covers.
    """
    items = materialize(items.filter(is_valid_workspace_name()).select(*_ITEM_KEYS))
    lookups = materialize(_build_counter_lookups(items, logs))
    logs = filter_partitions_on(
        logs, [day for (day,) in lookups.select("log_date").distinct().collect()]
    )
    workspaces = Workspaces(items.select("workspace").distinct())
    running_totals = _compute_running_totals(
        logs, workspaces, ranges, lookups.select(*_POINT_KEYS)
    )
    null_if_unused = {
        name: F.expr(f"if({_CLASS_CALLS[egress_class]} > 0, {name}, NULL)")
        for egress_class, name in usage.EGRESS_BYTES_COLUMNS.items()
    }
    item_usage = (
        sparse_salted_join(lookups, running_totals, _POINT_KEYS)
        .unionByName(items, allowMissingColumns=True)
        .groupBy(*_ITEM_KEYS)
        .agg(*(sum_where(f"sign * {counter}").alias(counter) for counter in _COUNTERS))
        .withColumns(null_if_unused)
    )
    return to_billing_events(
        usage.unpivot_sku_quantities(item_usage), keep=["request_id"]
    )


def _build_counter_lookups(items: DataFrame, logs: DataFrame) -> DataFrame:
    """Build two signed running total lookups per item and date partition, clamped to the log's date range."""
    min_log_date, max_log_date = (
        F.lit(day) for day in logs.agg(F.min("log_date"), F.max("log_date")).first()
    )
    return (
        items.withColumns(
            {
                "opens": F.unix_seconds("interval_start"),
                "closes": F.unix_seconds("interval_end"),
                "first_day": F.greatest(utc_date("interval_start"), min_log_date),
                "last_day": F.least(utc_date("interval_end"), max_log_date),
            }
        )
        .filter(
            F.expr("opens <= closes AND first_day <= last_day")
            & min_log_date.isNotNull()
        )
        .withColumn("log_date", F.expr("explode(sequence(first_day, last_day))"))
        .selectExpr(
            *_ITEM_KEYS,
            "log_date",
            "stack(2, opens - 1, -1, closes, 1) AS (second, sign)",
        )
    )


def _compute_running_totals(
    logs: DataFrame, workspaces: Workspaces, ranges: NetworkRanges, lookups: DataFrame
) -> DataFrame:
    """Compute running totals at the lookup points. A window has at most one row per second, regardless of traffic."""
    class_calls = [
        sum_where("calls", f"egress_class = '{egress_class}'").alias(name)
        for egress_class, name in _CLASS_CALLS.items()
    ]
    running_window = (
        Window.partitionBy("workspace", "log_date")
        .orderBy("second")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        usage.aggregate_calls_by_egress_class(
            _with_coarse_second(logs, lookups),
            workspaces,
            ranges,
            ["log_date", "second"],
        )
        .unionByName(lookups, allowMissingColumns=True)
        .groupBy(*_POINT_KEYS)
        .agg(
            *usage.build_usage_aggregates(),
            *class_calls,
            F.expr("bool_or(match_kind IS NULL) AS is_wanted"),
        )
        .withColumns(
            {counter: F.sum(counter).over(running_window) for counter in _COUNTERS}
        )
        .filter("is_wanted")
    )


def _with_coarse_second(logs: DataFrame, lookups: DataFrame) -> DataFrame:
    """Add each request's ``second``, coarsened where the lookups allow it, to reduce grouping cardinality.

    If a key's owner has no lookup inside an hour, all seconds after the hour's first collapse to one value. Hours
    with lookups are hashed into a fixed number of slots; a collision only retains unnecessary precision.
    Listing requests always keep their exact second, since they may be billed to other workspaces.
    """

    def hash_slot(workspace: Column) -> Column:
        return F.pmod(
            F.xxhash64(workspace, F.expr(f"floor(second / {_HOUR_SECONDS})")),
            F.lit(_HOUR_SLOTS),
        )

    second_of_hour = f"pmod(second, {_HOUR_SECONDS})"
    intra_hour_lookups = lookups.filter(
        f"{second_of_hour} NOT IN (0, {_HOUR_SECONDS - 1})"
    )
    lookup_slots = intra_hour_lookups.select(
        hash_slot(F.col("workspace")).alias("read_slot")
    ).distinct()
    requests = filter_valid_time_requests(logs).withColumn(
        "second", F.unix_seconds("request_time")
    )
    joined = lookup_join(
        requests,
        lookup_slots,
        8 * _HOUR_SLOTS,
        hash_slot(top_level_folder("key")) == F.col("read_slot"),
        "left",
    )
    needs_exact_second = "read_slot IS NOT NULL OR contains(request_uri, 'prefix=')"
    return joined.withColumn(
        "second",
        F.expr(
            f"if({needs_exact_second}, second, second - greatest({second_of_hour} - 1, 0))"
        ),
    )
