"""Estimates from mergeable, bounded-size sketches, for metrics too expensive to compute exactly every day."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bucketmeter.functions.requests import is_direct_request, is_object_read
from bucketmeter.functions.times import iso_month, utc_date
from bucketmeter.operators.attribution import with_candidate_owner
from bucketmeter.operators.intervals import filter_valid_time_requests
from bucketmeter.operators.workspaces import Workspaces
from bucketmeter.periods import Intervals

# 2**14 registers give a standard error of 0.8% and use at most 16 KB per sketch.
_HLL_BITS = 14
# Relative rank error is at most 1/2,000.
_QUANTILE_ACCURACY = 2_000
# Count error is at most 3.5/8,192 of the total row count.
_TRACKED_ADDRESSES = 8_192
_MERGING_TASKS = 1_024


def build_daily_sketches(
    requests: DataFrame, workspaces: Workspaces, column: str
) -> DataFrame:
    """Count ``requests`` and build a HyperLogLog ``sketch`` of ``column`` per owning workspace and ``usage_date``."""
    # Hash the values first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64(column), _HLL_BITS)
    return (
        filter_valid_time_requests(with_candidate_owner(requests))
        .groupBy("workspace", utc_date("request_time").alias("usage_date"))
        .agg(F.expr("count(*) AS requests"), sketch.alias("sketch"))
        .transform(workspaces.keep)
    )


def build_client_sketches(logs: DataFrame, workspaces: Workspaces) -> DataFrame:
    """Build daily sketches of each workspace's client IPs, to be stored and merged later."""
    return build_daily_sketches(
        logs.filter(is_direct_request()), workspaces, "remoteip"
    )


def distinct_clients(sketches: DataFrame) -> DataFrame:
    """Estimate daily and monthly distinct client IPs, per workspace and platform-wide, using only the sketches."""
    return (
        sketches.withColumn(
            "period",
            F.explode(F.array(F.expr("string(usage_date)"), iso_month("usage_date"))),
        )
        .selectExpr(
            "stack(2, 'workspace', workspace, 'platform', '*') AS (scope, workspace)",
            "period",
            "requests",
            "sketch",
        )
        .groupBy("scope", "workspace", "period")
        .agg(
            F.expr("sum(requests) AS requests"),
            _estimate_hll_union().alias("distinct_clients"),
        )
    )


def estimate_working_set(
    logs: DataFrame, workspaces: Workspaces, days: Intervals, trailing_days: int = 7
) -> DataFrame:
    """Count reads and estimate distinct objects per workspace over a trailing window ending on each of ``days``.

    Daily sketches are exploded across the windows that include them, which avoids replicating log rows.
    """
    window_end_dates = F.expr(
        f"explode(sequence(usage_date, date_add(usage_date, {trailing_days - 1})))"
    )
    return (
        build_daily_sketches(logs.filter(is_object_read()), workspaces, "key")
        .withColumn("usage_date", window_end_dates)
        .filter(
            f"usage_date >= DATE '{days.start.date()}' AND usage_date < DATE '{days.end.date()}'"
        )
        .groupBy("workspace", "usage_date")
        .agg(
            F.expr("sum(requests) AS read_requests"),
            _estimate_hll_union().alias("distinct_objects"),
        )
    )


def estimate_response_size_quantiles(
    logs: DataFrame, workspaces: Workspaces
) -> DataFrame:
    """Compute the approximate p50, p90 and p99 and the exact maximum response size of each workspace's reads."""
    return (
        with_candidate_owner(logs.filter(is_object_read() & F.isnotnull("bytessent")))
        .groupBy("workspace")
        .agg(
            F.expr("count(*) AS read_requests"),
            F.percentile_approx(
                "bytessent", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY
            ).alias("at"),
            F.expr("max(bytessent) AS max_bytes"),
        )
        .transform(workspaces.keep)
        .selectExpr(
            "workspace",
            "read_requests",
            "at[0] AS p50_bytes",
            "at[1] AS p90_bytes",
            "at[2] AS p99_bytes",
            "max_bytes",
        )
    )


def find_heavy_hitters(logs: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Find client IPs estimated to account for at least ``min_share`` of all direct requests.

    Runs in a single pass with fixed memory. Each task builds one frequent-items sketch, and the sketches are
    merged in two stages to avoid a single-task bottleneck. Count error is within 0.05% of the total. At most
    ``1 / min_share`` IPs can qualify, so a top-k of that size includes all of them.
    """
    top_k = math.ceil(1 / min_share)
    max_tracked = max(top_k, _TRACKED_ADDRESSES)
    return (
        logs.filter(is_direct_request())
        .groupBy(F.spark_partition_id() % _MERGING_TASKS)
        .agg(
            F.expr("count(*) AS requests"),
            F.expr(f"approx_top_k_accumulate(remoteip, {max_tracked}) AS sketch"),
        )
        # Group by a constant so empty input yields no rows; a global aggregate would return one.
        .groupBy(F.lit("all"))
        .agg(
            F.expr("sum(requests) AS total_requests"),
            F.expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (remoteip, requests)",
            "total_requests",
        )
        .filter(F.col("requests") >= min_share * F.col("total_requests"))
    )


def _estimate_hll_union() -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg("sketch"))
