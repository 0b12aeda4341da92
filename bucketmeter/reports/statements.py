"""Billing statements built from published events and samples. Replayed records are deduplicated."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bucketmeter.functions.quantities import to_decimal, sum_where
from bucketmeter.functions.records import is_calls_event
from bucketmeter.functions.times import (
    parse_iso_date,
    parse_iso_timestamp,
    iso_month,
    utc_midnight,
    shift_timestamp,
    utc_date,
)
from bucketmeter.operators.intervals import build_workspace_days
from bucketmeter.operators.replays import get_billable_records
from bucketmeter.operators.workspaces import Workspaces
from bucketmeter.periods import (
    DAY,
    HOUR,
    MICROSECOND,
    Intervals,
    DurationLike,
    parse_interval,
)
from bucketmeter.schemas import TRANSFER_SKU_PREFIX


def get_storage_levels(samples: DataFrame) -> DataFrame:
    """Return the billable samples with columns ``workspace``, ``sampled_at`` and ``rate``."""
    levels = get_billable_records(samples, "workspace", "sample_time", "rate")
    return levels.select(
        "workspace", parse_iso_timestamp("sample_time").alias("sampled_at"), "rate"
    )


def usage_summary(
    events: DataFrame, samples: DataFrame, workspaces: Workspaces, bucket: str
) -> DataFrame:
    """Return each workspace's latest storage, total transfer and total API calls; totals are null if never billed."""
    is_transfer = F.col("sku").startswith(TRANSFER_SKU_PREFIX)
    usage_totals = (
        get_billable_records(events, "workspace", "sku", "quantity")
        .groupBy("workspace")
        .agg(
            F.sum(F.when(is_transfer, to_decimal("quantity")))
            .cast("double")
            .alias("data_transfer_gb"),
            F.sum(F.when(is_calls_event(), to_decimal("quantity")))
            .cast("long")
            .alias("api_calls_count"),
        )
    )
    latest_storage = (
        get_storage_levels(samples)
        .groupBy("workspace")
        .agg(F.expr("max_by(rate, sampled_at) AS storage_gb"))
    )
    return (
        workspaces.names.withColumn("bucket_name", F.lit(bucket))
        .join(latest_storage, "workspace", "left")
        .join(usage_totals, "workspace", "left")
        .fillna({"storage_gb": 0.0})
    )


def monthly_usage_statement(events: DataFrame) -> DataFrame:
    """Aggregate quantities by month, SKU and workspace, with monthly subtotals and SKU totals marked ``*``."""
    workspace_totals = (
        get_billable_records(events, "workspace", "sku", "event_start", "quantity")
        .groupBy(
            iso_month("event_start").alias("month"),
            "sku",
            F.expr("workspace AS tenant"),
        )
        .agg(
            F.sum(to_decimal("quantity")).alias("amount"),
            F.expr("count(*) AS events"),
            F.expr("bool_or(quantity > 0) AS is_active"),
        )
    )
    grains_sql = (
        "stack(3, 'workspace', month, tenant, 'month', month, '*', 'total', '*', '*')"
    )
    return (
        workspace_totals.selectExpr(
            "*", f"{grains_sql} AS (grain, billing_month, workspace)"
        )
        .groupBy("grain", "billing_month", "sku", "workspace")
        .agg(
            F.expr("double(sum(amount)) AS quantity"),
            F.expr("sum(events) AS n_events"),
            F.expr("count(DISTINCT if(is_active, tenant, NULL)) AS active_workspaces"),
        )
    )


def compute_month_to_date_usage(events: DataFrame) -> DataFrame:
    """Compute daily quantities with month-to-date and trailing seven-day totals, and the quantity a week earlier."""
    daily_totals = (
        get_billable_records(events, "workspace", "sku", "event_start", "quantity")
        .groupBy("workspace", "sku", parse_iso_date("event_start").alias("usage_date"))
        .agg(F.sum(to_decimal("quantity")).alias("amount"))
    )
    date_window = Window.partitionBy("workspace", "sku").orderBy(
        F.unix_date("usage_date")
    )
    month_window = Window.partitionBy(
        "workspace", "sku", iso_month("usage_date")
    ).orderBy("usage_date")
    return (
        daily_totals.withColumns(
            {
                "trailing_week": F.sum("amount").over(date_window.rangeBetween(-6, 0)),
                "week_before": F.sum("amount").over(date_window.rangeBetween(-7, -7)),
            }
        )
        .withColumn("month_to_date", F.sum("amount").over(month_window))
        .selectExpr(
            "workspace",
            "sku",
            "usage_date",
            "double(amount) AS quantity",
            *(
                f"double({name}) AS {name}"
                for name in ("month_to_date", "trailing_week", "week_before")
            ),
        )
    )


def compute_daily_storage_levels(
    samples: DataFrame,
    workspaces: Workspaces,
    days: Intervals,
    stale_after: DurationLike = "48h",
) -> DataFrame:
    """Return each workspace's last known storage level at the end of each day, flagging stale or missing samples.

    Each day's last sample is merged with a date spine and forward-filled. Only rows in the spine are returned.
    """
    effective_date = F.greatest(utc_date("sampled_at"), F.lit(days.start.date())).alias(
        "usage_date"
    )
    workspace_window = Window.partitionBy("workspace").orderBy("usage_date")
    stale_cutoff = shift_timestamp(
        utc_midnight("usage_date"), DAY - parse_interval(stale_after)
    )
    return (
        get_storage_levels(samples)
        .select(
            "workspace", effective_date, F.struct("sampled_at", "rate").alias("level")
        )
        .unionByName(build_workspace_days(workspaces, days), allowMissingColumns=True)
        .groupBy("workspace", "usage_date")
        .agg(
            F.expr("max(level) AS level"),
            F.expr("bool_or(level IS NULL) AS is_reported"),
        )
        .withColumn("level", F.last("level", ignorenulls=True).over(workspace_window))
        .filter("is_reported")
        .select(
            "workspace",
            "usage_date",
            F.expr("level.rate AS storage_gib"),
            "level.sampled_at",
        )
        .withColumn(
            "is_stale", F.isnull("sampled_at") | (F.col("sampled_at") < stale_cutoff)
        )
    )


def compute_storage_gib_hours(samples: DataFrame) -> DataFrame:
    """Compute GiB-hours per workspace and month, treating each sample's level as constant until the next sample.

    Samples are sorted within each day and the daily summaries are then sorted per workspace, so no task sorts all
    of a workspace's samples. Only the gap from a day's last sample to the next sample can cross a month boundary.
    """
    next_first_time = F.lead("first_time").over(
        Window.partitionBy("workspace").orderBy("day")
    )
    gap_end_date = utc_date(F.timestamp_micros("bridge_end"))
    months = F.sequence(
        F.trunc("day", "month"), gap_end_date, F.expr("INTERVAL 1 MONTH")
    )
    month_start, month_end = (
        F.unix_micros(utc_midnight(F.add_months("month", offset))) for offset in (0, 1)
    )
    micros_per_hour = HOUR // MICROSECOND
    return (
        _summarize_daily_samples(samples)
        .withColumn("bridge_end", F.coalesce(next_first_time, "last_time"))
        .withColumn("month", F.explode(months))
        .withColumn(
            "bridged",
            F.least("bridge_end", month_end) - F.greatest("last_time", month_start),
        )
        .withColumn("is_own_month", F.expr("month <= day"))
        .groupBy("workspace", iso_month("month").alias("billing_month"))
        .agg(
            F.expr(
                f"sum(bridged + if(is_own_month, last_time - first_time, 0)) / {micros_per_hour} AS covered_hours"
            ),
            F.expr(
                f"sum(bridged * last_rate + if(is_own_month, inner_area, 0)) / {micros_per_hour} AS gib_hours"
            ),
        )
        .filter("covered_hours > 0")
        .withColumn("mean_gib", F.expr("gib_hours / covered_hours"))
    )


def _summarize_daily_samples(samples: DataFrame) -> DataFrame:
    """Summarize the first and last sample per workspace and day, and the GiB-microseconds between them."""
    next_time = F.lead("time").over(
        Window.partitionBy("workspace", "day").orderBy("time")
    )
    return (
        get_storage_levels(samples)
        .withColumns(
            {"day": utc_date("sampled_at"), "time": F.unix_micros("sampled_at")}
        )
        .withColumn("held_for", next_time - F.col("time"))
        .groupBy("workspace", "day")
        .agg(
            F.expr("min(time) AS first_time"),
            F.expr("max(time) AS last_time"),
            F.expr("max_by(rate, time) AS last_rate"),
            sum_where("rate * held_for").alias("inner_area"),
        )
    )
