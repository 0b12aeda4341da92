"""Reports on log completeness, delivery latency and data quality, and their impact on billed usage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bucketmeter.functions.addresses import is_address
from bucketmeter.functions.quantities import sum_where
from bucketmeter.functions.requests import is_direct_request
from bucketmeter.functions.times import (
    interval_floor,
    parse_log_time,
    shift_timestamp,
    utc_date,
)
from bucketmeter.operators.attribution import aggregate_calls, with_candidate_owner
from bucketmeter.operators.intervals import (
    assign_intervals,
    filter_valid_time_requests,
    with_due_time,
    with_interval_end,
)
from bucketmeter.operators.workspaces import Workspaces
from bucketmeter.periods import (
    DAY,
    HOUR,
    MICROSECOND,
    SECOND,
    Intervals,
    DurationLike,
    parse_interval,
)
from bucketmeter.schemas import LOG_FIELDS
from bucketmeter.settings import DEFAULTS, Settings
from bucketmeter.sources.log_lines import as_integer, tokenize

DEFECT_TYPES = ("malformed", "unreadable_time", "bad_bytes", "bad_address")


def compute_late_log_shortfall(
    logs: DataFrame, workspaces: Workspaces, days: Intervals, settings: Settings
) -> DataFrame:
    """Return total and late usage for workspace-days that need rebilling because logs arrived after the due time."""
    group_cols = [
        utc_date("interval_start").alias("usage_date"),
        F.expr("delivered_at > due_time AS is_late"),
    ]
    interval_logs = with_due_time(
        assign_intervals(logs, days, settings.strict), settings.allowance
    )
    return (
        aggregate_calls(
            interval_logs,
            workspaces,
            [*group_cols, is_direct_request().alias("is_direct")],
            settings.strict,
        )
        .groupBy("workspace", "usage_date")
        .agg(
            sum_where("calls").alias("calls"),
            sum_where("calls", "is_late").alias("late_calls"),
            sum_where("bytes", "match_kind = 'key' AND is_direct").alias(
                "transfer_bytes"
            ),
            sum_where("bytes", "match_kind = 'key' AND is_direct AND is_late").alias(
                "late_bytes"
            ),
        )
        .filter("late_calls > 0")
    )


def compare_grace_periods(
    logs: DataFrame, workspaces: Workspaces, grace_period_hours: Sequence[int]
) -> DataFrame:
    """Compute the usage that daily billing would miss under each candidate grace period.

    Logs are pre-aggregated by workspace and required grace period, rounded up to whole hours.
    """
    earliest_run = shift_timestamp(interval_floor("request_time", DAY), DAY + SECOND)
    hours_needed = F.ceil(
        (F.unix_micros("delivered_at") - F.unix_micros(earliest_run))
        / (HOUR // MICROSECOND)
    )
    grace_period_col = F.explode(F.lit(sorted(set(grace_period_hours)))).alias(
        "allowance_hours"
    )
    is_missed = "hours_needed > allowance_hours"
    return (
        filter_valid_time_requests(with_candidate_owner(logs))
        .groupBy("workspace", F.greatest(hours_needed, F.lit(0)).alias("hours_needed"))
        .agg(
            F.expr("count(*) AS requests"),
            sum_where("bytessent", is_direct_request()).alias("bytes"),
        )
        .transform(workspaces.keep)
        .select("*", grace_period_col)
        .unionByName(
            logs.sparkSession.range(1, numPartitions=1).select(grace_period_col),
            allowMissingColumns=True,
        )
        .groupBy("allowance_hours")
        .agg(
            sum_where("requests", is_missed).alias("missed_requests"),
            sum_where("bytes", is_missed).alias("missed_bytes"),
            F.expr(
                f"count(DISTINCT if({is_missed}, workspace, NULL)) AS affected_workspaces"
            ),
            (
                sum_where("requests", is_missed) / F.expr("coalesce(sum(requests), 1)")
            ).alias("missed_share"),
        )
    )


def compute_interval_completeness(
    logs: DataFrame, interval: DurationLike, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute on-time delivery counts and exact delivery lag quantiles for each interval.

    Quantiles are computed from a histogram with one-second bins, whose size does not grow with request volume.
    """
    duration = parse_interval(interval)
    interval_logs = filter_valid_time_requests(logs).withColumn(
        "interval_start", interval_floor("request_time", duration)
    )
    interval_cols = ["interval_start", "interval_end", "due_time"]
    histogram = (
        with_due_time(with_interval_end(interval_logs, duration), settings.allowance)
        .groupBy(
            *interval_cols,
            F.expr("unix_seconds(delivered_at) - unix_seconds(request_time) AS lag"),
        )
        .agg(
            F.expr("count(*) AS n"),
            F.expr("count_if(delivered_at <= due_time) AS n_on_time"),
        )
    )
    window = Window.partitionBy(*interval_cols)
    return (
        histogram.withColumns(
            {
                "reached": F.sum("n").over(window.orderBy("lag")),
                "n_all": F.sum("n").over(window),
            }
        )
        .groupBy(*interval_cols)
        .agg(
            F.expr("sum(n) AS requests"),
            F.expr("sum(n_on_time) AS on_time"),
            F.expr("min(if(2 * reached >= n_all, lag, NULL)) AS median_lag"),
            F.expr("min(if(100 * reached >= 99 * n_all, lag, NULL)) AS p99_lag"),
            F.expr("max(lag) AS max_lag"),
        )
    )


def find_log_gaps(logs: DataFrame, gap_threshold: DurationLike = "30m") -> DataFrame:
    """Find gaps longer than ``gap_threshold`` in each bucket's logs.

    Such a gap cannot fit in a time slot of that length, so only each slot's first and last timestamps are sorted.
    """
    threshold = parse_interval(gap_threshold)
    return (
        filter_valid_time_requests(logs.filter("bucket IS NOT NULL"))
        .groupBy("bucket", interval_floor("request_time", threshold).alias("slot"))
        .agg(
            F.expr("min(request_time) AS first_seen"),
            F.expr("max(request_time) AS last_seen"),
        )
        .withColumn(
            "next_seen",
            F.lead("first_seen").over(Window.partitionBy("bucket").orderBy("slot")),
        )
        .selectExpr(
            "bucket",
            "last_seen",
            "next_seen",
            "unix_seconds(next_seen) - unix_seconds(last_seen) AS silent_seconds",
        )
        .filter(f"silent_seconds > {threshold // SECOND}")
    )


def deduplicate(logs: DataFrame) -> DataFrame:
    """Deduplicate log records, keeping the earliest delivery and counting occurrences in ``copies``.

    Rows whose log fields are all null (malformed lines) are dropped. Delivery time and log date are packed into
    one number, because ``min`` over a struct would force a sort aggregate of all logs instead of a hash aggregate.
    """
    day_radix, base_date = 10**7, "DATE '0001-01-01'"
    packed_delivery = f"CAST(unix_micros(delivered_at) AS decimal(19)) * {day_radix} + datediff(log_date, {base_date})"
    return (
        logs.dropna("all", subset=list(LOG_FIELDS))
        .groupBy(F.struct(*LOG_FIELDS).alias("record"))
        .agg(
            F.expr(f"min({packed_delivery}) AS earliest"), F.expr("count(*) AS copies")
        )
        .withColumn("day", F.expr(f"int(pmod(earliest, {day_radix}))"))
        .selectExpr(
            "record.*",
            f"date_add({base_date}, day) AS log_date",
            f"timestamp_micros((earliest - day) div {day_radix}) AS delivered_at",
            "copies",
        )
    )


def find_invalid_lines(raw_logs: DataFrame) -> DataFrame:
    """Return lines that cannot be fully billed, with the first matching entry in ``DEFECT_TYPES`` as ``reason``."""
    reason = (
        F.when(F.expr("NOT is_valid"), "malformed")
        .when(parse_log_time("requestdatetime").isNull(), "unreadable_time")
        .when(
            F.expr("bytessent != '-'") & as_integer("bytessent").isNull(), "bad_bytes"
        )
        .when(is_direct_request() & ~is_address("remoteip"), "bad_address")
    )
    tokens = tokenize(raw_logs, ["requestdatetime", "remoteip", "bytessent"])
    return tokens.select(*raw_logs.columns, reason.alias("reason")).filter(
        "reason IS NOT NULL"
    )


def summarize_daily_quality(raw_logs: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Count files, lines, duplicate lines and the defects in ``quarantine`` for each log date.

    Lines are compared by SHA-256 hash to avoid shuffling the full log text.
    """
    hashes_and_files = raw_logs.selectExpr(
        "log_date", "stack(2, true, unhex(sha2(line, 256)), false, binary(log_file))"
    )
    daily_counts = (
        hashes_and_files.toDF("log_date", "is_line", "text")
        .groupBy("log_date", "is_line", "text")
        .agg(F.expr("count(*) AS copies"))
        .groupBy("log_date")
        .agg(
            F.expr("count_if(NOT is_line) AS n_files"),
            F.expr("count_if(is_line) AS n_texts"),
            sum_where("copies", "is_line").alias("n_lines"),
        )
    )
    defect_counts = quarantine.groupBy("log_date").agg(
        *(F.expr(f"count_if(reason = '{d}') AS {d}") for d in DEFECT_TYPES)
    )
    return (
        daily_counts.join(defect_counts, "log_date", "left")
        .fillna(0, list(DEFECT_TYPES))
        .selectExpr(
            "log_date",
            "n_files",
            "n_lines",
            "n_lines - n_texts AS repeated_lines",
            *DEFECT_TYPES,
            f"n_lines - {' - '.join(DEFECT_TYPES)} AS sound",
        )
    )
