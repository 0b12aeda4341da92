"""Data quality checks on published events: gaps, double billing, usage spikes and reconciliation with the logs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bucketmeter.functions.quantities import to_decimal, sum_where
from bucketmeter.functions.records import is_calls_event, is_daily
from bucketmeter.functions.times import parse_iso_date, parse_iso_timestamp
from bucketmeter.operators.replays import EVENT_VALUE_COLUMNS, get_billable_records
from bucketmeter.periods import Intervals
from bucketmeter.session import materialize


def find_ledger_gaps(events: DataFrame) -> DataFrame:
    """Find date ranges between a workspace's billed days that have no daily API calls event."""
    billed_days = events.filter(is_calls_event() & is_daily()).select(
        "workspace", parse_iso_date("event_start").alias("day")
    )
    return (
        billed_days.distinct()
        .withColumn(
            "next_day",
            F.lead("day").over(Window.partitionBy("workspace").orderBy("day")),
        )
        .selectExpr(
            "workspace",
            "date_add(day, 1) AS first_day",
            "date_sub(next_day, 1) AS last_day",
            "datediff(next_day, day) - 1L AS missing_days",
        )
        .filter("missing_days > 0")
    )


def find_overlapping_periods(events: DataFrame) -> DataFrame:
    """Find pairs of distinct, overlapping periods for the same workspace and SKU; period ``a`` starts first.

    Two periods overlap if the later one starts inside the earlier one. This is a binned range join with
    power-of-two bin sizes (scales) derived from the period lengths. Each period is assigned to one or two bins
    at its own scale, and each start time is looked up at every scale, so only nearby periods are compared.
    """
    periods = materialize(
        events.select("workspace", "sku", "event_start", "event_end")
        .distinct()
        .withColumns(
            {
                bound: F.unix_micros(parse_iso_timestamp(f"event_{bound}"))
                for bound in ("start", "end")
            }
        )
        .selectExpr(
            "workspace", "sku", "struct(start, end, event_start, event_end) AS period"
        )
        .withColumn("scale", F.expr("length(bin(period.end - period.start))"))
    ).filter("period.start < period.end")
    scales = F.lit(periods.agg(F.collect_set("scale")).first()[0]).cast("array<int>")
    earlier = periods.withColumnRenamed("period", "a").withColumn(
        "cell",
        F.expr(
            "explode(sequence(shiftright(a.start, scale), shiftright(a.end - 1, scale)))"
        ),
    )
    later = (
        periods.withColumnRenamed("period", "b")
        .withColumn("scale", F.explode(scales))
        .withColumn("cell", F.expr("shiftright(b.start, scale)"))
    )
    return (
        earlier.join(later, ["workspace", "sku", "scale", "cell"])
        .filter("a < b AND b.start < a.end")
        .selectExpr(
            "workspace",
            "sku",
            "a.event_start AS a_start",
            "a.event_end AS a_end",
            "b.event_start AS b_start",
            "b.event_end AS b_end",
            "(least(a.end, b.end) - b.start) div 1000000 AS overlap_seconds",
            "a.start = b.start AS same_uuid",
        )
    )


def reconcile(events: DataFrame, metered: DataFrame, days: Intervals) -> DataFrame:
    """Reconcile the billable daily events in ``days`` against the ``metered`` events for those days, by event ID."""
    events_in_range = events.filter(
        f"event_start >= '{days.start.date()}' AND event_start < '{days.end.date()}'"
    )
    published = get_billable_records(events_in_range, *EVENT_VALUE_COLUMNS).filter(
        is_daily()
    )
    join_keys = ["workspace", "sku", "uuid"]
    joined = published.select(
        *join_keys, to_decimal("quantity").alias("published")
    ).join(
        metered.select(*join_keys, to_decimal("quantity").alias("metered")),
        join_keys,
        "full",
    )
    return joined.groupBy("workspace", "sku").agg(
        F.expr("count_if(published = metered) AS agreeing"),
        F.expr("count_if(published != metered) AS differing"),
        F.expr("count_if(metered IS NULL) AS only_published"),
        F.expr("count_if(published IS NULL) AS only_metered"),
        sum_where("published").cast("double").alias("published_quantity"),
        sum_where("metered").cast("double").alias("metered_quantity"),
    )


def detect_usage_spikes(
    events: DataFrame, factor: float = 4.0, lookback_days: int = 14, min_days: int = 7
) -> DataFrame:
    """Return daily events above ``factor`` times the trailing median, requiring at least ``min_days`` of history."""
    lookback_window = (
        Window.partitionBy("workspace", "sku")
        .orderBy(F.unix_date("usage_date"))
        .rangeBetween(-lookback_days, -1)
    )
    return (
        get_billable_records(events, *EVENT_VALUE_COLUMNS)
        .filter(is_daily())
        .select(
            "workspace",
            "sku",
            parse_iso_date("event_start").alias("usage_date"),
            "quantity",
        )
        .withColumn(
            "history", F.sort_array(F.collect_list("quantity").over(lookback_window))
        )
        .selectExpr(
            "* EXCEPT (history)",
            "get(history, int((size(history) - 1) div 2)) AS baseline",
            "bigint(size(history)) AS history_days",
        )
        .filter(
            f"history_days >= {min_days} AND baseline > 0 AND quantity > {factor} * baseline"
        )
        .withColumn("ratio", F.expr("quantity / baseline"))
    )
