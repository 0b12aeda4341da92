"""Per-workspace forecasts. Both models have closed-form solutions, so one aggregation fits all workspaces."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bucketmeter.functions.records import is_calls_event, is_daily
from bucketmeter.functions.times import parse_iso_date
from bucketmeter.operators.replays import get_billable_records
from bucketmeter.periods import DAY, MICROSECOND, TimestampLike, epoch_micros, utc
from bucketmeter.reports.statements import get_storage_levels

_MIN_SAMPLES = 3
_FLAT_SLOPE = 1e-9

_HALF_LIFE_DAYS = 7
# Smoothing prior: the number of pseudo-observations of average traffic added to each weekday.
_PRIOR_DAYS = 1
_SPIKE_FACTOR = 3


def storage_growth(samples: DataFrame, target_time: TimestampLike) -> DataFrame:
    """Fit a least-squares storage trend per workspace and forecast the volume at ``target_time``, floored at zero."""
    # Time is measured relative to the target time, so the intercept is the forecast.
    days_from_target = (F.unix_micros("sampled_at") - epoch_micros(target_time)) / (
        DAY // MICROSECOND
    )
    return (
        get_storage_levels(samples)
        .withColumn("days", days_from_target)
        .groupBy("workspace")
        .agg(
            F.expr("count(*) AS n_samples"),
            F.expr("regr_slope(rate, days) AS slope"),
            F.expr("regr_intercept(rate, days) AS intercept"),
        )
        .filter(f"n_samples >= {_MIN_SAMPLES}")
        .selectExpr(
            "workspace",
            "n_samples",
            f"if(abs(slope) >= {_FLAT_SLOPE}, slope, 0D) AS gib_per_day",
            "greatest(intercept, 0D) AS forecast_gib",
        )
    )


def api_calls(
    events: DataFrame, first_day: TimestampLike, horizon_days: int = 7
) -> DataFrame:
    """Forecast each workspace's daily calls starting at ``first_day``, training only on earlier days.

    The forecast is a level times a weekday seasonal factor. Each factor is that weekday's calls relative to the
    workspace mean, shrunk towards 1 when there are few observations. The level is an exponentially weighted mean.
    Isolated spikes are clipped before either is fitted, and missing days are treated as unknown, not zero.

    ``mean_calls`` and, for days already billed, ``actual_calls`` are included for comparison.
    """
    cutoff = f"DATE '{utc(first_day).date()}'"
    daily_calls = (
        get_billable_records(
            events.filter(is_calls_event()),
            "workspace",
            "event_start",
            "event_end",
            "quantity",
        )
        .filter(is_daily())
        .select(
            "workspace", parse_iso_date("event_start").alias("usage_date"), "quantity"
        )
    )
    history = daily_calls.withColumn(
        "age", F.expr(f"datediff({cutoff}, usage_date)")
    ).filter("age > 0")
    return (
        _fit_weekly_seasonality(history)
        .withColumn(
            "usage_date",
            F.expr(
                f"explode(sequence({cutoff}, date_add({cutoff}, {horizon_days - 1})))"
            ),
        )
        .join(
            daily_calls.filter(f"usage_date >= {cutoff}"),
            ["workspace", "usage_date"],
            "left",
        )
        .selectExpr(
            "workspace",
            "usage_date",
            "greatest(coalesce(level, mean_calls) * coalesce(factors[dayofweek(usage_date)], 1), 0) AS predicted_calls",
            "mean_calls",
            "quantity AS actual_calls",
        )
    )


def _fit_weekly_seasonality(history: DataFrame) -> DataFrame:
    """Return each workspace's ``mean_calls``, current ``level`` and seasonal ``factors`` for the observed weekdays."""
    workspace_window = Window.partitionBy("workspace")
    weekday_window = Window.partitionBy("workspace", "weekday")
    baseline = F.greatest(
        F.median("quantity").over(weekday_window),
        F.avg("quantity").over(workspace_window),
    )
    weekday_stats = (
        history.withColumns(
            {
                "weekday": F.dayofweek("usage_date"),
                "weight": 0.5 ** (F.col("age") / _HALF_LIFE_DAYS),
            }
        )
        .withColumn("clipped", F.least("quantity", _SPIKE_FACTOR * baseline))
        .withColumn("overall", F.avg("clipped").over(workspace_window))
        .groupBy("workspace", "weekday")
        .agg(
            F.expr("count(*) AS days"),
            F.expr("sum(quantity) AS calls"),
            F.expr("sum(weight) AS weight"),
            F.expr("sum(weight * clipped) AS weighted_calls"),
            F.expr("sum(coalesce(try_divide(clipped, overall), 1)) AS relative_calls"),
        )
        .withColumn(
            "factor",
            F.expr(f"(relative_calls + {_PRIOR_DAYS}) / (days + {_PRIOR_DAYS})"),
        )
    )
    return weekday_stats.groupBy("workspace").agg(
        F.expr("sum(calls) / sum(days) AS mean_calls"),
        F.expr("try_divide(sum(weighted_calls), sum(weight * factor)) AS level"),
        F.expr("map_from_entries(collect_list(struct(weekday, factor))) AS factors"),
    )
