"""Forecasting, segmentation and abuse detection jobs based on historical usage."""

from pyspark.sql import DataFrame, SparkSession

from bucketmeter.models import abuse, forecasts, rereads, segments
from bucketmeter.plans.defaults import START
from bucketmeter.settings import DEFAULTS, Settings
from bucketmeter.sources.tables import Tables


def storage_growth_forecast(
    spark: SparkSession, data_dir: str, target: str = "2025-05-01"
) -> DataFrame:
    """Estimate each workspace's storage trend and forecast its volume at ``target``."""
    return forecasts.storage_growth(Tables(spark, data_dir).samples, target)


def api_call_forecast(
    spark: SparkSession, data_dir: str, first_day: str = START, horizon_days: int = 7
) -> DataFrame:
    """Forecast each workspace's daily API calls from its baseline level and weekly seasonality."""
    return forecasts.api_calls(Tables(spark, data_dir).events, first_day, horizon_days)


def workspace_usage_segments(
    spark: SparkSession, data_dir: str, count: int = 5, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster workspaces by usage profile to inform pricing and support."""
    tables = Tables(spark, data_dir, settings)
    return segments.assign_segments(
        segments.build_usage_profiles(tables.logs, tables.workspaces, tables.ranges),
        count,
    )


def object_reread_prediction(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = "2025-03-20",
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Predict the probability that each stored object is read in the week after ``cutoff``."""
    tables = Tables(spark, data_dir, settings)
    return rereads.predict_rereads(
        tables.inventory, tables.logs, tables.workspaces, settings, cutoff
    )


def abusive_client_detection(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 2.5,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Profile each client's behaviour and flag scanners, scrapers and runaway jobs."""
    tables = Tables(spark, data_dir, settings)
    profiles_df = abuse.build_client_profiles(
        tables.logs, tables.workspaces, tables.ranges, settings.strict
    )
    return abuse.flag_abusive_clients(profiles_df, threshold)
