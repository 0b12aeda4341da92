"""Jobs that parse and clean access logs and measure their completeness and timeliness."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from bucketmeter.operators.intervals import with_request_time
from bucketmeter.periods import Intervals
from bucketmeter.plans.defaults import END, START
from bucketmeter.reports import delivery
from bucketmeter.schemas import LOG_FIELDS
from bucketmeter.session import new_scratch_path
from bucketmeter.settings import DEFAULTS, Settings
from bucketmeter.sinks.exports import write_table
from bucketmeter.sources import log_lines
from bucketmeter.sources.tables import Tables


def parse_access_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw log lines into typed fields and a request time, flagging malformed lines."""
    parsed_df = log_lines.parse_access_logs(Tables(spark, data_dir).read("raw_logs"))
    return with_request_time(parsed_df).select(
        *LOG_FIELDS, "request_time", "log_date", "is_valid"
    )


def deduplicate_access_logs(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate the log table and write it to the new path ``target``, partitioned by date."""
    deduplicated_df = delivery.deduplicate(Tables(spark, data_dir).logs)
    return write_table(
        deduplicated_df,
        target or new_scratch_path(spark, "clean-logs"),
        partition_by="log_date",
    ).select(
        "requestid",
        "operation",
        "key",
        "requestdatetime",
        "bytessent",
        "log_date",
        "delivered_at",
        "copies",
    )


def log_quality_by_day(
    spark: SparkSession, data_dir: str, quarantine: str | None = None
) -> DataFrame:
    """Write invalid lines to the new directory ``quarantine`` and count data quality issues per date partition."""
    raw_logs_df = Tables(spark, data_dir).read("raw_logs")
    invalid_df = write_table(
        delivery.find_invalid_lines(raw_logs_df),
        quarantine or new_scratch_path(spark, "quarantine"),
    )
    return delivery.summarize_daily_quality(raw_logs_df, invalid_df)


def log_silences(
    spark: SparkSession, data_dir: str, longer_than: str = "30m"
) -> DataFrame:
    """Find gaps in each bucket's logs, which may indicate lost logs and unbilled usage."""
    return delivery.find_log_gaps(Tables(spark, data_dir).logs, longer_than)


def interval_completeness(
    spark: SparkSession,
    data_dir: str,
    interval: str = "5h",
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report each interval's due time, log completeness at that time, and delivery lag."""
    return delivery.compute_interval_completeness(
        Tables(spark, data_dir).logs, interval, settings
    )


def late_log_shortfall(
    spark: SparkSession,
    data_dir: str,
    start: str = START,
    end: str = END,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find the workspace-days that on-time billing undercounts because of late-arriving logs."""
    tables = Tables(spark, data_dir, settings)
    return delivery.compute_late_log_shortfall(
        tables.logs, tables.workspaces, Intervals.between(start, end), settings
    )


def delivery_allowance_tradeoff(
    spark: SparkSession,
    data_dir: str,
    allowance_hours: Sequence[int] = (0, 1, 2, 3, 6, 12, 24, 48, 96),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare how much usage daily billing would miss under each delivery grace period."""
    tables = Tables(spark, data_dir, settings)
    return delivery.compare_grace_periods(
        tables.logs, tables.workspaces, allowance_hours
    )
