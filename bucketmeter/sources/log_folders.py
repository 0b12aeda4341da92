"""Read delivered log files from daily ``yyyy/MM/dd`` folders.

A regular file is a single delivery, and its modification time is the delivery time. A *bundle* contains multiple
deliveries: each line is prefixed with its delivery time in microseconds and a space. A bundle's modification time
and file name prefix are both a lower bound on its delivery times, in milliseconds.
"""

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketmeter.filesystem import HadoopPath
from bucketmeter.operators.intervals import filter_period
from bucketmeter.periods import TimestampLike, utc
from bucketmeter.schemas import DATE, LOG_FIELDS, TEXT, build_schema
from bucketmeter.session import create_empty_df
from bucketmeter.sources.log_lines import parse_access_logs

LOG_LINES = build_schema(line=TEXT, log_date=DATE)
# Derive the log date from the input file's folder path.
LOG_DATE_SQL = "try_cast(replace(left(substring_index(_metadata.file_path, '/', -4), 10), '/', '-') AS date) log_date"

BUNDLE_SUFFIX = ".log-bundle"
_IN_BUNDLE = f"endswith(_metadata.file_name, '{BUNDLE_SUFFIX}')"
# Expressions to encode a line for a bundle, and to extract the original line from a bundle or regular file.
TIMESTAMPED_LINE_SQL = (
    "concat_ws(' ', string(unix_micros(delivered_at)), nvl(line, '')) AS value"
)
LINE_SQL = f"if({_IN_BUNDLE}, string(substr(binary(value), instr(value, ' ') + 1)), value) AS line"


def list_day_folders(
    spark: SparkSession, root: str, first_day: date, last_day: date = date.max
) -> dict[date, str]:
    """Return existing day folder paths from ``first_day`` through ``last_day`` without listing their contents."""
    root_dir = HadoopPath(spark, root)
    min_path, max_path = (
        day.isoformat().replace("-", "/") for day in (first_day, last_day)
    )

    def list_subdirs(parent: str, digits: int) -> list[str]:
        paths = [
            parent + name
            for name in root_dir.list(parent)
            if re.fullmatch(f"[0-9]{{{digits}}}", name)
        ]
        return [
            path
            for path in paths
            if min_path[: len(path)] <= path <= max_path[: len(path)]
        ]

    days = [
        day
        for year in list_subdirs("", 4)
        for month in list_subdirs(f"{year}/", 2)
        for day in list_subdirs(f"{month}/", 2)
    ]
    return {
        log_date: f"{root_dir.path}/{day}"
        for day in days
        if (log_date := _parse_folder_date(day))
    }


def scan_log_days(
    spark: SparkSession, root: str, first_day: date, last_day: date = date.max
) -> DataFrame:
    """Read ``line`` and ``log_date`` from the folders for ``first_day`` through ``last_day``, skipping missing days."""
    paths = list(list_day_folders(spark, root, first_day, last_day).values())
    if not paths:
        return create_empty_df(spark, LOG_LINES)
    return spark.read.text(paths).select(F.expr(LINE_SQL), F.expr(LOG_DATE_SQL))


def read_period(
    spark: SparkSession,
    root: str,
    start: TimestampLike,
    end: TimestampLike,
    fields: Sequence[str] = LOG_FIELDS,
) -> DataFrame:
    """Read requests whose request time and log date both fall within the period.

    Returns the requested ``fields`` plus ``request_time`` and ``log_date``.
    """
    lines = scan_log_days(spark, root, utc(start).date(), utc(end).date())
    requests = filter_period(
        parse_access_logs(lines, [*fields, "requestdatetime"]), start, end
    )
    return requests.select(*fields, "request_time", "log_date")


def stream_log_lines(spark: SparkSession, root: str, **options: str) -> DataFrame:
    """Stream log lines as files arrive, with their ``log_file``, ``log_date`` and ``delivered_at``.

    ``options`` are passed to Spark's file source, for example ``maxBytesPerTrigger``.
    """
    if not HadoopPath(spark, root).exists():
        # A glob that matches nothing would look like a bucket with no traffic, and be billed as one.
        raise FileNotFoundError(f"the log root {root} does not exist")
    day_glob = "/".join("[0-9]" * digits for digits in (4, 2, 2))
    raw_df = spark.readStream.options(**options).text(f"{root.rstrip('/')}/{day_glob}")
    timestamp_sql = "timestamp_micros(bigint(substring_index(value, ' ', 1)))"
    return raw_df.select(
        F.expr("_metadata.file_name AS log_file"),
        F.expr(LOG_DATE_SQL),
        F.expr(
            f"if({_IN_BUNDLE}, {timestamp_sql}, _metadata.file_modification_time) AS delivered_at"
        ),
        F.expr(LINE_SQL),
    )


def delivery_watermark(logs: DataFrame) -> Column:
    """Return a per-row watermark: once a stream reaches the row, it has seen all deliveries before this time.

    This is normally ``delivered_at``. Bundles overlap in time, so their rows use the bundle's timestamp instead.
    """
    if "log_file" not in logs.columns:
        return F.col("delivered_at")
    bundle_time_sql = (
        "timestamp_millis(try_cast(substring_index(log_file, '_', 1) AS bigint))"
    )
    return F.expr(
        f"if(endswith(log_file, '{BUNDLE_SUFFIX}'), {bundle_time_sql}, delivered_at)"
    )


def _parse_folder_date(path: str) -> date | None:
    try:
        return date.fromisoformat(path.replace("/", "-"))
    except ValueError:
        return None
