"""Export tables in the file layouts the sources read, for archiving, data sharing and replay."""

import uuid
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bucketmeter.filesystem import HadoopPath
from bucketmeter.periods import HOUR, SECOND
from bucketmeter.sources.listings import (
    ACCESS_POINT_RESPONSE,
    CSV_OPTIONS,
    LISTING_RESPONSE,
    check_listing_format,
    flatten_listing,
)
from bucketmeter.sources.log_folders import BUNDLE_SUFFIX, TIMESTAMPED_LINE_SQL

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if ``path`` already exists."""
    output_df = df.hint("rebalance", partition_by) if partition_by else df
    output_df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_log_folders(lines: DataFrame, root: str) -> None:
    """Write each ``line`` to a text file in the ``yyyy/MM/dd`` folder for its ``log_date``.

    Spark only supports ``column=value`` partition folder names, so files are staged and then moved into place.
    """
    root_dir = HadoopPath(lines.sparkSession, root)
    staging_dir = f"_incoming/{len(root_dir.list('_incoming'))}"
    rebalanced_df = lines.select("line", "log_date").hint("rebalance", "log_date")
    rebalanced_df.write.partitionBy("log_date").text(f"{root_dir.path}/{staging_dir}")
    for subdir in root_dir.list(staging_dir):
        if subdir.startswith("log_date="):
            _merge_folder(
                root_dir,
                f"{staging_dir}/{subdir}",
                subdir.removeprefix("log_date=").replace("-", "/"),
            )


def replay_log_deliveries(
    lines: DataFrame, root: str, span: timedelta = 6 * HOUR, file_lines: int = 100_000
) -> None:
    """Write logs like ``write_log_folders``, preserving each line's ``delivered_at`` for ``stream_log_lines``.

    Deliveries for the same day folder and ``span`` window are bundled into files of at most ``file_lines`` lines.
    Writing and streaming a file takes several filesystem calls, so file count must not scale with delivery count.
    """
    root_dir = HadoopPath(lines.sparkSession, root)
    staging_dir = f"_incoming/{uuid.uuid4().hex}"
    micros_sql = "unix_micros(delivered_at)"
    span_start_sql = (
        f"({micros_sql} - pmod({micros_sql}, {span // SECOND} * 1000000L)) div 1000"
    )
    timestamped_df = lines.selectExpr(
        TIMESTAMPED_LINE_SQL, f"concat(log_date, '.', {span_start_sql}) AS bundle"
    )
    writer = timestamped_df.hint("rebalance", "bundle").write.option(
        "maxRecordsPerFile", file_lines
    )
    writer.partitionBy("bundle").text(f"{root_dir.path}/{staging_dir}")
    for subdir in root_dir.list(staging_dir):
        day, _, millis = subdir.removeprefix("bundle=").partition(".")
        day_dir = day.replace("-", "/")
        for file in root_dir.data_files(f"{staging_dir}/{subdir}"):
            root_dir.set_time(f"{staging_dir}/{subdir}/{file}", int(millis))
            root_dir.make(day_dir)
            root_dir.move(
                f"{staging_dir}/{subdir}/{file}",
                f"{day_dir}/{millis}_{file}{BUNDLE_SUFFIX}",
            )


def export_access_points(pages: DataFrame, path: str) -> None:
    """Write access-point pages as JSON responses, one per line."""
    _as_responses(
        pages, ["access_point_list", "next_token"], ACCESS_POINT_RESPONSE
    ).write.json(path)


def export_listing(pages: DataFrame, path: str, file_format: str = "json") -> None:
    """Write object listing pages as JSON responses, or their objects as flat CSV or Parquet."""
    check_listing_format(file_format)
    if file_format == "parquet":
        flatten_listing(pages).write.parquet(path)
    elif file_format == "csv":
        flatten_listing(pages).write.options(**CSV_OPTIONS).csv(
            path, timestampFormat=_TIMESTAMP_FORMAT
        )
    else:
        responses = _as_responses(
            pages, ["bucket", "contents", "next_token"], LISTING_RESPONSE
        )
        responses.write.json(path, timestampFormat=_TIMESTAMP_FORMAT)


def _as_responses(
    pages: DataFrame, columns: list[str], schema: StructType
) -> DataFrame:
    return pages.select(
        *(
            F.col(name).cast(field.dataType).alias(field.name)
            for name, field in zip(columns, schema)
        )
    )


def _merge_folder(root_dir: HadoopPath, source: str, target: str) -> None:
    if root_dir.exists(target):
        for name in root_dir.list(source):
            root_dir.move(f"{source}/{name}", f"{target}/{name}")
    else:
        root_dir.make(target.rpartition("/")[0])
        root_dir.move(source, target)
