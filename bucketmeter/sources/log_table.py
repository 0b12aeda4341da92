"""Register log folders in the SQL catalog, either as a view over the raw files or as a Parquet copy."""

import re
import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bucketmeter.filesystem import HadoopPath
from bucketmeter.functions.times import log_time_sql
from bucketmeter.schemas import LOG_TABLE
from bucketmeter.sources.log_folders import LINE_SQL, LOG_DATE_SQL, scan_log_days
from bucketmeter.sources.log_lines import parse_access_logs, build_parse_query

# Default start date for the Parquet copy. Earlier folders are excluded.
FIRST_LOG_DAY = date(2025, 1, 1)


def register_log_table(
    spark: SparkSession,
    name: str,
    root: str,
    location: str,
    first_day: date = FIRST_LOG_DAY,
) -> bool:
    """Parse the folders under ``root`` into a Parquet table under ``location``, partitioned by ``log_date``.

    Each line produces a row, with null fields if it is malformed. An existing table is left untouched, and a
    completed copy missing from the catalog (e.g. in a new session) is registered without being rewritten.
    Each attempt writes to its own folder, so an interrupted attempt does not block a retry.

    Returns:
        True if the table was newly registered, False if it already existed.
    """
    table = _quote_identifier(name)
    if spark.catalog.tableExists(table):
        return False
    table_dir = HadoopPath(spark, location)
    completed_attempts = [
        attempt
        for attempt in table_dir.list()
        if table_dir.exists(f"{attempt}/_SUCCESS")
    ]
    path = f"{table_dir.path}/{completed_attempts[0] if completed_attempts else uuid.uuid4().hex}"
    if not completed_attempts:
        parsed_df = parse_access_logs(scan_log_days(spark, root, first_day)).select(
            *LOG_TABLE.names
        )
        # Each input file covers a single day, so partitioning the output by day needs no shuffle.
        parsed_df.write.parquet(path, partitionBy="log_date")
    spark.sql(f"""
        CREATE TABLE {table} ({LOG_TABLE.toDDL()})
        USING parquet PARTITIONED BY (log_date) LOCATION {_quote_literal(path)}
    """)
    spark.catalog.recoverPartitions(table)
    return True


def summarize_log_table(spark: SparkSession, name: str) -> DataFrame:
    """Return daily totals of rows, malformed rows, rows with valid timestamps, distinct requests and bytes sent."""
    return spark.sql(f"""
        SELECT log_date,
               count(*) AS n_rows,
               count_if(bucket_owner IS NULL) AS malformed_rows,
               count({log_time_sql("requestdatetime")}) AS timed_rows,
               count(DISTINCT requestid) AS distinct_requests,
               coalesce(sum(bytessent), 0) AS bytes_sent
        FROM {_quote_identifier(name)}
        GROUP BY log_date
    """)


def summarize_operations(spark: SparkSession, name: str) -> DataFrame:
    """Return row count, access-point row count, bytes sent and maximum object size per day and operation."""
    return spark.sql(f"""
        SELECT log_date,
               coalesce(operation, '-') AS operation,
               count(*) AS n_rows,
               count_if(accesspointarn != '-') AS with_access_point,
               coalesce(sum(bytessent), 0) AS bytes_sent,
               max(objectsize) AS largest_object
        FROM {_quote_identifier(name)}
        GROUP BY ALL
    """)


def create_log_view(
    spark: SparkSession, name: str, root: str, first_day: date = date.min
) -> None:
    """Create a catalog view of the typed fields and ``log_date`` for the logs under ``root``, if it does not exist.

    No data is copied. Each query re-lists the folders to pick up new days and late-arriving files, and a filter on
    ``log_date`` prunes files from other days. Folders before ``first_day`` are excluded.
    """
    table = _quote_identifier(name)
    root = HadoopPath(spark, root).qualified()
    depth = len(re.findall("[^/]+", root))
    lines_query = f"""
        SELECT {LINE_SQL}, {LOG_DATE_SQL}
        FROM text.`{root.replace("`", "``")}` WITH (recursiveFileLookup = 'true')
        WHERE _metadata.file_path RLIKE '^([^/]+/+){{{depth}}}[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}/[^/]+$'
    """
    source = f"{root} from {first_day}"
    if not spark.catalog.tableExists(table):
        view_query = build_parse_query(
            f"SELECT * FROM ({lines_query}) WHERE log_date >= DATE '{first_day}'",
            ["log_date"],
        )
        spark.sql(
            f"CREATE VIEW {table} TBLPROPERTIES (log_source = {_quote_literal(source)}) AS {view_query}"
        )
    if (
        spark.sql(f"SHOW TBLPROPERTIES {table} ('log_source')").first()["value"]
        != source
    ):
        raise ValueError(
            f"the table {name} exists, but not over the log folders at {source}"
        )


def _quote_identifier(name: str) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
