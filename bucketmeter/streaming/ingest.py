"""Incrementally ingest raw access logs into the parsed log table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bucketmeter.functions.quantities import sum_where
from bucketmeter.operators.intervals import with_request_time
from bucketmeter.schemas import INGESTED_LOGS, RAW_LOGS
from bucketmeter.sources.log_lines import parse_access_logs
from bucketmeter.streaming.runtime import StreamOptions


def stream_log_ingest(
    raw_logs: DataFrame, path: str, options: StreamOptions
) -> StreamingQuery:
    """Parse and append valid lines to the log table, and quarantine malformed lines unchanged.

    The outputs are the ``is_valid=true`` and ``is_valid=false`` partitions of one file sink, each subpartitioned by
    day. Each line is therefore read once, and a single commit log guarantees exactly-once output. Rows retain their
    delivery time, and any batch or streaming job can use ``path`` as its ``access_logs`` table.
    """
    parsed_logs = parse_access_logs(raw_logs.withColumn("original", F.col("line")))
    output_df = parsed_logs.withColumn(
        "line", F.expr("if(is_valid, NULL, original)")
    ).select(*INGESTED_LOGS.names)
    writer = (
        output_df.writeStream.format("parquet")
        .partitionBy("is_valid", "log_date")
        .option("path", path)
    )
    return options.start(raw_logs.sparkSession, writer, "ingest")


def read_ingested_stream(spark: SparkSession, path: str) -> DataFrame:
    """Read the valid parsed rows as a stream. Ingest commits are consumed whole, preserving delivery order."""
    return spark.readStream.schema(INGESTED_LOGS).parquet(path).filter("is_valid")


def read_quarantined_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the malformed lines with their source file metadata."""
    return (
        spark.read.schema(INGESTED_LOGS)
        .parquet(path)
        .filter("NOT is_valid")
        .select(*RAW_LOGS.names)
    )


def summarize_daily_ingest(spark: SparkSession, path: str) -> DataFrame:
    """Summarize valid and quarantined rows per ``log_date`` for reconciliation against the delivered logs."""
    return (
        with_request_time(spark.read.schema(INGESTED_LOGS).parquet(path))
        .groupBy("log_date")
        .agg(
            F.expr("count_if(is_valid) AS stored_rows"),
            F.expr("count_if(NOT is_valid) AS quarantined_rows"),
            sum_where("bytessent").alias("bytes_sent"),
            F.expr("min(request_time) AS first_time"),
            F.expr("max(request_time) AS last_time"),
        )
    )
