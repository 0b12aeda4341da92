"""Alerts as append-mode streaming DataFrames. Each alert is emitted once and never updated."""

import uuid
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bucketmeter.filesystem import HadoopPath
from bucketmeter.functions.times import shift_timestamp
from bucketmeter.operators.attribution import with_candidate_owner
from bucketmeter.operators.egress import NetworkRanges
from bucketmeter.operators.intervals import filter_valid_time_requests
from bucketmeter.operators.usage import aggregate_traffic
from bucketmeter.operators.workspaces import Workspaces
from bucketmeter.periods import (
    DELIVERY_GRACE_PERIOD,
    MICROSECOND,
    DurationLike,
    parse_interval,
)
from bucketmeter.schemas import LONG, TEXT, TIMESTAMP, build_schema
from bucketmeter.session import cached
from bucketmeter.streaming.runtime import StreamOptions, with_watermark, with_deadline

EGRESS_LIMIT_BYTES = 256 * 2**20

EGRESS_ALERTS = build_schema(
    workspace=TEXT,
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    requests=LONG,
    bytes=LONG,
)
MISSING_SAMPLE_ALERTS = build_schema(
    workspace=TEXT, last_heard=TIMESTAMP, alert_time=TIMESTAMP
)


def build_egress_alerts(
    logs: DataFrame,
    ranges: NetworkRanges,
    limit_bytes: int = EGRESS_LIMIT_BYTES,
    window_duration: str = "1 hour",
    slide_duration: str = "15 minutes",
    allowance: timedelta = DELIVERY_GRACE_PERIOD,
) -> DataFrame:
    """Return the sliding windows in which a top-level folder's internet egress exceeds ``limit_bytes``.

    Logs must be ordered by ``delivered_at``. Only requests delivered within the ``allowance`` grace period
    count, so a window is final that long after it ends. ``workspace`` holds the folder name, even if no
    such workspace exists.
    """
    requests = filter_valid_time_requests(
        with_candidate_owner(with_watermark(logs, "delivered_at"))
    )
    is_on_time = F.col("delivered_at").between(
        F.col("request_time"), shift_timestamp("request_time", allowance)
    )
    windowed = (
        ranges.classify(requests.filter(is_on_time))
        .filter("egress_class = 'INTERNET'")
        .withColumn("span", F.window("request_time", window_duration, slide_duration))
    )
    window_bounds = [
        F.expr("span.start AS window_start"),
        F.expr("span.end AS window_end"),
    ]
    windowed_with_deadline = with_deadline(
        windowed, "delivered_at", shift_timestamp("span.end", allowance)
    )
    return (
        aggregate_traffic(
            windowed_with_deadline, "workspace", *window_bounds, "deadline"
        )
        .filter(f"bytes > {limit_bytes}")
        .drop("deadline")
    )


def build_missing_sample_alerts(
    samples: DataFrame, inactivity_timeout: DurationLike = "36h"
) -> DataFrame:
    """Emit an alert each time a workspace publishes no samples for longer than ``inactivity_timeout``.

    The stream must be in publish order. Each workspace's messages are grouped into session windows with that
    gap. A session is emitted once messages from any workspace advance the watermark past its end.

    Watermarks have millisecond precision, so timestamps are scaled by 1000 to compare gaps with
    microsecond precision.
    """
    gap = parse_interval(inactivity_timeout)
    scaled_samples = samples.withColumn(
        "tick", F.timestamp_millis(F.unix_micros("published_at"))
    )
    return (
        with_watermark(scaled_samples, "tick")
        .groupBy(
            "workspace", F.session_window("tick", f"{gap // MICROSECOND} milliseconds")
        )
        .agg(F.expr("max(published_at) AS last_heard"))
        .select(
            "workspace",
            "last_heard",
            shift_timestamp("last_heard", gap).alias("alert_time"),
        )
    )


def write_alerts(
    alerts: DataFrame, path: str, options: StreamOptions
) -> StreamingQuery:
    """Append alerts to Parquet at ``path`` with exactly-once semantics."""
    writer = alerts.writeStream.format("parquet").option("path", path)
    return options.start_with_end(alerts.sparkSession, writer, "alerts")


def write_workspace_alerts(
    alerts: DataFrame,
    discover_workspaces: Callable[[], Workspaces],
    path: str,
    options: StreamOptions,
) -> StreamingQuery:
    """Like ``write_alerts``, but only for current workspaces. Each ``batch`` partition is committed atomically."""
    output_dir = HadoopPath(alerts.sparkSession, path)
    output_dir.make()

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        staging_dir = f"_draft-{uuid.uuid4().hex}"
        partition_dir = f"batch={batch_id}"
        with cached(batch_df):
            # count() evaluates the whole batch, which Spark requires to commit its state.
            if batch_df.count() and not output_dir.exists(partition_dir):
                discover_workspaces().keep(batch_df).write.parquet(
                    f"{output_dir.path}/{staging_dir}"
                )
                output_dir.move(staging_dir, partition_dir)

    return options.start_with_end(
        alerts.sparkSession, alerts.writeStream.foreachBatch(write_batch), "alerts"
    )
