"""Helpers for starting streaming queries and closing windows with event-time watermarks."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from bucketmeter.filesystem import HadoopPath
from bucketmeter.functions.times import timestamp_literal
from bucketmeter.periods import TimestampLike, epoch_micros, utc

_QUERY_START_LOCK = Lock()
_WATERMARK_LAG = timedelta(milliseconds=1)


@dataclass(frozen=True)
class StreamOptions:
    """Runtime options for a streaming job.

    Attributes:
        checkpoint: Shared directory for the job's offsets and state. Reuse it to resume the job.
        once: Process the available data and stop instead of running continuously.
        every: Processing-time trigger interval for a long-running job.
        state_partitions: Number of state store partitions, fixed on the first run. Defaults to the session's
            shuffle partition count, which adaptive query execution cannot coalesce in a stream.
        batch_bytes: Maximum input bytes per micro-batch, so that a backlog is processed incrementally.
        until: End-of-input time up to which the data is complete. Requires ``once``. Everything due by then
            is published, even if no later row has advanced the watermark.
    """

    checkpoint: str
    once: bool = False
    every: str = "1 minute"
    state_partitions: int | None = None
    batch_bytes: int | None = None
    until: TimestampLike | None = None

    def __post_init__(self) -> None:
        if self.until and not self.once:
            raise ValueError("only a single run can have an end of input")

    @property
    def source_options(self) -> dict[str, str]:
        """File source options. ``maxFileAge`` is raised so Spark does not skip files with old modification times."""
        return {"maxFileAge": "36500d"} | (
            {"maxBytesPerTrigger": str(self.batch_bytes)} if self.batch_bytes else {}
        )

    def start(
        self,
        spark: SparkSession,
        writer: DataStreamWriter,
        name: str,
        at_end: Callable[[datetime], None] | None = None,
    ) -> StreamingQuery:
        """Start a streaming query, using the checkpoint subdirectory ``name``.

        If both ``until`` and ``at_end`` are set, wait for the query to finish, then call ``at_end`` with that time.
        """
        trigger = (
            {"availableNow": True} if self.once else {"processingTime": self.every}
        )
        # Merge sessions locally first to avoid shuffling all of a hot key's rows to one task.
        conf_overrides = {
            "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
        }
        if self.state_partitions:
            conf_overrides["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        with _override_session_conf(spark, conf_overrides):
            query = writer.trigger(**trigger).start(
                checkpointLocation=f"{self.checkpoint}/{name}"
            )
        if self.until and at_end:
            query.awaitTermination()
            at_end(utc(self.until))
        return query

    def with_end(self, stream: DataFrame, event_time_column: str) -> DataFrame:
        """Union the stream with the end-of-input heartbeats that ``start_with_end`` uses to advance the watermark."""
        heartbeat_dir = self._ends(stream.sparkSession)
        heartbeat_dir.make()
        raw_heartbeats = stream.sparkSession.readStream.options(
            **self.source_options
        ).text(heartbeat_dir.path)
        heartbeats = raw_heartbeats.selectExpr(
            f"timestamp_micros(bigint(value)) AS {event_time_column}"
        )
        return stream.unionByName(heartbeats, allowMissingColumns=True)

    def start_with_end(
        self, spark: SparkSession, writer: DataStreamWriter, name: str
    ) -> StreamingQuery:
        """Like ``start``, then advance the watermark to ``until`` if set. The input must come from ``with_end``."""

        def close_windows(end_time: datetime) -> None:
            self._ends(spark).write_text(
                uuid.uuid4().hex, str(epoch_micros(end_time + _WATERMARK_LAG))
            )
            self.start(spark, writer, name).awaitTermination()

        return self.start(spark, writer, name, close_windows)

    def _ends(self, spark: SparkSession) -> HadoopPath:
        return HadoopPath(spark, f"{self.checkpoint}/ends-of-input")


@contextmanager
def _override_session_conf(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily override the session config. Queries copy it at startup, so they retain the overrides."""
    with _QUERY_START_LOCK:
        original_conf = {key: spark.conf.get(key) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_conf.items():
                spark.conf.set(key, value)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and propagate its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def with_watermark(stream: DataFrame, event_time_column: str) -> DataFrame:
    """Set a watermark on a stream ordered by ``event_time_column``.

    The watermark lags by one millisecond because more rows with the same timestamp may arrive. Observing the
    column as a metric also blocks predicate pushdown past the watermark, so filtered-out rows still advance it.
    """
    return stream.withWatermark(event_time_column, "1 millisecond").observe(
        "clock", F.max(event_time_column).alias(event_time_column)
    )


def with_deadline(df: DataFrame, event_time_column: str, deadline: Column) -> DataFrame:
    """Add a ``deadline`` column. Groups keyed by it are emitted and evicted once the watermark passes it.

    Billing windows close on log delivery time rather than request time, so a standard event-time window does
    not fit. Copying the metadata of ``event_time_column`` makes Spark apply its watermark to the new column.
    """
    return df.select(
        "*", deadline.alias("deadline", metadata=df.schema[event_time_column].metadata)
    )


def create_heartbeat(
    spark: SparkSession,
    schema: StructType,
    event_time_column: str,
    timestamp: TimestampLike,
) -> DataFrame:
    """Create a heartbeat row signaling that all data before ``timestamp`` has arrived.

    All columns except ``event_time_column`` are null. Append it to an idle stream to close windows.
    """
    columns = [
        (
            timestamp_literal(timestamp)
            if field.name == event_time_column
            else F.lit(None).cast(field.dataType)
        )
        for field in schema
    ]
    return spark.range(1, numPartitions=1).select(*columns).toDF(*schema.names)
