"""Publish billing events and storage samples, with a separate target for each record type."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketmeter.filesystem import HadoopPath
from bucketmeter.functions.times import timestamp_literal, parse_iso_date
from bucketmeter.operators.replays import anti_join_by_uuid
from bucketmeter.periods import TimestampLike
from bucketmeter.schemas import (
    EVENTS,
    SAMPLES,
    TEXT,
    TIMESTAMP,
    RecordKind,
    build_schema,
)
from bucketmeter.session import create_empty_df, materialize

MESSAGES = build_schema(key=TEXT, value=TEXT)
TARGET_FORMATS = ("parquet", "json", "messages")

_PARTITION_COLUMN = "record_day"
_FILE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def check_schema(records: DataFrame, kind: RecordKind) -> DataFrame:
    """Return ``records`` in ``kind.schema`` column order. Raises ``ValueError`` on a column name or type mismatch."""
    if sorted(records.dtypes) != sorted(
        (field.name, field.dataType.simpleString()) for field in kind.schema
    ):
        raise ValueError(
            f"{kind.topic} takes {kind.schema.simpleString()}, not {records.schema.simpleString()}"
        )
    return records.select(*kind.schema.names)


def message_columns(kind: RecordKind) -> list[Column]:
    """Return the ``key`` and JSON ``value`` columns expected by Spark's message broker sinks."""
    return [
        F.expr("uuid AS key"),
        F.to_json(F.struct(*kind.schema.names), _FILE_OPTIONS).alias("value"),
    ]


def from_messages(messages: DataFrame, kind: RecordKind) -> DataFrame:
    """Parse each message's JSON ``value`` and add its fields as columns. A malformed message fails the read."""
    return messages.select(
        "*", F.inline(F.array(F.from_json("value", kind.schema, {"mode": "FAILFAST"})))
    )


@dataclass(frozen=True)
class RecordTarget:
    """A sink that stores records as ``parquet`` or ``json`` rows, or as keyed ``messages`` in Parquet.

    Records are partitioned by event date. IDs are derived from event time, so deduplication scans only the
    partitions being written, regardless of how much history exists.
    """

    path: str
    kind: RecordKind
    file_format: str = "parquet"

    def __post_init__(self) -> None:
        if self.file_format not in TARGET_FORMATS:
            raise ValueError(
                f"unknown target format {self.file_format!r}; use one of {', '.join(TARGET_FORMATS)}"
            )

    def append(
        self, records: DataFrame, published_at: TimestampLike | None = None
    ) -> None:
        """Append all records without deduplication, like a message topic."""
        validated_df = check_schema(records, self.kind)
        columns = (
            message_columns(self.kind)
            if self.file_format == "messages"
            else validated_df.columns
        )
        timestamp_columns = (
            []
            if published_at is None
            else [timestamp_literal(published_at).alias("published_at")]
        )
        rebalanced_df = validated_df.select(
            *columns,
            *timestamp_columns,
            parse_iso_date(self.kind.time_column).alias(_PARTITION_COLUMN),
        ).hint("rebalance", _PARTITION_COLUMN)
        rebalanced_df.write.save(
            self.path,
            self._storage_format,
            "append",
            _PARTITION_COLUMN,
            **_FILE_OPTIONS,
        )

    def publish(
        self,
        records: DataFrame,
        days: Iterable[date] | None = None,
        published_at: TimestampLike | None = None,
    ) -> None:
        """Append records whose IDs are not yet in the target, making retried or resumed runs idempotent.

        Args:
            records: Records with unique IDs.
            days: All event dates the records may have. Providing them saves a pass over the records.
            published_at: Publish with this timestamp, even if the same IDs exist with a different one.
        """
        records = check_schema(records, self.kind)
        if days is None:
            records = materialize(records)
            days = [
                day
                for (day,) in records.select(parse_iso_date(self.kind.time_column))
                .distinct()
                .collect()
            ]
        existing_df = self.publications(records.sparkSession, days)
        if published_at is not None:
            existing_df = existing_df.filter(
                F.col("published_at") == timestamp_literal(published_at)
            )
        self.append(anti_join_by_uuid(records, existing_df), published_at)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the published records. The ``messages`` format also has leading ``key`` and ``value`` columns."""
        return self.publications(spark).drop("published_at")

    def publications(
        self, spark: SparkSession, days: Iterable[date | str] | None = None
    ) -> DataFrame:
        """Read the records for ``days`` (default: all), including the nullable ``published_at`` column."""
        is_messages = self.file_format == "messages"
        day_dirs = self._day_folders(spark)
        schema = build_schema(
            MESSAGES if is_messages else self.kind.schema, published_at=TIMESTAMP
        )
        dir_names = sorted(
            day_dirs[day]
            for day in (day_dirs if days is None else day_dirs.keys() & map(str, days))
        )
        paths = (
            [self.path]
            if days is None
            else [f"{self.path}/{name}" for name in dir_names]
        )
        df = (
            spark.read.load(paths, self._storage_format, schema)
            if dir_names
            else create_empty_df(spark, schema)
        )
        return (from_messages(df, self.kind) if is_messages else df).drop(
            _PARTITION_COLUMN
        )

    def files_by_day(self, spark: SparkSession) -> dict[str, int]:
        """Count the files per day. The target is append-only, so consumers can use the counts to detect new data."""
        root_dir = HadoopPath(spark, self.path)
        return {
            day: len(root_dir.data_files(name))
            for day, name in self._day_folders(spark).items()
        }

    def _day_folders(self, spark: SparkSession) -> dict[str, str]:
        return {
            name.partition("=")[2]: name
            for name in HadoopPath(spark, self.path).list()
            if name.startswith(_PARTITION_COLUMN)
        }

    @property
    def _storage_format(self) -> str:
        return "json" if self.file_format == "json" else "parquet"


def write_billing_events(
    events: DataFrame, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Publish billing events to ``path``, skipping existing IDs, and return all records in the target."""
    return _publish_and_read(events, RecordTarget(path, EVENTS, file_format))


def write_rate_samples(
    samples: DataFrame, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Publish storage samples to ``path``, skipping existing IDs, and return all records in the target."""
    return _publish_and_read(samples, RecordTarget(path, SAMPLES, file_format))


def _publish_and_read(records: DataFrame, target: RecordTarget) -> DataFrame:
    target.publish(records)
    return target.read(records.sparkSession)
