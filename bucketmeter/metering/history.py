"""A compact SCD Type 2 history of stored objects, from which any past inventory snapshot can be rebuilt."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bucketmeter.functions.times import timestamp_literal
from bucketmeter.operators.storage import (
    at_snapshots,
    next_snapshot_time,
    get_snapshot_times,
)
from bucketmeter.periods import TimestampLike, utc
from bucketmeter.schemas import LONG, TEXT, TIMESTAMP, build_schema
from bucketmeter.sinks.versioned import VersionedTable

HISTORY_SCHEMA = build_schema(
    bucket=TEXT,
    key=TEXT,
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
    size=LONG,
    etag=TEXT,
    storage_class=TEXT,
)
_VERSION_COLUMNS = ("size", "etag", "storage_class")
_OPEN_PARTITION = "open"


class ObjectHistory(VersionedTable):
    """One row per object and range of consecutive snapshots in which it was present and unchanged.

    Rows are partitioned by ``valid_to``. Closed rows are written once; a merge rewrites only the open ones.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            HISTORY_SCHEMA,
            F.expr(f"coalesce(string(unix_micros(valid_to)), '{_OPEN_PARTITION}')"),
        )

    @property
    def snapshots(self) -> list[datetime]:
        """The timestamps of the snapshots merged so far, in ascending order."""
        return [utc(time) for time in self.notes.get("snapshots", ())]

    def merge(self, inventory: DataFrame) -> None:
        """Merge the full snapshots in ``inventory`` in one pass, skipping those already merged."""
        merged_times = self.snapshots
        new_times = [
            time for time in get_snapshot_times(inventory) if time not in merged_times
        ]
        if not new_times:
            return
        if merged_times and new_times[0] < merged_times[-1]:
            raise ValueError(
                f"the snapshot of {new_times[0]} is older than the history, which reaches {merged_times[-1]}"
            )
        snapshot_rows = at_snapshots(inventory, new_times).withColumn(
            "valid_from", F.col("snapshot_time")
        )
        if merged_times:
            open_rows = self.read([_OPEN_PARTITION]).withColumn(
                "snapshot_time", timestamp_literal(merged_times[-1])
            )
            snapshot_rows = snapshot_rows.unionByName(
                open_rows, allowMissingColumns=True
            )
        versions = _runs(snapshot_rows, merged_times[-1:] + new_times)
        self.replace(
            versions,
            emptied=[_OPEN_PARTITION],
            snapshots=[time.isoformat() for time in merged_times + new_times],
        )

    def as_of(self, time: TimestampLike) -> DataFrame:
        """Return the objects in the latest snapshot taken at or before ``time``."""
        as_of_time = timestamp_literal(time)
        return self.read().filter(
            (F.col("valid_from") <= as_of_time)
            & (F.isnull("valid_to") | (F.col("valid_to") > as_of_time))
        )


def _runs(snapshot_rows: DataFrame, snapshot_times: list[datetime]) -> DataFrame:
    """Collapse consecutive unchanged rows into validity ranges. Expects at most one row per object and snapshot."""
    object_window = Window.partitionBy("bucket", "key").orderBy("snapshot_time")
    is_continuation = (
        F.lag(F.struct("next_time", *_VERSION_COLUMNS))
        .over(object_window)
        .eqNullSafe(F.struct("snapshot_time", *_VERSION_COLUMNS))
    )
    return (
        snapshot_rows.withColumn("next_time", next_snapshot_time(snapshot_times))
        .withColumn("continues", is_continuation)
        .withColumns(
            {
                "valid_from": F.max(F.expr("if(continues, NULL, valid_from)")).over(
                    object_window
                ),
                "is_last": ~F.lead("continues", 1, False).over(object_window),
            }
        )
        .filter("is_last")
        .withColumn("valid_to", F.col("next_time"))
    )
