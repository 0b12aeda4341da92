"""Consumer side of re-billing: a ledger that incrementally reads an event target and applies corrected quantities."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from bucketmeter.functions.times import parse_iso_date
from bucketmeter.schemas import DOUBLE, EVENTS, LONG, build_schema
from bucketmeter.sinks.targets import RecordTarget
from bucketmeter.sinks.versioned import VersionedTable

CONSUMED_EVENTS_SCHEMA = build_schema(
    EVENTS.schema, publications=LONG, previous_quantity=DOUBLE
)


class ConsumerLedger(VersionedTable):
    """The latest published event per id, with its number of ``publications`` and its ``previous_quantity``."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, CONSUMED_EVENTS_SCHEMA, parse_iso_date("event_start")
        )

    def consume(self, target: RecordTarget) -> None:
        """Recompute the day partitions for which the target has new files. No-op if there are none."""
        files = target.files_by_day(self.spark)
        processed_files = self.notes.get("files", {})
        if changed_days := [
            day for day in files if files[day] != processed_files.get(day)
        ]:
            # An id has one message per run that backfilled its interval.
            history = F.sort_array(
                F.collect_list(F.struct("published_at", *EVENTS.schema.names)),
                asc=False,
            )
            history_by_id = (
                target.publications(self.spark, changed_days)
                .groupBy("uuid")
                .agg(history.alias("history"))
            )
            latest_events = history_by_id.withColumn(
                "last", F.col("history")[0]
            ).selectExpr(
                "last.*",
                "bigint(size(history)) AS publications",
                "get(history.quantity, 1) AS previous_quantity",
            )
            self.replace(latest_events, files=files)
