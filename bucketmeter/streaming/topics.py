"""Streaming consumers for the record topics. Input streams must be in publish order.

An ID can be replayed arbitrarily late, so a watermark cannot bound the deduplication state. IDs are instead
stored in tables partitioned by record date, and each batch reads only the affected partitions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, DecimalType

from bucketmeter.functions.quantities import to_decimal
from bucketmeter.functions.times import parse_iso_date, iso_month
from bucketmeter.metering.ledger import Ledger
from bucketmeter.operators.replays import deduplicate_messages, anti_join_by_uuid
from bucketmeter.schemas import EVENTS, LONG, TEXT, build_schema
from bucketmeter.session import cached
from bucketmeter.sinks.versioned import VersionedTable
from bucketmeter.streaming.runtime import StreamOptions

LATEST_EVENTS = build_schema(EVENTS.ledger_schema, is_replayed=BooleanType())
MONTHLY_TOTALS = build_schema(
    workspace=TEXT,
    sku=TEXT,
    billing_month=TEXT,
    quantity=DecimalType(28, 6),
    n_events=LONG,
    replayed_events=LONG,
)


def stream_merge_replays(
    messages: DataFrame, ledger: Ledger, options: StreamOptions
) -> StreamingQuery:
    """Append the first message for each ID to ``ledger`` and drop duplicates, however late they arrive.

    Messages are deduplicated against the ledger itself, so reprocessing a batch after a restart is idempotent.
    """
    writer = messages.writeStream.foreachBatch(
        lambda batch_df, _batch_id: ledger.insert_new(batch_df)
    )
    return options.start(messages.sparkSession, writer, ledger.kind.topic)


class MonthlyTotals:
    """Maintains running totals per workspace, SKU and month. A replay replaces the earlier quantity for its ID."""

    def __init__(self, spark: SparkSession, path: str):
        self._latest = VersionedTable(
            spark, f"{path}/latest_events", LATEST_EVENTS, parse_iso_date("event_start")
        )
        self._totals = VersionedTable(
            spark, f"{path}/totals", MONTHLY_TOTALS, F.col("billing_month")
        )

    def start(self, events: DataFrame, options: StreamOptions) -> StreamingQuery:
        """Consume a stream of billing event messages."""
        return options.start(
            events.sparkSession,
            events.writeStream.foreachBatch(self.process),
            "monthly-totals",
        )

    def read(self) -> DataFrame:
        """Return the current totals."""
        return self._totals.read().withColumn(
            "quantity", F.col("quantity").cast("double")
        )

    def process(self, events: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch and apply its deltas to the totals without re-aggregating other events.

        The totals are committed first, together with the batch ID, so a retried batch is not double-counted.
        """
        affected_days = self._latest.partitions_of(events)
        if not affected_days:
            return
        is_replayed = F.expr(
            "bool_or(is_replayed) OR min(message_id) != max(message_id)"
        )
        existing_events = self._latest.read(affected_days)
        matched_events = existing_events.join(
            events.select("uuid"), "uuid", "left_semi"
        )
        messages = matched_events.unionByName(
            events.withColumn("is_replayed", F.lit(False))
        )
        upserts = deduplicate_messages(messages, "latest", is_replayed=is_replayed)
        with cached(upserts):
            if batch_id > self._totals.notes.get("batch_id", -1):
                totals_and_deltas = (
                    self._totals.read({day[:7] for day in affected_days})
                    .union(_to_signed_deltas(upserts, 1))
                    .union(_to_signed_deltas(matched_events, -1))
                )
                sum_exprs = [
                    F.sum(field.name).cast(field.dataType).alias(field.name)
                    for field in MONTHLY_TOTALS[3:]
                ]
                self._totals.replace(
                    totals_and_deltas.groupBy("workspace", "sku", "billing_month").agg(
                        *sum_exprs
                    ),
                    batch_id=batch_id,
                )
            self._latest.replace(
                anti_join_by_uuid(existing_events, upserts).unionByName(upserts)
            )


def _to_signed_deltas(events: DataFrame, sign: int) -> DataFrame:
    """Convert events to deltas for the monthly totals. ``sign`` is 1 to add them or -1 to retract them."""
    measures = [to_decimal("quantity"), F.lit(1), F.col("is_replayed").cast("int")]
    return events.select(
        "workspace",
        "sku",
        iso_month("event_start"),
        *(sign * measure for measure in measures),
    )
