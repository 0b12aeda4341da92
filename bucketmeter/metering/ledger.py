"""The persistent ledger of published records, and the jobs that backfill and restate it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketmeter.functions.quantities import to_decimal
from bucketmeter.functions.records import is_calls_event
from bucketmeter.functions.times import (
    timestamp_literal,
    parse_iso_date,
    parse_iso_timestamp,
    utc_date,
)
from bucketmeter.operators.egress import NetworkRanges
from bucketmeter.operators.intervals import build_work_items, filter_partitions_on
from bucketmeter.operators.records import to_billing_events
from bucketmeter.operators.replays import deduplicate_messages, anti_join_by_uuid
from bucketmeter.operators.usage import (
    WORK_ITEM_COLUMNS,
    aggregate_interval_usage,
    unpivot_sku_quantities,
)
from bucketmeter.operators.workspaces import Workspaces
from bucketmeter.periods import DAY, Intervals, TimestampLike
from bucketmeter.schemas import EVENTS, RecordKind
from bucketmeter.session import materialize
from bucketmeter.sinks.versioned import VersionedTable


class Ledger(VersionedTable):
    """Records of one kind, partitioned by the date of their event time.

    Ids are derived from the event time, so all replays of an id land in the same partition. A load therefore
    reads and writes only the affected partitions, regardless of the ledger's size.
    """

    def __init__(self, spark: SparkSession, path: str, kind: RecordKind = EVENTS):
        super().__init__(
            spark, path, kind.ledger_schema, parse_iso_date(kind.time_column)
        )
        self.kind = kind

    def insert_new(self, messages: DataFrame) -> None:
        """Insert the first message for each id not yet in the ledger. Existing rows are never updated."""
        existing_records = self.read(self.partitions_of(messages))
        self.append(
            anti_join_by_uuid(deduplicate_messages(messages, "first"), existing_records)
        )

    def upsert(self, messages: DataFrame) -> None:
        """Upsert messages, keeping the latest per id. The result is independent of load order."""
        existing_records = self.read(self.partitions_of(messages))
        self.replace(
            deduplicate_messages(existing_records.unionByName(messages), "latest")
        )


def to_ledger_records(records: DataFrame, clock: TimestampLike) -> DataFrame:
    """Convert records to the ledger schema. ``message_id`` is null because they were not consumed from a topic."""
    return records.withColumns(
        {"message_id": F.expr("bigint(NULL)"), "published_at": timestamp_literal(clock)}
    )


def get_billed_items(ledger: Ledger, intervals: Intervals) -> DataFrame:
    """Return the work items already billed in the ledger. Each has a calls event, even if it had no usage."""
    call_events = ledger.read(intervals.start_days()).filter(is_calls_event())
    return call_events.select(
        "workspace",
        parse_iso_timestamp("event_start"),
        parse_iso_timestamp("event_end"),
    ).toDF(*WORK_ITEM_COLUMNS)


def catch_up(
    ledger: Ledger,
    logs: DataFrame,
    workspaces: Workspaces,
    ranges: NetworkRanges,
    intervals: Intervals,
    clock: TimestampLike,
    strict: bool = False,
) -> DataFrame:
    """Bill every (workspace, interval) pair missing from the ledger, and append the new events.

    Progress is derived from the ledger alone, so this fills gaps, backfills new workspaces from the first
    interval, and completes partial runs. Only the required log partitions are read.

    Returns:
        The events appended by this call, as stored.
    """
    billed_items = get_billed_items(ledger, intervals)
    pending_items = materialize(
        build_work_items(workspaces, intervals).join(
            billed_items, list(WORK_ITEM_COLUMNS), "left_anti"
        )
    )
    date_ranges = (
        pending_items.select(utc_date("interval_start"), utc_date("interval_end"))
        .distinct()
        .collect()
    )
    log_days = {
        start + offset * DAY
        for start, end in date_ranges
        for offset in range((end - start).days + 1)
    }
    usage = aggregate_interval_usage(
        filter_partitions_on(logs, log_days), workspaces, ranges, intervals, strict
    )
    events = to_billing_events(
        unpivot_sku_quantities(
            usage.join(pending_items, list(WORK_ITEM_COLUMNS), "left_semi")
        )
    )
    new_events = anti_join_by_uuid(
        events, ledger.read(start for start, _ in date_ranges)
    )
    return ledger.read_paths(
        ledger.append(to_ledger_records(new_events, clock))
    ).select(*EVENTS.schema.names)


def restate_events(
    ledger: Ledger, events: DataFrame, clock: TimestampLike
) -> DataFrame:
    """Upsert newly billed ``events`` into the ledger by id; nothing is deleted.

    Returns:
        Each event's ``uuid``, ``old_quantity`` and ``outcome`` (inserted, updated or confirmed).
    """
    events = materialize(events)
    existing_events = ledger.read(ledger.partitions_of(events))
    ledger.replace(
        anti_join_by_uuid(existing_events, events).unionByName(
            to_ledger_records(events, clock)
        )
    )

    is_unchanged = F.expr("event_end = old_end") & (
        to_decimal("quantity") == to_decimal("old_quantity")
    )
    outcome = (
        F.when(F.isnull("old_end"), "inserted")
        .when(is_unchanged, "confirmed")
        .otherwise("updated")
    )
    old_values = existing_events.selectExpr(
        "uuid", "event_end AS old_end", "quantity AS old_quantity"
    )
    return events.join(old_values, "uuid", "left").select(
        "uuid", outcome.alias("outcome"), "old_quantity"
    )
