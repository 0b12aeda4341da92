"""Jobs that maintain and validate the ledger of published events and build usage statements from it.

Jobs that persist a ledger write it to ``ledger_path``, which defaults to a new path in the shared directory.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketmeter.functions.times import timestamp_literal, utc_date
from bucketmeter.metering import ledger as ledgers
from bucketmeter.metering.ledger import Ledger
from bucketmeter.operators.replays import get_billable_records
from bucketmeter.periods import Intervals
from bucketmeter.plans import billing
from bucketmeter.plans.defaults import CLOCK, START
from bucketmeter.reports import ledger_checks, statements
from bucketmeter.schemas import EVENTS, SAMPLES, RecordKind
from bucketmeter.session import new_scratch_path, run_concurrently
from bucketmeter.settings import DEFAULTS, Settings
from bucketmeter.sinks.targets import RecordTarget
from bucketmeter.sources.tables import Tables

_PUBLISHED_UNTIL = "2025-03-11"


def catch_up(
    spark: SparkSession,
    data_dir: str,
    since: str = START,
    clocks: Sequence[str] = ("2025-03-16T03:00:01", CLOCK),
    ledger_path: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Backfill closed workspace-days missing from the ledger at each time in ``clocks`` and return the new events."""
    tables = Tables(spark, data_dir, settings)
    ledger = _open_ledger(spark, ledger_path, starting_with=tables.events)

    def run_backfill(as_of: str) -> DataFrame:
        closed_intervals = Intervals.closed(since, as_of, allowance=settings.allowance)
        return ledgers.catch_up(
            ledger,
            tables.logs,
            tables.workspaces,
            tables.ranges,
            closed_intervals,
            as_of,
            settings.strict,
        )

    return reduce(DataFrame.unionByName, [run_backfill(as_of) for as_of in clocks])


def restate_ledger(
    spark: SparkSession,
    data_dir: str,
    start: str = START,
    end: str = _PUBLISHED_UNTIL,
    clock: str = CLOCK,
    ledger_path: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Recompute events for published days, upsert them, and return the ledger with each event's outcome."""
    ledger = _open_ledger(
        spark,
        ledger_path,
        starting_with=get_billable_records(Tables(spark, data_dir).events),
    )
    changes_df = ledgers.restate_events(
        ledger,
        billing.billing_events(spark, data_dir, start, end, settings=settings),
        clock,
    )
    return (
        ledger.read()
        .join(changes_df, "uuid", "left")
        .selectExpr(
            *EVENTS.schema.names,
            "coalesce(outcome, 'untouched') AS outcome",
            "if(outcome IS NULL, quantity, old_quantity) AS old_quantity",
        )
    )


def merge_replays_keep_first(
    spark: SparkSession, data_dir: str, ledger_path: str | None = None
) -> DataFrame:
    """Load received events into a ledger in monthly batches, keeping the first record for each ID.

    The last batch is applied twice to simulate a retry after an interruption that left its outcome unknown.
    """
    ledger = _open_ledger(spark, ledger_path)
    batches = _split_by_publish_month(Tables(spark, data_dir).events)
    for batch_df in batches + batches[-1:]:
        ledger.insert_new(batch_df)
    return ledger.read()


def merge_replays_keep_latest(
    spark: SparkSession, data_dir: str, ledger_path: str | None = None
) -> DataFrame:
    """Upsert received events into a ledger in monthly batches, keeping the latest record for each ID.

    The oldest batch is replayed at the end to simulate redelivery from a topic.
    """
    ledger = _open_ledger(spark, ledger_path)
    batches = _split_by_publish_month(Tables(spark, data_dir).events)
    for batch_df in batches + batches[:1]:
        ledger.upsert(batch_df)
    return ledger.read()


def publish_record_messages(
    spark: SparkSession, data_dir: str, topics_path: str | None = None
) -> DataFrame:
    """Publish billable events and samples as keyed JSON messages, one directory per topic, and read them back."""
    tables = Tables(spark, data_dir)
    root = topics_path or new_scratch_path(spark, "topics")

    def publish(messages_df: DataFrame, kind: RecordKind) -> DataFrame:
        topic = RecordTarget(f"{root}/{kind.topic}", kind, "messages")
        topic.publish(get_billable_records(messages_df).select(*kind.schema.names))
        return topic.read(spark).selectExpr(
            f"'{kind.topic}' AS topic",
            "key AS message_key",
            "value AS message_value",
            "workspace",
            "sku",
            f"{kind.time_column} AS start_time",
            f"{kind.amount_column} AS amount",
        )

    events_df, samples_df = run_concurrently(
        spark,
        lambda: publish(tables.events, EVENTS),
        lambda: publish(tables.samples, SAMPLES),
    )
    return events_df.unionByName(samples_df)


def ledger_reconciliation(
    spark: SparkSession,
    data_dir: str,
    start: str = START,
    end: str = _PUBLISHED_UNTIL,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Reconcile published daily events with events recomputed from the current logs, per workspace and SKU."""
    recomputed_df = billing.billing_events(
        spark, data_dir, start, end, settings=settings
    )
    return ledger_checks.reconcile(
        Tables(spark, data_dir).events, recomputed_df, Intervals.between(start, end)
    )


def ledger_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive unbilled days for each workspace."""
    return ledger_checks.find_ledger_gaps(Tables(spark, data_dir).events)


def ledger_overlapping_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find double-billed periods and ID collisions caused by a change in interval length."""
    return ledger_checks.find_overlapping_periods(Tables(spark, data_dir).events)


def usage_spikes(spark: SparkSession, data_dir: str, factor: float = 4.0) -> DataFrame:
    """Detect billed quantities far above a workspace's recent baseline, for review before invoicing."""
    return ledger_checks.detect_usage_spikes(Tables(spark, data_dir).events, factor)


def usage_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize storage, total transfer and API calls per workspace."""
    tables = Tables(spark, data_dir, settings)
    return statements.usage_summary(
        tables.events, tables.samples, tables.workspaces, settings.bucket
    )


def monthly_usage_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly quantities per workspace and SKU, with platform subtotals and totals."""
    return statements.monthly_usage_statement(Tables(spark, data_dir).events)


def month_to_date_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-to-date and trailing-week usage per workspace and SKU for budget tracking."""
    return statements.compute_month_to_date_usage(Tables(spark, data_dir).events)


def _open_ledger(
    spark: SparkSession, path: str | None, starting_with: DataFrame | None = None
) -> Ledger:
    ledger = Ledger(spark, path or new_scratch_path(spark, "ledger"))
    if starting_with is not None and not ledger.partitions:
        ledger.append(starting_with)
    return ledger


def _split_by_publish_month(messages_df: DataFrame) -> list[DataFrame]:
    """Split messages by publish month, oldest first, using filters that support predicate pushdown."""
    month_start = F.trunc(utc_date("published_at"), "month")
    month_bounds = sorted(
        messages_df.select(month_start, F.add_months(month_start, 1))
        .distinct()
        .collect()
    )
    published_at = F.col("published_at")
    return [
        messages_df.filter(
            (published_at >= timestamp_literal(start.isoformat()))
            & (published_at < timestamp_literal(end.isoformat()))
        )
        for start, end in month_bounds
    ]
