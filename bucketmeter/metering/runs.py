"""End-to-end metering run: read delivered files, then publish billing events and storage samples."""

import logging
from dataclasses import dataclass
from datetime import date
from enum import IntEnum
from functools import partial

from pyspark.errors import AnalysisException, IllegalArgumentException
from pyspark.sql import DataFrame, SparkSession

from bucketmeter.filesystem import HadoopPath
from bucketmeter.operators.egress import NetworkRanges
from bucketmeter.operators.storage import build_storage_samples
from bucketmeter.operators.usage import billing_events
from bucketmeter.operators.workspaces import Workspaces, report_rejected
from bucketmeter.periods import Intervals, DurationLike, TimestampLike, utc
from bucketmeter.schemas import BILLED_FIELDS, EVENTS, SAMPLES
from bucketmeter.session import run_concurrently
from bucketmeter.settings import DEFAULTS, Settings
from bucketmeter.sinks.targets import RecordTarget
from bucketmeter.sources.listings import read_access_points, read_object_inventory
from bucketmeter.sources.log_folders import scan_log_days
from bucketmeter.sources.log_lines import parse_access_logs
from bucketmeter.sources.log_table import create_log_view
from bucketmeter.sources.ranges import read_ip_ranges

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Locations:
    """Input and output locations of a run.

    Attributes:
        logs: The root of the ``yyyy/MM/dd`` log folders.
        access_points: The JSON pages of the access-point listing.
        listing: The object listing, in ``listing_format``.
        ip_ranges: The cloud provider's IP ranges.
        events: The target for billing events, in ``target_format``.
        samples: The target for storage samples, in ``target_format``.
        log_table: If set, the log folders are registered as a SQL view with this name.
        first_log_day: The first day with complete logs. Earlier intervals are rejected, not billed as zero usage.
        reports: The folder for reports on rejected access points; defaults to the shared folder.
    """

    logs: str
    access_points: str
    listing: str
    ip_ranges: str
    events: str
    samples: str
    listing_format: str = "json"
    target_format: str = "parquet"
    log_table: str | None = None
    first_log_day: date = date.min
    reports: str | None = None

    def __post_init__(self) -> None:
        if self.events.rstrip("/") == self.samples.rstrip("/"):
            raise ValueError(
                "events and samples have different schemas and need separate targets"
            )

    @property
    def event_target(self) -> RecordTarget:
        """The target that billing events are published to."""
        return RecordTarget(self.events, EVENTS, self.target_format)

    @property
    def sample_target(self) -> RecordTarget:
        """The target that storage samples are published to."""
        return RecordTarget(self.samples, SAMPLES, self.target_format)


class Status(IntEnum):
    """The outcome of a run, also used as the CLI exit code."""

    SUCCESS = 0
    TEMPORARY_FAILURE = 1
    PERMANENT_FAILURE = 2

    @classmethod
    def of(cls, error: Exception) -> "Status":
        """Classify invalid options, paths and schemas as permanent, and other errors (e.g. cluster loss) as transient."""
        if isinstance(error, ExceptionGroup):
            return max(cls.of(cause) for cause in error.exceptions)
        permanent_errors = (
            ValueError,
            OverflowError,
            FileNotFoundError,
            AnalysisException,
            IllegalArgumentException,
        )
        return (
            cls.PERMANENT_FAILURE
            if isinstance(error, permanent_errors)
            else cls.TEMPORARY_FAILURE
        )


def run_metering(
    spark: SparkSession,
    locations: Locations,
    since: TimestampLike,
    clock: TimestampLike,
    interval: DurationLike = "1d",
    settings: Settings = DEFAULTS,
    republish: bool = False,
) -> None:
    """Bill the intervals from ``since`` that are closed at ``clock``, and sample storage at ``clock``.

    Both jobs use the same workspaces and run concurrently. Reruns are idempotent. With ``republish``, events
    published by runs with a different ``clock`` are published again, with the same ids and with quantities
    recomputed from the current logs.

    Raises:
        ExceptionGroup: If either job fails. The other still runs to completion, since a missed storage sample
            cannot be backfilled.
    """
    intervals = Intervals.closed(since, clock, interval, settings.allowance)
    if intervals and intervals.start.date() < locations.first_log_day:
        raise ValueError(
            f"the logs begin on {locations.first_log_day}, so {intervals.start} cannot be billed"
        )
    access_points = read_access_points(spark, locations.access_points)
    workspaces = Workspaces.discover(access_points, settings).frozen()

    def bill_access() -> None:
        ranges = NetworkRanges(
            read_ip_ranges(spark, locations.ip_ranges), settings.home_region
        )
        log_root = locations.logs
        target = locations.event_target
        published_at = clock if republish else None
        if locations.log_table:
            create_log_view(
                spark, locations.log_table, log_root, locations.first_log_day
            )
        bill_log_files(
            spark,
            log_root,
            workspaces,
            ranges,
            intervals,
            target,
            settings.strict,
            published_at,
        )

    def sample_storage() -> None:
        objects = read_object_inventory(
            spark, locations.listing, locations.listing_format
        )
        locations.sample_target.publish(
            build_storage_samples(objects, workspaces, settings, clock),
            [utc(clock).date()],
        )
        logger.info("sampled storage at %s", clock)

    report_rejections = partial(
        report_rejected, access_points, settings, locations.reports
    )
    run_concurrently(spark, bill_access, sample_storage, report_rejections)


def bill_log_files(
    spark: SparkSession,
    log_root: str,
    workspaces: Workspaces,
    ranges: NetworkRanges,
    intervals: Intervals,
    target: RecordTarget,
    strict: bool = False,
    published_at: TimestampLike | None = None,
) -> None:
    """Publish billing events for ``intervals``, reading only the daily log folders that they span."""
    if not HadoopPath(spark, log_root).exists():
        # Fail fast: continuing would publish zero calls for every workspace, taking the ids needed for the real counts.
        raise FileNotFoundError(f"the log root {log_root} does not exist")
    lines = scan_log_days(spark, log_root, intervals.start.date(), intervals.end.date())
    events = billing_events(
        parse_access_logs(lines, BILLED_FIELDS), workspaces, ranges, intervals, strict
    )
    target.publish(events, intervals.start_days(), published_at)
    logger.info(
        "billed %d intervals from %s to %s",
        len(intervals),
        intervals.start,
        intervals.end,
    )


def read_published_records(spark: SparkSession, locations: Locations) -> DataFrame:
    """Return the union of published events and samples in a common schema."""

    def read_records(target: RecordTarget, end_time_expr: str) -> DataFrame:
        return target.read(spark).selectExpr(
            f"'{target.kind.name}' AS record_type",
            "uuid",
            f"{target.kind.time_column} AS start_time",
            f"{end_time_expr} AS end_time",
            "sku",
            "user",
            "workspace",
            f"{target.kind.amount_column} AS amount",
        )

    return read_records(locations.event_target, "event_end").unionByName(
        read_records(locations.sample_target, "string(NULL)")
    )
