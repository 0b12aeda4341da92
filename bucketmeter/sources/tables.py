"""Readers for a deployment's Parquet tables."""

from functools import cached_property

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from bucketmeter import schemas
from bucketmeter.operators.egress import NetworkRanges
from bucketmeter.operators.intervals import get_billable_days
from bucketmeter.operators.workspaces import Workspaces
from bucketmeter.periods import Intervals, TimestampLike, utc
from bucketmeter.settings import DEFAULTS, Settings
from bucketmeter.sources.listings import flatten_access_points, flatten_listing

TABLE_SCHEMAS = {
    "access_logs": schemas.ACCESS_LOGS,
    "raw_logs": schemas.RAW_LOGS,
    "access_point_pages": schemas.ACCESS_POINT_PAGES,
    "listing_pages": schemas.LISTING_PAGES,
    "object_inventory": schemas.OBJECT_INVENTORY,
    "ip_ranges": schemas.IP_RANGES,
    "billing_requests": schemas.BILLING_REQUESTS,
    "billing_ledger": schemas.EVENTS.ledger_schema,
    "sample_ledger": schemas.SAMPLES.ledger_schema,
}


class Tables:
    """Reads ``<data_dir>/<table>.parquet`` (a file or directory) and derives the dimensions shared across jobs."""

    def __init__(
        self, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.settings = settings

    def read(self, table: str) -> DataFrame:
        """Read a table listed in ``TABLE_SCHEMAS`` using its declared schema."""
        return self._load(self.spark.read, table)

    def follow(self, table: str, **options: str) -> DataFrame:
        """Read a table directory as a file stream, passing ``options`` to the source."""
        return self._load(self.spark.readStream.options(**options), table)

    def _load(
        self, reader: DataFrameReader | DataStreamReader, table: str
    ) -> DataFrame:
        # The log table may be the output of the ingest stream, which has extra columns.
        read_schema = (
            schemas.INGESTED_LOGS if table == "access_logs" else TABLE_SCHEMAS[table]
        )
        return (
            reader.schema(read_schema)
            .parquet(f"{self.data_dir}/{table}.parquet")
            .selectExpr(*TABLE_SCHEMAS[table].names)
        )

    def days(
        self, start: TimestampLike | None = None, end: TimestampLike | None = None
    ) -> Intervals:
        """Return daily intervals from ``start`` to ``end``, defaulting to the log's billable date range."""
        if start and end:
            return Intervals.between(start, end)
        billable_days = get_billable_days(self.logs)
        range_start = utc(
            start or min(billable_days.start, utc(end or billable_days.end))
        )
        return Intervals.between(
            range_start, end or max(range_start, billable_days.end)
        )

    @property
    def logs(self) -> DataFrame:
        """Access logs, one row per delivered record."""
        return self.read("access_logs")

    @property
    def inventory(self) -> DataFrame:
        """Object inventory, one row per snapshot and object."""
        return self.read("object_inventory")

    @property
    def events(self) -> DataFrame:
        """All received billing event messages, including replays."""
        return self.read("billing_ledger")

    @property
    def samples(self) -> DataFrame:
        """All received storage sample messages, including replays."""
        return self.read("sample_ledger")

    @property
    def access_points(self) -> DataFrame:
        """The access point listing, flattened to one row per entry."""
        return flatten_access_points(self.read("access_point_pages"))

    @property
    def objects(self) -> DataFrame:
        """The live object listing, flattened to one row per entry."""
        return flatten_listing(self.read("listing_pages"))

    def discover_workspaces(self) -> Workspaces:
        """Return the workspaces that currently have an access point."""
        return Workspaces.discover(self.access_points, self.settings)

    @cached_property
    def workspaces(self) -> Workspaces:
        """Workspaces with an access point, cached on first access."""
        return self.discover_workspaces()

    @cached_property
    def ranges(self) -> NetworkRanges:
        """The cloud provider's IP ranges, classified relative to the home region."""
        return NetworkRanges(self.read("ip_ranges"), self.settings.home_region)
