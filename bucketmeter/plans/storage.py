"""Plans for storage sampling and storage usage reports."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from bucketmeter.metering.history import ObjectHistory
from bucketmeter.operators import attribution, records, storage
from bucketmeter.periods import Intervals
from bucketmeter.plans.defaults import END, START
from bucketmeter.reports import inventory, links, overcharges, statements
from bucketmeter.session import new_scratch_path
from bucketmeter.settings import DEFAULTS, Settings
from bucketmeter.sinks.targets import write_rate_samples
from bucketmeter.sources.tables import Tables


def storage_samples(
    spark: SparkSession,
    data_dir: str,
    sample_time: str = "2025-04-01T03:00:01.25",
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish one storage sample per workspace from the object listing and return the contents of ``target``."""
    tables = Tables(spark, data_dir, settings)
    samples = storage.build_storage_samples(
        tables.objects, tables.workspaces, settings, sample_time
    )
    return write_rate_samples(samples, target or new_scratch_path(spark, "samples"))


def storage_samples_strict(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build samples for every historical snapshot in strict mode, which charges each object at most once."""
    tables = Tables(spark, data_dir, replace(settings, strict=True))
    return records.to_rate_samples(
        storage.compute_snapshot_sizes(
            tables.inventory, tables.workspaces, tables.settings
        )
    )


def attribute_objects(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Attribute listed objects to the workspaces charged for storing them."""
    tables = Tables(spark, data_dir, settings)
    attributed_objects = attribution.attribute_objects(
        tables.objects, tables.workspaces, settings
    )
    return attributed_objects.selectExpr(
        "workspace", "key", "coalesce(size, 0) AS bytes", "is_owner"
    )


def storage_overcharge_pairs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find workspaces charged for objects they do not own, paired with the actual owners."""
    tables = Tables(spark, data_dir, settings)
    return overcharges.find_storage_overcharges(
        tables.objects, tables.workspaces, settings
    )


def orphan_storage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find data in the shared bucket that no workspace owns and report how much of it is unbilled."""
    tables = Tables(spark, data_dir, settings)
    return overcharges.find_orphan_storage(tables.objects, tables.workspaces, settings)


def folder_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute folder sizes at every depth to give tenants a breakdown of their storage charges."""
    return inventory.compute_folder_sizes(Tables(spark, data_dir).objects)


def storage_gib_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute billable GiB-hours per workspace and month from irregularly spaced published samples."""
    return statements.compute_storage_gib_hours(Tables(spark, data_dir).samples)


def daily_storage_levels(
    spark: SparkSession,
    data_dir: str,
    start: str = "2025-01-01",
    end: str = END,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute daily storage per workspace, forward-filling missed runs and flagging stale values."""
    tables = Tables(spark, data_dir, settings)
    return statements.compute_daily_storage_levels(
        tables.samples, tables.workspaces, Intervals.between(start, end)
    )


def storage_by_class(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate billed storage by snapshot and storage class so each class can be billed separately."""
    tables = Tables(spark, data_dir, settings)
    return inventory.aggregate_storage_by_class(
        tables.inventory, tables.workspaces, settings
    )


def inventory_changes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down each workspace's storage growth by objects added, removed and overwritten between snapshots."""
    tables = Tables(spark, data_dir, settings)
    return inventory.inventory_changes(tables.inventory, tables.workspaces, settings)


def object_history(
    spark: SparkSession, data_dir: str, history_path: str | None = None
) -> DataFrame:
    """Update the object history table by backfilling earlier snapshots, then merging the latest one."""
    snapshots = Tables(spark, data_dir).inventory
    history = ObjectHistory(
        spark, history_path or new_scratch_path(spark, "object-history")
    )
    snapshot_times = storage.get_snapshot_times(snapshots)
    for batch_times in (snapshot_times[:-1], snapshot_times[-1:]):
        history.merge(storage.at_snapshots(snapshots, batch_times))
    return history.read()


def storage_rolled_forward(
    spark: SparkSession,
    data_dir: str,
    start: str = START,
    end: str = END,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Reconstruct daily storage from one snapshot and the access logs, since it cannot be sampled retroactively."""
    tables = Tables(spark, data_dir, settings)
    days = Intervals.between(start, end)
    return inventory.storage_rolled_forward(
        tables.inventory, tables.logs, tables.workspaces, settings, days
    )


def cold_storage(
    spark: SparkSession,
    data_dir: str,
    idle_for: str = "30d",
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Summarize each workspace's storage that has not been read or modified within ``idle_for``."""
    tables = Tables(spark, data_dir, settings)
    return inventory.cold_storage(
        tables.inventory, tables.logs, tables.workspaces, settings, idle_for
    )


def redundant_storage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize each workspace's billed storage that is duplicated within or across workspaces."""
    tables = Tables(spark, data_dir, settings)
    return inventory.summarize_duplicate_storage(
        tables.inventory, tables.workspaces, settings
    )


def copy_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each server-side copy back to its original object to explain duplicate storage."""
    return links.copy_lineage(Tables(spark, data_dir).logs)
