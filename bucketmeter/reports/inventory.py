"""Inventory reports: storage per workspace, changes over time, and potential cost savings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bucketmeter.functions.quantities import bytes_to_gib, round_six_decimals, sum_where
from bucketmeter.functions.requests import is_object_read, is_successful
from bucketmeter.functions.text import percent_decode, top_level_folder
from bucketmeter.functions.times import timestamp_literal, utc_date
from bucketmeter.operators.attribution import get_owned_objects
from bucketmeter.operators.intervals import (
    filter_valid_time_requests,
    build_workspace_days,
)
from bucketmeter.operators.storage import (
    at_snapshots,
    aggregate_charged_storage,
    get_latest_snapshot,
    next_snapshot_time,
    get_snapshot_times,
)
from bucketmeter.operators.workspaces import Workspaces
from bucketmeter.periods import EPOCH, Intervals, DurationLike, parse_interval
from bucketmeter.session import materialize
from bucketmeter.settings import Settings


def get_object_reads(logs: DataFrame, settings: Settings) -> DataFrame:
    """Return shared-bucket reads that have a valid timestamp, with ``key`` URL-decoded to match the inventory."""
    reads = filter_valid_time_requests(
        logs.filter(
            is_object_read() & (F.col("bucket") == settings.bucket) & F.isnotnull("key")
        )
    )
    return reads.withColumn("key", percent_decode("key"))


def aggregate_storage_by_class(
    inventory: DataFrame, workspaces: Workspaces, settings: Settings
) -> DataFrame:
    """Aggregate charged storage by snapshot, workspace and storage class."""
    group_cols = ["snapshot_time", "storage_class"]
    return (
        aggregate_charged_storage(
            inventory.fillna({"storage_class": "UNKNOWN"}),
            workspaces,
            settings,
            group_cols,
        )
        .groupBy("snapshot_time", "workspace", "storage_class")
        .agg(F.expr("sum(n_objects) AS n_objects"), F.expr("sum(bytes) AS bytes"))
        .withColumn("gib", round_six_decimals(bytes_to_gib("bytes")))
    )


def inventory_changes(
    inventory: DataFrame, workspaces: Workspaces, settings: Settings
) -> DataFrame:
    """Count added, removed, rewritten and unchanged objects per workspace between consecutive snapshots.

    A single shuffle by key orders each object's rows by snapshot time. Each row is compared with the previous
    one, and also emits a removal if the object is missing from the next snapshot.
    """
    snapshot_times = get_snapshot_times(inventory)
    key_window = Window.partitionBy("key").orderBy("snapshot_time")
    object_history = (
        get_owned_objects(inventory, workspaces, settings)
        .withColumns(
            {
                "next_time": next_snapshot_time(snapshot_times),
                "bytes": F.expr("coalesce(size, 0)"),
            }
        )
        .withColumns(
            {
                "before": F.lag(F.struct("next_time", "size", "etag", "bytes")).over(
                    key_window
                ),
                "seen_again": F.lead("snapshot_time").over(key_window),
            }
        )
        .withColumn("is_new", F.expr("before.next_time IS DISTINCT FROM snapshot_time"))
    )
    changes_sql = """
        stack(2,
              snapshot_time,
              CASE WHEN is_new THEN 'added'
                   WHEN size <=> before.size AND etag <=> before.etag THEN 'unchanged'
                   ELSE 'rewritten' END,
              bytes - if(is_new, 0, before.bytes),
              if(seen_again = next_time, NULL, next_time), 'removed', -bytes
        ) AS (snapshot_time, change, growth)
    """
    return (
        object_history.selectExpr("workspace", changes_sql)
        .filter(
            F.col("snapshot_time")
            > timestamp_literal(min(snapshot_times, default=EPOCH))
        )
        .groupBy("snapshot_time", "workspace")
        .agg(
            *(
                F.expr(f"count_if(change = '{c}') AS {c}")
                for c in ("added", "removed", "rewritten", "unchanged")
            ),
            sum_where("growth", "change = 'added'").alias("added_bytes"),
            sum_where("-growth", "change = 'removed'").alias("removed_bytes"),
            sum_where("growth").alias("net_bytes"),
        )
    )


def storage_rolled_forward(
    inventory: DataFrame,
    logs: DataFrame,
    workspaces: Workspaces,
    settings: Settings,
    days: Intervals,
) -> DataFrame:
    """Reconstruct the end-of-day storage owned by each workspace from the earliest snapshot and logged changes.

    Only the last change per object and day is kept. Ties within a second go to a removal, then to the largest
    write. This leaves one row per key and day to sort, even for frequently overwritten keys.
    """
    daily_states = (
        _build_object_changelog(inventory, logs, settings)
        .groupBy(
            "key",
            F.greatest(utc_date("time"), F.lit(days.start.date())).alias("usage_date"),
        )
        .agg(
            F.expr("max(struct(time, is_removal, coalesce(size, 0) AS size)) AS state")
        )
        .select("key", "usage_date", "state.*")
        .selectExpr(
            "key",
            "usage_date",
            "if(is_removal, 0, 1) AS n_objects",
            "if(is_removal, 0, size) AS bytes",
        )
    )
    measures = ("n_objects", "bytes")
    key_window, workspace_window = (
        Window.partitionBy(name).orderBy("usage_date") for name in ("key", "workspace")
    )
    daily_deltas = daily_states.select(
        top_level_folder("key").alias("workspace"),
        "usage_date",
        *(
            (F.col(name) - F.lag(name, 1, 0).over(key_window)).alias(name)
            for name in measures
        ),
    )
    # The date spine fills in days without changes, and its null measures mark the rows to keep in the output.
    return (
        daily_deltas.unionByName(
            build_workspace_days(workspaces, days), allowMissingColumns=True
        )
        .groupBy("workspace", "usage_date")
        .agg(
            F.expr("bool_or(bytes IS NULL) AS is_reported"),
            *(sum_where(name).alias(name) for name in measures),
        )
        .withColumns({name: F.sum(name).over(workspace_window) for name in measures})
        .filter("is_reported")
        .drop("is_reported")
    )


def _build_object_changelog(
    inventory: DataFrame, logs: DataFrame, settings: Settings
) -> DataFrame:
    """Build a changelog with one write per object in the earliest snapshot, plus later logged writes and removals."""
    first_snapshot_time = min(get_snapshot_times(inventory), default=EPOCH)
    in_bucket = F.col("bucket") == settings.bucket
    is_write = is_successful() & F.expr(
        "operation IN ('REST.PUT.OBJECT', 'REST.COPY.OBJECT')"
    )
    is_removal = (
        is_successful() & F.expr("operation = 'REST.DELETE.OBJECT'")
    ) | F.expr("operation = 'S3.EXPIRE.OBJECT'")
    initial_writes = (
        at_snapshots(inventory, [first_snapshot_time])
        .filter(in_bucket)
        .selectExpr("key", "snapshot_time AS time", "false AS is_removal", "size")
    )
    logged_changes = (
        filter_valid_time_requests(
            logs.filter(in_bucket & F.isnotnull("key") & (is_write | is_removal))
        )
        .filter(F.col("request_time") > timestamp_literal(first_snapshot_time))
        .withColumns({"key": percent_decode("key"), "is_removal": is_removal})
        .selectExpr("key", "request_time AS time", "is_removal", "objectsize AS size")
    )
    return initial_writes.unionByName(logged_changes)


def compute_folder_sizes(objects: DataFrame) -> DataFrame:
    """Compute folder sizes at every depth. Objects are pre-aggregated by parent folder before the rollup."""
    parent_folder = F.expr(
        "left(key, length(key) - length(substring_index(key, '/', -1))) AS own_folder"
    )
    return (
        objects.filter("contains(key, '/')")
        .groupBy("bucket", parent_folder)
        .agg(F.expr("count(*) AS n_objects"), sum_where("size").alias("bytes"))
        .withColumn("names", F.split("own_folder", "/"))
        .withColumn("depth", F.expr("explode(sequence(1, size(names) - 1))"))
        .groupBy(
            "bucket",
            F.expr("array_join(slice(names, 1, depth), '/') || '/' AS folder"),
            "depth",
        )
        .agg(
            F.expr("sum(n_objects) AS n_objects"),
            F.expr("sum(bytes) AS bytes"),
            sum_where("bytes", "depth = size(names) - 1").alias("own_bytes"),
        )
    )


def cold_storage(
    inventory: DataFrame,
    logs: DataFrame,
    workspaces: Workspaces,
    settings: Settings,
    idle_for: DurationLike = "30d",
) -> DataFrame:
    """Summarize data in the latest snapshot not read or modified for ``idle_for``, by workspace and storage class."""
    latest_snapshot_time = max(get_snapshot_times(inventory), default=EPOCH)
    cutoff = timestamp_literal(latest_snapshot_time - parse_interval(idle_for))
    recent_reads = get_object_reads(logs, settings).filter(
        F.col("request_time").between(cutoff, timestamp_literal(latest_snapshot_time))
    )
    is_cold = F.isnull("was_read") & (
        F.isnull("last_modified") | (F.col("last_modified") < cutoff)
    )
    return (
        get_owned_objects(
            at_snapshots(inventory, [latest_snapshot_time]), workspaces, settings
        )
        .join(
            recent_reads.select("key").distinct().withColumn("was_read", F.lit(True)),
            "key",
            "left",
        )
        .withColumn("is_cold", is_cold)
        .groupBy(
            "workspace", F.expr("coalesce(storage_class, 'UNKNOWN') AS storage_class")
        )
        .agg(
            F.expr("count(*) AS n_objects"),
            sum_where("size").alias("bytes"),
            F.expr("count_if(is_cold) AS cold_objects"),
            sum_where("size", "is_cold").alias("cold_bytes"),
        )
    )


def summarize_duplicate_storage(
    inventory: DataFrame, workspaces: Workspaces, settings: Settings
) -> DataFrame:
    """Summarize duplicate content in the latest snapshot, both within each workspace and across workspaces.

    Shared bytes are computed by subtracting content exclusive to one workspace. This needs only aggregations,
    which avoids joining widely shared content back to its workspaces.
    """
    content_counts = materialize(
        get_owned_objects(
            get_latest_snapshot(inventory).filter("etag IS NOT NULL AND size > 0"),
            workspaces,
            settings,
        )
        .groupBy("workspace", "etag", "size")
        .agg(F.expr("count(*) AS copies"))
    )
    exclusive_content = (
        content_counts.groupBy("etag", "size")
        .agg(F.expr("count(*) AS holders"), F.expr("min(workspace) AS workspace"))
        .filter("holders = 1")
        .selectExpr("workspace", "size AS exclusive_size")
    )
    return (
        content_counts.unionByName(exclusive_content, allowMissingColumns=True)
        .groupBy("workspace")
        .agg(
            sum_where("size * copies").alias("bytes"),
            sum_where("copies - 1").alias("extra_copies"),
            sum_where("size * (copies - 1)").alias("extra_bytes"),
            (sum_where("size") - sum_where("exclusive_size")).alias("shared_bytes"),
        )
    )
