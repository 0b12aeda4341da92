"""Measure storage usage from object listings and inventory snapshots."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bucketmeter.functions.quantities import sum_where
from bucketmeter.functions.times import timestamp_literal, timestamp_array_literal
from bucketmeter.operators.attribution import (
    attribute_by_top_level_name,
    with_top_level_name,
)
from bucketmeter.operators.records import to_rate_samples
from bucketmeter.operators.workspaces import Workspaces
from bucketmeter.periods import TimestampLike, from_micros
from bucketmeter.settings import Settings


def get_snapshot_times(inventory: DataFrame) -> list[datetime]:
    """Return the sorted snapshot timestamps. Only one value is collected per snapshot, regardless of its size."""
    times = inventory.selectExpr("unix_micros(snapshot_time)").distinct().collect()
    return sorted(from_micros(micros) for (micros,) in times)


def at_snapshots(inventory: DataFrame, times: Sequence[TimestampLike]) -> DataFrame:
    """Filter to the given snapshots. The predicate is pushed down to the scan, so other snapshots are skipped."""
    return inventory.filter(
        F.col("snapshot_time").isin([timestamp_literal(time) for time in times])
    )


def get_latest_snapshot(inventory: DataFrame) -> DataFrame:
    """Return the rows of the most recent snapshot."""
    return at_snapshots(inventory, get_snapshot_times(inventory)[-1:])


def next_snapshot_time(times: Sequence[TimestampLike]) -> Column:
    """Return the timestamp that follows a row's ``snapshot_time`` in the sorted ``times``, or null for the last."""
    return F.get(
        timestamp_array_literal(times),
        F.array_position(timestamp_array_literal(times), F.col("snapshot_time")).cast(
            "int"
        ),
    )


def aggregate_by_top_level_name(
    objects: DataFrame, settings: Settings, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the shared bucket's ``n_objects`` and ``bytes`` per top-level name and the ``by`` columns."""
    grouped = with_top_level_name(objects, settings).groupBy(
        *by, "top_name", "in_folder"
    )
    return grouped.agg(
        F.count("*").alias("n_objects"), sum_where("size").alias("bytes")
    )


def aggregate_charged_storage(
    objects: DataFrame,
    workspaces: Workspaces,
    settings: Settings,
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate ``n_objects`` and ``bytes`` per charged workspace, top-level name and the ``by`` columns.

    Objects are pre-aggregated by top-level name, so the prefix join processes one row per folder, not per object.
    """
    return attribute_by_top_level_name(
        aggregate_by_top_level_name(objects, settings, by), workspaces, settings
    )


def sum_workspace_storage(
    charged: DataFrame, workspaces: Workspaces, times: Sequence[TimestampLike]
) -> DataFrame:
    """Sum charged ``bytes`` per workspace and ``snapshot_time`` in ``times``; empty workspaces get 0."""
    return (
        charged.select("workspace", "snapshot_time", "bytes")
        .unionByName(
            workspaces.each_with(
                "snapshot_time", timestamp_array_literal(times), len(times)
            ),
            allowMissingColumns=True,
        )
        .groupBy("workspace", "snapshot_time")
        .agg(sum_where("bytes").alias("bytes"))
    )


def build_storage_samples(
    objects: DataFrame,
    workspaces: Workspaces,
    settings: Settings,
    sample_time: TimestampLike,
) -> DataFrame:
    """Build one storage sample per workspace from an object listing taken at ``sample_time``."""
    charged = aggregate_charged_storage(objects, workspaces, settings).withColumn(
        "snapshot_time", timestamp_literal(sample_time)
    )
    return to_rate_samples(sum_workspace_storage(charged, workspaces, [sample_time]))


def compute_snapshot_sizes(
    inventory: DataFrame, workspaces: Workspaces, settings: Settings
) -> DataFrame:
    """Compute the charged ``bytes`` of every workspace in every inventory snapshot."""
    charged = aggregate_charged_storage(
        inventory, workspaces, settings, by=["snapshot_time"]
    )
    return sum_workspace_storage(charged, workspaces, get_snapshot_times(inventory))
