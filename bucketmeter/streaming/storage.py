"""Generate storage samples from a stream of inventory snapshots."""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from bucketmeter.functions.quantities import sum_where
from bucketmeter.operators.attribution import (
    attribute_by_top_level_name,
    with_top_level_name,
)
from bucketmeter.operators.records import to_rate_samples
from bucketmeter.operators.storage import (
    at_snapshots,
    get_snapshot_times,
    sum_workspace_storage,
    aggregate_by_top_level_name,
)
from bucketmeter.periods import utc
from bucketmeter.session import cached
from bucketmeter.settings import Settings
from bucketmeter.sinks.targets import RecordTarget
from bucketmeter.sources.dated_exports import DatedExports, WorkspaceResolver
from bucketmeter.streaming.runtime import StreamOptions, with_watermark


def stream_completed_snapshots(
    exports: DatedExports,
    resolve_workspaces: WorkspaceResolver,
    settings: Settings,
    target: RecordTarget,
    options: StreamOptions,
    file_format: str = "parquet",
) -> StreamingQuery:
    """Publish one sample per workspace when a snapshot is marked complete. Snapshots may arrive out of order."""

    def publish_batch(markers: DataFrame, _batch_id: int) -> None:
        names_by_time = {utc(name): name for (name,) in markers.distinct().collect()}

        def get_snapshot_totals(snapshot_times: Sequence[datetime]) -> DataFrame:
            objects = exports.snapshots(
                [names_by_time[time] for time in snapshot_times], file_format
            )
            return aggregate_by_top_level_name(objects, settings, ["snapshot_time"])

        _publish(
            sorted(names_by_time),
            get_snapshot_totals,
            resolve_workspaces,
            settings,
            target,
        )

    return options.start(
        exports.spark,
        exports.follow().writeStream.foreachBatch(publish_batch),
        "marked-samples",
    )


def stream_storage_samples(
    inventory: DataFrame,
    resolve_workspaces: WorkspaceResolver,
    settings: Settings,
    target: RecordTarget,
    options: StreamOptions,
) -> StreamingQuery:
    """Publish one sample per workspace and snapshot from an inventory stream ordered by snapshot time.

    A snapshot may span any number of files and batches. There is no completion marker, so it is considered complete
    once a later snapshot, a heartbeat or the end of input arrives. Until then, its state holds one running total
    per top-level name.
    """

    def publish_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(batch_df):
            _publish(
                get_snapshot_times(batch_df),
                partial(at_snapshots, batch_df),
                resolve_workspaces,
                settings,
                target,
            )

    objects = with_watermark(
        options.with_end(inventory, "snapshot_time"), "snapshot_time"
    ).filter("bucket IS NOT NULL")
    # The union adds a null-name group per snapshot, so snapshots with no billable objects are still emitted.
    totals = (
        with_top_level_name(objects, settings)
        .unionByName(objects.select("snapshot_time"), allowMissingColumns=True)
        .groupBy("snapshot_time", "top_name", "in_folder")
        .agg(sum_where("size").alias("bytes"))
    )
    return options.start_with_end(
        inventory.sparkSession,
        totals.writeStream.foreachBatch(publish_batch),
        "samples",
    )


def _publish(
    snapshot_times: Sequence[datetime],
    get_snapshot_totals: Callable[[Sequence[datetime]], DataFrame],
    resolve_workspaces: WorkspaceResolver,
    settings: Settings,
    target: RecordTarget,
) -> None:
    for workspaces, group_times in (
        resolve_workspaces(snapshot_times) if snapshot_times else ()
    ):
        workspace_sizes = sum_workspace_storage(
            attribute_by_top_level_name(
                get_snapshot_totals(group_times), workspaces, settings
            ),
            workspaces,
            group_times,
        )
        target.publish(
            to_rate_samples(workspace_sizes), {time.date() for time in group_times}
        )
