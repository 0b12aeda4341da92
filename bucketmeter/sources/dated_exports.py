"""Recurring listing exports: inventory snapshots and versions of the access-point listing."""

from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime
from functools import reduce
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

from bucketmeter.filesystem import HadoopPath
from bucketmeter.functions.times import timestamp_literal
from bucketmeter.operators.workspaces import Workspaces
from bucketmeter.periods import TimestampLike, utc
from bucketmeter.settings import Settings
from bucketmeter.sources.listings import read_access_points, read_object_inventory

COMPLETION_MARKER = "COMPLETE"

# Splits sorted timestamps into consecutive groups that share the same workspaces. Streams call it on every publish.
WorkspaceResolver = Callable[
    [Sequence[datetime]], Iterator[tuple[Workspaces, list[datetime]]]
]

_TIMESTAMP_FORMAT = "%Y%m%dT%H%M%S.%fZ"


class DatedExports:
    """Timestamped folders (e.g. ``20250301T030000Z``) with files in ``data`` and a ``COMPLETE`` marker written last."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._folder = HadoopPath(spark, root)

    def add(
        self, export_time: TimestampLike, write_fn: Callable[[str], object]
    ) -> None:
        """Call ``write_fn`` with the data path for ``export_time``, then mark the export as complete."""
        name = utc(export_time).strftime(_TIMESTAMP_FORMAT)
        write_fn(self._data(name))
        self._folder.write_text(f"{name}/{COMPLETION_MARKER}", "complete\n")

    def follow(self) -> DataFrame:
        """Stream the folder ``name`` of each export as it completes. The marker file must not be empty."""
        markers = self.spark.readStream.text(
            f"{self._folder.path}/*/{COMPLETION_MARKER}"
        )
        return markers.selectExpr("split_part(_metadata.file_path, '/', -2) AS name")

    def snapshots(self, names: Sequence[str], file_format: str) -> DataFrame:
        """Read and union the named inventory exports, adding a ``snapshot_time`` column."""

        def read_snapshot(name: str) -> DataFrame:
            objects = read_object_inventory(self.spark, self._data(name), file_format)
            return objects.withColumn("snapshot_time", timestamp_literal(name))

        return reduce(DataFrame.union, map(read_snapshot, names))

    def roster(self, settings: Settings) -> WorkspaceResolver:
        """Return a resolver that looks up workspaces in the latest access-point export as of each timestamp.

        Timestamps before the first export fall back to that export.
        """

        def resolve_workspaces(
            timestamps: Sequence[datetime],
        ) -> Iterator[tuple[Workspaces, list[datetime]]]:
            names = sorted(
                (
                    name
                    for name in self._folder.list()
                    if self._folder.exists(f"{name}/{COMPLETION_MARKER}")
                ),
                key=utc,
            )
            if not names:
                raise FileNotFoundError(
                    f"{self._folder.path} holds no complete export of the access points"
                )
            for index, group in groupby(
                timestamps, lambda ts: max(bisect_right(names, ts, key=utc) - 1, 0)
            ):
                yield Workspaces.discover(
                    read_access_points(self.spark, self._data(names[index])), settings
                ), [*group]

        return resolve_workspaces

    def _data(self, name: str) -> str:
        return f"{self._folder.path}/{name}/data"


def current_workspace_resolver(
    discover_fn: Callable[[], Workspaces],
) -> WorkspaceResolver:
    """Return a resolver that calls ``discover_fn`` on every lookup, for listings without version history."""
    return lambda timestamps: iter([(discover_fn(), list(timestamps))])
