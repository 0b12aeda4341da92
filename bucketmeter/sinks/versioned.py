"""Atomic writes to partitioned Parquet tables.

Spark's built-in partition overwrite deletes a partition before moving the new one in, so a failure in between
loses data. Here, each change is written to a new folder and then committed with a single journal entry.
"""

import json
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from pathlib import PurePosixPath
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bucketmeter.filesystem import HadoopPath
from bucketmeter.session import create_empty_df
from bucketmeter.sinks.journal import Journal

TARGET_FILE_BYTES = 32 * 2**20
MAX_FOLDERS = 16

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class VersionedTable:
    """A single-writer table with atomic appends and partition overwrites.

    Reads have snapshot isolation: a DataFrame stays pinned to the version it was read from.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, partition_expr: Column
    ):
        """Open the table. ``partition_expr`` must evaluate to a date, a number or a path-safe string."""
        self.spark = spark
        self.schema = schema
        self.partition = partition_expr.cast("string").alias("part")
        self._folder = HadoopPath(spark, path)
        self._journal = Journal(spark, f"{self._folder.path}/_journal")

    @property
    def notes(self) -> dict[str, Any]:
        """Metadata committed alongside the data, such as writer progress."""
        return self._journal.state.get("notes", {})

    @property
    def partitions(self) -> list[str]:
        """The sorted names of all non-empty partitions."""
        return sorted(part for part, paths in self._current.items() if paths)

    @property
    def _current(self) -> dict[str, list[str]]:
        return self._journal.state.get("partitions", {})

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition names for ``df``. Only the names are collected to the driver."""
        return [
            part or _NULL_PARTITION
            for (part,) in df.select(self.partition).distinct().collect()
        ]

    def read(self, partitions: Iterable[Any] | None = None) -> DataFrame:
        """Read the current version of ``partitions`` (default: all) without listing files in other partitions."""
        selected = (
            self._current
            if partitions is None
            else {str(partition) for partition in partitions}
        )
        return self.read_paths(
            path for part in sorted(selected) for path in self._current.get(part, ())
        )

    def read_paths(self, relative_paths: Iterable[str]) -> DataFrame:
        """Read folders or files by their paths relative to the table root."""
        paths = [f"{self._folder.path}/{path}" for path in relative_paths]
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, self.schema)
        )

    def files(self, partition: Any) -> dict[str, int]:
        """Return the size of each active data file in the partition, keyed by path relative to the table root."""
        return {
            path if path.endswith(file) else f"{path}/{file}": size
            for path in self._current.get(str(partition), ())
            for file, size in self._folder.data_files(path).items()
        }

    def append(
        self, df: DataFrame, apart: Column | None = None, **notes: Any
    ) -> list[str]:
        """Atomically append ``df`` and commit ``notes``, returning the paths of the appended data only.

        ``apart`` is a numeric subpartition key: rows with different values go to separate files. A partition with
        more than ``MAX_FOLDERS`` folders from earlier appends is compacted before another is added.
        """
        new_paths = self._write(df, apart)
        self.compact(
            part
            for part in new_paths
            if sum(map(_is_folder, self._current.get(part, ()))) > MAX_FOLDERS
        )
        self._commit(
            {
                part: [*self._current.get(part, ()), *paths]
                for part, paths in new_paths.items()
            },
            notes,
        )
        return list(chain(*new_paths.values()))

    def replace(self, df: DataFrame, emptied: Iterable[str] = (), **notes: Any) -> None:
        """Overwrite the partitions present in ``df`` and clear any others listed in ``emptied``."""
        self._commit({part: [] for part in emptied} | self._write(df), notes)

    def forget(self, partitions: Iterable[str], **notes: Any) -> None:
        """Drop the partitions from the table and commit ``notes``."""
        self._commit({part: [] for part in partitions}, notes)

    def compact(
        self,
        partitions: Iterable[Any] | None = None,
        file_bytes: int = TARGET_FILE_BYTES,
    ) -> None:
        """Merge small files until each partition has at most one under ``file_bytes``. Other files are unchanged."""
        sizes = {
            str(part): self.files(part)
            for part in (self.partitions if partitions is None else partitions)
        }
        small_files = {
            part: [path for path in files if files[path] < file_bytes]
            for part, files in sizes.items()
        }
        small_files = {
            part: paths for part, paths in small_files.items() if len(paths) > 1
        }
        if not small_files:
            return
        # Merged files compress better, so target twice the size. The next pass handles any that are still too small.
        file_counts = {
            part: max(1, sum(map(sizes[part].get, paths)) // (2 * file_bytes))
            for part, paths in small_files.items()
        }
        num_files = F.from_json(F.lit(json.dumps(file_counts)), "map<string, int>")[
            F.coalesce("part", F.lit(_NULL_PARTITION))
        ]
        df = self.read_paths(chain(*small_files.values())).select("*", self.partition)
        salt = F.pmod(
            F.xxhash64("_metadata.file_path", "_metadata.row_index"), num_files
        )
        compacted_paths = self._store(
            df.repartition(sum(file_counts.values()), "part", salt), ["part"]
        )
        large_files = {
            part: sorted(sizes[part].keys() - paths)
            for part, paths in small_files.items()
        }
        self._commit(
            {
                part: [*large_files[part], *compacted_paths[part]]
                for part in small_files
            },
            {},
        )
        self.compact(small_files, file_bytes)

    def superseded(self) -> list[str]:
        """List folders and files not referenced by the current version. Cleanup is left to the table owner."""
        active_paths = {
            PurePosixPath(path) for paths in self._current.values() for path in paths
        }
        ancestor_dirs = {parent for path in active_paths for parent in path.parents}

        def find_unreferenced(folder: PurePosixPath) -> Iterator[PurePosixPath]:
            for path in (
                folder / name
                for name in self._folder.list(str(folder))
                if not name.startswith(("_", "."))
            ):
                if path in ancestor_dirs:
                    yield from find_unreferenced(path)
                elif path not in active_paths:
                    yield path

        write_dirs = [
            PurePosixPath(name)
            for name in self._folder.list()
            if name.startswith("write-")
        ]
        return [
            f"{self._folder.path}/{path}"
            for write_dir in write_dirs
            for path in find_unreferenced(write_dir)
        ]

    def _write(
        self, df: DataFrame, apart: Column | None = None
    ) -> dict[str, list[str]]:
        partition_columns = {"part": self.partition} | (
            {} if apart is None else {"apart": apart}
        )
        # Rebalancing coalesces a small partition into one file and splits a large one across several tasks.
        return self._store(
            df.select(*self.schema.names)
            .withColumns(partition_columns)
            .hint("rebalance", *partition_columns),
            [*partition_columns],
        )

    def _store(
        self, df: DataFrame, partition_columns: list[str]
    ) -> dict[str, list[str]]:
        """Write ``df`` to a new folder and return its leaf folders, grouped by partition."""
        write_dir = f"write-{uuid.uuid4().hex}"
        df.write.parquet(
            f"{self._folder.path}/{write_dir}", partitionBy=partition_columns
        )
        paths = [write_dir]
        for column in partition_columns:
            paths = [
                f"{path}/{name}"
                for path in paths
                for name in self._folder.list(path)
                if name.startswith(column)
            ]
        return {
            part: list(group)
            for part, group in groupby(
                paths, lambda path: path.split("/")[1].partition("=")[2]
            )
        }

    def _commit(self, partitions: dict[str, list[str]], notes: dict[str, Any]) -> None:
        if partitions or notes:
            manifest = {
                part: paths
                for part, paths in (self._current | partitions).items()
                if paths
            }
            self._journal.commit(partitions=manifest, notes=self.notes | notes)


def _is_folder(name: str) -> bool:
    return not name.endswith(".parquet")
