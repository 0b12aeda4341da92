"""A small JSON state store that persists across restarts."""

import json
from typing import Any

from pyspark.sql import SparkSession

from bucketmeter.filesystem import HadoopPath


class Journal:
    """A single-writer commit log of numbered JSON files. The latest file holds the current ``state``."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = HadoopPath(spark, path)
        entries = [name for name in self._folder.list() if name.endswith(".json")]
        self._number = int(entries[-1].removesuffix(".json")) if entries else 0
        self.state: dict[str, Any] = (
            json.loads(self._folder.read_text(entries[-1])) if entries else {}
        )

    def commit(self, **changes: Any) -> None:
        """Update the state atomically. Raises ``FileExistsError`` if another writer already committed this version."""
        state = self.state | changes
        self._folder.write_text(f"{self._number + 1:012d}.json", json.dumps(state))
        self._number, self.state = self._number + 1, state
