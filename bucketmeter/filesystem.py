"""Basic file and directory operations for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class HadoopPath:
    """A path whose file system is resolved from its URI scheme and the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path_class(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _at(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        """Return whether the entry ``name`` (by default, this path) exists."""
        return self._system.exists(self._at(name))

    def list(self, name: str = "") -> list[str]:
        """Return the sorted entry names in subdirectory ``name`` (by default, this path), or ``[]`` if missing."""
        if not self.exists(name):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._system.listStatus(self._at(name))
        )

    def data_files(self, name: str) -> dict[str, int]:
        """Map file names to sizes for the subdirectory or file ``name``, skipping hidden and metadata files."""
        sizes = {
            entry.getPath().getName(): entry.getLen()
            for entry in self._system.listStatus(self._at(name))
        }
        return {
            file: size
            for file, size in sizes.items()
            if not file.startswith(("_", "."))
        }

    def qualified(self) -> str:
        """Return the fully qualified path, with scheme and authority, as it appears in file listings."""
        return self._system.makeQualified(self._at("")).toString()

    def make(self, name: str = "") -> None:
        """Create the subdirectory ``name`` (by default, this path) and any missing parents."""
        if not self.exists(name):
            self._system.mkdirs(self._at(name))

    def move(self, name: str, target: str) -> None:
        """Rename an entry. An existing target is never overwritten."""
        if self.exists(target) or not self._system.rename(
            self._at(name), self._at(target)
        ):
            raise FileExistsError(f"cannot move {name} to {target} in {self.path}")

    def set_time(self, name: str, millis: int) -> None:
        """Set a file's modification time, in epoch milliseconds."""
        self._system.setTimes(self._at(name), millis, -1)

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._system.open(self._at(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write UTF-8 text atomically using ``write_bytes``."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._system.create(self._at(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_name, name)
