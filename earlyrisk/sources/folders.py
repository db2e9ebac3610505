"""Read and write small files on any file system Spark supports: local, HDFS or an object store."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class HadoopFolder:
    """A folder on one of the session's Hadoop file systems."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def names(self) -> list[str]:
        """Return the sorted names of the files and subfolders, without recursing."""
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._hadoop_path(self.path))
        )

    def size(self) -> int:
        """Return the folder's total size in bytes, including subfolders."""
        return self._files.getContentSummary(self._hadoop_path(self.path)).getLength()

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._at(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def read_start(self, name: str, size: int) -> bytes:
        """Read up to the first ``size`` bytes without loading the whole file."""
        with closing(self._files.open(self._at(name))) as stream:
            return bytes(stream.readNBytes(size))

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        with closing(self._files.create(self._at(temp_name), False)) as stream:
            stream.write(bytearray(content))
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        if self.has(new_name) or not self._files.rename(
            self._at(name), self._at(new_name)
        ):
            raise FileExistsError(f"{self.path}/{new_name}")

    @contextmanager
    def replacing(self, name: str) -> Iterator[str]:
        """Yield a staging path whose contents replace the subfolder ``name`` if the block succeeds.

        The previous contents are not deleted but moved to ``_superseded-<name>-<id>``, which table readers skip.
        """
        staging_name = f"_draft-{uuid.uuid4().hex}"
        backup_name = f"_superseded-{name}-{uuid.uuid4().hex}"
        yield f"{self.path}/{staging_name}"
        try:
            if self.has(name):
                self.rename(name, backup_name)
            self.rename(staging_name, name)
        finally:
            if self.has(backup_name) and not self.has(name):
                self.rename(backup_name, name)

    def make_disposable(self, prefix: str) -> tuple[str, Callable[[], object]]:
        """Create a uniquely named temporary subfolder and return its path and a cleanup function."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        temp_path = self._at(name)
        self._files.mkdirs(temp_path)
        return f"{self.path}/{name}", lambda: self._files.delete(temp_path, True)
