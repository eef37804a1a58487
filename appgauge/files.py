"""Directory listings and small control file I/O through the cluster's Hadoop FileSystem API."""

from __future__ import annotations

import re
from urllib.parse import quote
from uuid import uuid4

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the file system containing ``root``: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._fs.isDirectory(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, which resolves identically in any process."""
        return self._fs.makeQualified(self._path(path)).toString()

    def names(self, path: str) -> list[str]:
        """List a directory's entry names in sorted order, skipping hidden ones as Spark does."""
        if not self.exists(path):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(path))
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def matching(self, pattern: str) -> list[str]:
        """Return the paths that match a Hadoop glob."""
        return [
            status.getPath().toString()
            for status in self._fs.globStatus(self._path(pattern))
        ]

    def read_bytes(self, path: str) -> bytes:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        self.publish(path, text.encode("utf-8"))

    def publish(self, path: str, content: bytes) -> None:
        """Write a new file atomically. An existing file is never overwritten."""
        target = self._path(path)
        temp_path = self._path(target.getParent(), f"_draft-{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._fs.exists(target) or not self._fs.rename(temp_path, target):
            raise FileExistsError(path)


def get_worker_file_system(qualified_path: str) -> tuple[FileSystem, str]:
    """Resolve a URI to a PyArrow file system and path, since Python workers cannot use Hadoop."""
    return FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", qualified_path), safe=":/@")
    )


class TemporaryFolder(HadoopFileSystem):
    """A uniquely named temporary directory, deleted by `discard` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, parent)
        self.folder = f"{parent.rstrip('/')}/appgauge-{label}-{uuid4().hex}"
        self._own = self._path(self.folder)
        self._fs.mkdirs(self._own)
        self._fs.deleteOnExit(self._own)

    def discard(self) -> None:
        self._fs.delete(self._own, True)
        self._fs.cancelDeleteOnExit(self._own)
