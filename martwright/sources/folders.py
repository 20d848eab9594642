"""Folder operations on any Hadoop-compatible file system."""

from collections.abc import Iterator
from dataclasses import dataclass
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A path accessed with the session's Hadoop configuration and credentials."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def locate(self) -> tuple[JavaObject, JavaObject]:
        """Return the Hadoop ``FileSystem`` and ``Path`` for this folder."""
        hadoop_path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )

    def uri(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        file_system, hadoop_path = self.locate()
        return file_system.makeQualified(hadoop_path).toString()

    def exists(self) -> bool:
        file_system, hadoop_path = self.locate()
        return file_system.exists(hadoop_path)

    def names(self) -> list[str]:
        """List entry names in sorted order, excluding those that Spark treats as hidden."""
        return sorted(self._names_from_last())

    def last_name(self) -> str | None:
        """Return the last entry of :meth:`names` without fetching the others."""
        return next(self._names_from_last(), None)

    def file_count(self) -> int:
        """Count files recursively without fetching their names."""
        file_system, hadoop_path = self.locate()
        return file_system.getContentSummary(hadoop_path).getFileCount()

    def read_text(self, name: str) -> str:
        file_system, hadoop_path = (self / name).locate()
        stream = file_system.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        file_system, target_path = (self / name).locate()
        _, temp_path = (self / f"_draft-{uuid4().hex}").locate()
        stream = file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if file_system.exists(target_path) or not file_system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"another writer has published {self.path}/{name}")

    def _names_from_last(self) -> Iterator[str]:
        # Unlike listStatus, globStatus returns sorted results.
        file_system, visible_glob = (self / "[^_.]*").locate()
        entries = file_system.globStatus(visible_glob) or []
        return (
            entries[index].getPath().getName()
            for index in reversed(range(len(entries)))
        )
