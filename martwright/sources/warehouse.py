"""The warehouse root directory for all stored tables, with one namespace per layer."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from martwright.sources.folders import Folder
from martwright.sources.names import NamePublisher, has_metastore
from martwright.sources.scratch import scratch_folder
from martwright.sources.tables import UNORDERED, Layout, Table


@dataclass(frozen=True)
class Warehouse:
    """Stores tables at ``<root>/<layer>/<name>``, with streaming checkpoints under the same root.

    If ``publishes`` is true, each written model is registered in Spark as ``<layer>.<name>``.
    """

    root: Folder
    publishes: bool = True

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "Warehouse":
        return cls(Folder(spark, path))

    @classmethod
    def temporary(cls, spark: SparkSession, publishes: bool = False) -> "Warehouse":
        """Create an empty, application-scoped warehouse. Registered names must not outlive it."""
        if publishes and has_metastore(spark):
            raise ValueError(
                "a temporary warehouse cannot publish its models to a metastore"
            )
        return cls(scratch_folder(spark, "warehouse"), publishes)

    @property
    def spark(self) -> SparkSession:
        return self.root.spark

    @property
    def names(self) -> NamePublisher:
        return NamePublisher(self.root / "_namespaces")

    def table(self, layer: str, name: str, layout: Layout = UNORDERED) -> Table:
        return Table(self.root / layer / name, layout)

    def tables(self) -> list[Table]:
        """List all stored tables, for reads and maintenance."""
        layer_dirs = (self.root / layer for layer in self.root.names())
        candidates = (
            Table(folder / name) for folder in layer_dirs for name in folder.names()
        )
        return [table for table in candidates if table.exists()]

    def checkpoint(self, stream_name: str) -> str:
        return (self.root / "checkpoints" / stream_name).path
