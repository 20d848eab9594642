"""Versioned Parquet tables with atomic, manifest-based commits.

Spark cannot overwrite Parquet files that it is reading, and an interrupted overwrite loses
the table. Every write therefore goes to a new folder, and a small manifest then records which
folders make up the table::

    silver_sales/data/write=v1-9f2c.../order_month=2024-01-01/*.parquet
    silver_sales/listings/00000001.json

Readers see the previous version until the manifest is committed. Concurrent writers are not
supported.
"""

import json
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StructType

from martwright.functions.derived import (
    Formulas,
    restore_derived_values,
    strip_derived_values,
)
from martwright.sources.folders import Folder

WRITE_COLUMN = "write"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Hex keys dominate the row size. Zstandard halves them, whereas Snappy does not compress them.
_COMPRESSION = "zstd"


@dataclass(frozen=True)
class Layout:
    """The partitioning and clustering of a table's files.

    Attributes:
        cluster_by: Columns to cluster and sort the rows by, in order.
        partition_by: A low-cardinality date or integer column, such as a month. Each partition
            has its own folder and can be read or overwritten independently.
        formulas: Returns the formulas for derived columns, excluding the layout keys. These
            columns are stored normally, but are not carried through the shuffle and sort.
    """

    cluster_by: tuple[str, ...] = ()
    partition_by: str | None = None
    formulas: Callable[[DataFrame], Formulas] | None = None

    @property
    def keys(self) -> tuple[str, ...]:
        return (
            (self.partition_by, *self.cluster_by)
            if self.partition_by
            else self.cluster_by
        )

    def group(self, df: DataFrame, key_exprs: Sequence[Column] = ()) -> DataFrame:
        """Repartition ``df`` to colocate rows that belong in the same file.

        Clustered layouts are range-partitioned on all keys, enabling data skipping on any of
        them. A row hash is appended as a salt so that a skewed value can span several files.
        If ``df`` does not have the key columns yet, ``key_exprs`` supplies their expressions.
        """
        if self.cluster_by:
            return df.repartitionByRange(
                *(key_exprs or self.keys), F.xxhash64(*df.columns)
            )
        if key_exprs:
            return (
                df.withColumn("_key", key_exprs[0])
                .hint("rebalance", "_key")
                .drop("_key")
            )
        return df.hint("rebalance", self.partition_by)


UNORDERED = Layout()


def publish_view(df: DataFrame, name: str) -> None:
    """Register ``df`` as a temporary view without materializing it."""
    df.createOrReplaceTempView(name)


def write_clustered(
    df: DataFrame,
    path: str,
    layout: Layout,
    is_grouped: bool = False,
    is_sorted: bool = False,
) -> None:
    """Write ``df`` to a new folder, partitioned and clustered according to ``layout``.

    Set ``is_grouped`` to skip the shuffle if :meth:`Layout.group` has already been applied.
    Set ``is_sorted`` to also skip the sort if the rows are already ordered by the layout keys.
    """
    if layout.keys and not is_sorted:
        formulas = layout.formulas(df) if layout.formulas and not is_grouped else {}
        clustered_df = (
            df if is_grouped else layout.group(strip_derived_values(df, formulas))
        )
        clustered_df = clustered_df.sortWithinPartitions(*layout.keys)
        df = (
            restore_derived_values(clustered_df, formulas).select(*df.columns)
            if formulas
            else clustered_df
        )
    df.write.parquet(path, partitionBy=layout.partition_by, compression=_COMPRESSION)


@dataclass(frozen=True)
class _Manifest:
    number: int = 0
    schema: dict = field(default_factory=dict)
    folders: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)


@dataclass(frozen=True)
class Table:
    """A versioned table. Each write commits its data and ``notes`` metadata atomically."""

    folder: Folder
    layout: Layout = UNORDERED

    def exists(self) -> bool:
        return (self.folder / "listings").last_name() is not None

    def version(self) -> int:
        """Return the current version, which is the number of commits."""
        return self._listing().number

    def notes(self) -> dict:
        """Return the progress metadata recorded in the latest commit."""
        return self._listing().notes

    def contents(self) -> tuple[StructType, list[str]]:
        """Return the current version's schema and its folders relative to ``data``."""
        manifest = self._listing()
        if not manifest.number:
            raise FileNotFoundError(f"no table is stored at {self.folder.path}")
        return StructType.fromJson(manifest.schema), manifest.folders

    def read(
        self, partitions: Collection[str] | None = None, with_hidden: bool = False
    ) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later writes.

        Columns with a leading underscore are internal and omitted unless ``with_hidden`` is set.
        """
        data_folder, (schema, folders) = self.folder / "data", self.contents()
        paths = [
            (data_folder / folder).path
            for folder in folders
            if partitions is None or _parse_partition(folder) in partitions
        ]
        columns = [
            name for name in schema.names if with_hidden or not name.startswith("_")
        ]
        reader = self.folder.spark.read.schema(schema.add(WRITE_COLUMN, "string"))
        return (
            reader.option("basePath", data_folder.path).parquet(*paths).select(*columns)
        )

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        notes: dict | None = None,
        is_grouped: bool = False,
        is_sorted: bool = False,
    ) -> None:
        """Overwrite the table, or only the given partitions, with ``df``."""
        manifest = self._listing()
        retained_folders = [
            folder
            for folder in manifest.folders
            if partitions is not None and _parse_partition(folder) not in partitions
        ]
        self._publish(
            manifest.number + 1,
            df,
            retained_folders,
            notes or {},
            is_grouped,
            is_sorted,
        )

    def create_if_missing(self, build_df: Callable[[], DataFrame]) -> None:
        """Create the table from ``build_df()`` if it does not exist."""
        if not self.exists():
            self.replace(build_df())

    def append(self, df: DataFrame) -> None:
        """Append ``df``, creating the table if it does not exist."""
        manifest = self._listing()
        self._publish(manifest.number + 1, df, manifest.folders, manifest.notes)

    def partitions(self) -> dict[str, list[str]]:
        """Map each partition to its folders, which change if and only if it is written to."""
        folders_by_partition: dict[str, list[str]] = {}
        for folder in self._listing().folders:
            folders_by_partition.setdefault(_parse_partition(folder), []).append(folder)
        return folders_by_partition

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the names of the partitions that ``df`` would be written to."""
        partition_column = self.layout.partition_by
        values = (
            df.select(partition_column)
            .distinct()
            .select(F.col(partition_column).cast("string"))
            .collect()
        )
        return {f"{partition_column}={value or NULL_PARTITION}" for (value,) in values}

    def superseded_paths(self) -> list[str]:
        """Return the paths the table no longer references, for a retention job to expire."""
        manifest = self._listing()
        data_folder = self.folder / "data"
        active_partitioned_writes = {
            folder.partition("/")[0] for folder in manifest.folders if "/" in folder
        }
        written_folders = {
            folder
            for write_folder in data_folder.names()
            if _parse_write_version(write_folder) <= manifest.number
            for folder in self._folders_of(
                write_folder, by_partition=write_folder in active_partitioned_writes
            )
        }
        return [
            (data_folder / folder).path
            for folder in sorted(written_folders - set(manifest.folders))
        ]

    def _listing(self) -> _Manifest:
        manifest_folder = self.folder / "listings"
        latest_file = manifest_folder.last_name()
        return (
            _Manifest(**json.loads(manifest_folder.read_text(latest_file)))
            if latest_file
            else _Manifest()
        )

    def _folders_of(self, write_folder: str, by_partition: bool) -> list[str]:
        if not by_partition:
            return [write_folder]
        return [
            f"{write_folder}/{name}"
            for name in (self.folder / "data" / write_folder).names()
        ]

    def _publish(
        self,
        version: int,
        df: DataFrame,
        retained_folders: Sequence[str],
        notes: dict,
        is_grouped: bool = False,
        is_sorted: bool = False,
    ) -> None:
        partition_column = self.layout.partition_by
        if partition_column and not isinstance(
            df.schema[partition_column].dataType, DateType | IntegralType
        ):
            raise ValueError(
                f"cannot partition by {partition_column}: it is neither a date nor an integer"
            )
        write_folder = f"{WRITE_COLUMN}=v{version}-{uuid4().hex}"
        write_clustered(
            df,
            (self.folder / "data" / write_folder).path,
            self.layout,
            is_grouped,
            is_sorted,
        )
        new_folders = self._folders_of(
            write_folder, by_partition=partition_column is not None
        )
        manifest = _Manifest(
            version, df.schema.jsonValue(), [*retained_folders, *new_folders], notes
        )
        (self.folder / "listings").publish_text(
            f"{version:08d}.json", json.dumps(asdict(manifest))
        )


def _parse_partition(folder: str) -> str:
    return folder.partition("/")[2]


def _parse_write_version(write_folder: str) -> int:
    return int(write_folder.removeprefix(f"{WRITE_COLUMN}=v").partition("-")[0])
