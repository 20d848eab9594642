"""Names such as ``gold.daily_revenue`` in Spark's own catalog, for other sessions to read by.

Every name is a view, because a view's definition changes in one step. The view of a stored table
reads an external table whose partitions are exactly the folders of one version. Nothing is
copied, and dropping any of these entries removes no file.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from hashlib import md5
from typing import Literal

from pyspark.sql import SparkSession

from martwright.sources.folders import Folder
from martwright.sources.tables import NULL_PARTITION, WRITE_COLUMN, Table

Kind = Literal["table", "view"]

_VERSIONS = "martwright_versions"
_KIND = "martwright.kind"


@dataclass(frozen=True)
class NamePublisher:
    """Publishes views to the Spark catalog. Each namespace gets an empty folder under ``home``."""

    home: Folder

    def publish_table(self, layer: str, name: str, table: Table) -> None:
        """Point the view at the table's current version and drop stale external tables."""
        spark, (schema, folders) = self.home.spark, table.contents()
        data_uri = (table.folder / "data").uri()
        prefix = f"{layer}__{name}__"
        version_table = (
            prefix + md5(repr((data_uri, schema, folders)).encode()).hexdigest()
        )
        partition_column = table.layout.partition_by
        self._create_namespace(_VERSIONS)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {_VERSIONS}.{version_table} "
            f"({schema.toNullable().toDDL()}, {WRITE_COLUMN} STRING) USING parquet "
            f"PARTITIONED BY ({', '.join(filter(None, [WRITE_COLUMN, partition_column]))}) "
            f"LOCATION {_sql_string_literal(data_uri)}"
        )
        if folders:
            partitions = " ".join(map(_partition_clause, folders))
            spark.sql(
                f"ALTER TABLE {_VERSIONS}.{version_table} ADD IF NOT EXISTS {partitions}"
            )
        visible_columns = column_list(
            column for column in schema.names if not column.startswith("_")
        )
        self.publish_query(
            layer,
            name,
            f"SELECT {visible_columns} FROM {_VERSIONS}.{version_table}",
            "table",
        )
        for entry in spark.sql(
            f"SHOW TABLES IN {_VERSIONS} LIKE '{prefix}*'"
        ).collect():
            if entry.tableName != version_table:
                spark.sql(f"DROP TABLE {_VERSIONS}.{entry.tableName}")

    def publish_query(
        self, layer: str, name: str, query: str, kind: Kind = "view"
    ) -> None:
        """Create or update a view for a query over other catalog entries or files."""
        spark = self.home.spark
        view = f"{layer}.{name}"
        properties = f"('{_KIND}' = '{kind}')"
        self._create_namespace(layer)
        if spark.catalog.tableExists(view):
            if published_kind(spark, layer, name) is None:
                raise ValueError(f"{view} exists, and was not published by martwright")
            spark.sql(f"ALTER VIEW {view} AS {query}")
        else:
            spark.sql(f"CREATE VIEW {view} TBLPROPERTIES {properties} AS {query}")

    def _create_namespace(self, namespace: str) -> None:
        location = _sql_string_literal((self.home / namespace).uri())
        self.home.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {location}"
        )


def has_metastore(spark: SparkSession) -> bool:
    """Return whether the catalog is persistent rather than scoped to this application."""
    return spark.conf.get("spark.sql.catalogImplementation") != "in-memory"


def published_kind(spark: SparkSession, layer: str, name: str) -> Kind | None:
    """Return an entry's kind (table or view), or ``None`` if martwright did not publish it."""
    return dict(spark.sql(f"SHOW TBLPROPERTIES {layer}.{name}").collect()).get(_KIND)


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def column_list(names: Iterable[str]) -> str:
    return ", ".join(map(quoted, names))


def _sql_string_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _partition_clause(folder: str) -> str:
    assignments = [
        f"{column} = {'NULL' if value == NULL_PARTITION else _sql_string_literal(value)}"
        for column, value in (segment.split("=") for segment in folder.split("/"))
    ]
    return f"PARTITION ({', '.join(assignments)})"
