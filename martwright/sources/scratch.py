"""Materialization of intermediate results in the cluster's shared checkpoint directory.

These files survive executor loss. Each use gets a new, randomly named folder, and these
folders are the only data this library ever deletes.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from martwright.sources.folders import Folder


def scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Create an empty temporary folder that is deleted when the application exits."""
    folder = Folder(spark, _shared_root(spark)) / f"{prefix}-{uuid4().hex}"
    file_system, hadoop_path = folder.locate()
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` and read it back to truncate its lineage and give Spark size statistics."""
    return _write_and_read(df, scratch_folder(df.sparkSession, "step"))


@contextmanager
def materialized(df: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files when the context exits."""
    folder = scratch_folder(df.sparkSession, "step")
    try:
        yield _write_and_read(df, folder)
    finally:
        _delete_folder(folder)


class LoopState:
    """Materializes each iteration's state and deletes the previous iteration's files."""

    def __init__(self) -> None:
        self._folder: Folder | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        previous_folder, self._folder = self._folder, scratch_folder(
            df.sparkSession, "step"
        )
        state = _write_and_read(df, self._folder)
        if previous_folder:
            _delete_folder(previous_folder)
        return state


def _delete_folder(folder: Folder) -> None:
    file_system, hadoop_path = folder.locate()
    file_system.cancelDeleteOnExit(hadoop_path)
    file_system.delete(hadoop_path, True)


def _write_and_read(df: DataFrame, folder: Folder) -> DataFrame:
    path = (folder / "rows").path
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    # In local mode tasks run in the driver, so they all share the local temp directory.
    return tempfile.gettempdir()
