"""Spark session setup and concurrent submission of independent jobs."""

import operator
import warnings
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS = 8

# Above this many shuffle partitions Spark records only the average size of a task's blocks, which
# hides skew from AQE unless the setting below preserves the exact sizes of large blocks.
_MAX_EXACTLY_SIZED_PARTITIONS = 2000
_SKEWED_BLOCK_FACTOR_KEY = "spark.shuffle.accurateBlockSkewedFactor"
_SKEW_JOIN_CONFIG_KEYS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.skewJoin.enabled",
)

_COMMON_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    **dict.fromkeys(_SKEW_JOIN_CONFIG_KEYS, "true"),
    _SKEWED_BLOCK_FACTOR_KEY: "5",
    # Recording a Python call site for every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A build compiles several hundred generated classes, and later stages reuse many of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def create_session(
    local_cores: int | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session in local mode if ``local_cores`` is set, else on spark-submit's master."""
    config = dict(_COMMON_CONFIG)
    if local_cores:
        config |= {
            "spark.master": f"local[{local_cores}]",
            "spark.driver.memory": f"{min(local_cores + 1, 12)}g",
            "spark.sql.shuffle.partitions": str(local_cores),
            # Parsing text costs more than opening a file, so small inputs are split as well.
            "spark.sql.files.openCostInBytes": "512k",
        }
    config |= options or {}
    return SparkSession.builder.appName("martwright").config(map=config).getOrCreate()


def warn_if_skew_handling_disabled(spark: SparkSession) -> None:
    """Warn if the session's config prevents AQE from splitting skewed partitions."""
    for config_key in _SKEW_JOIN_CONFIG_KEYS:
        if spark.conf.get(config_key, "true").lower() != "true":
            warnings.warn(
                f"start Spark with {config_key}=true to split hot keys", stacklevel=2
            )
    uses_avg_sizes = (
        int(spark.conf.get("spark.sql.shuffle.partitions"))
        > _MAX_EXACTLY_SIZED_PARTITIONS
    )
    if uses_avg_sizes and float(spark.conf.get(_SKEWED_BLOCK_FACTOR_KEY, "-1")) <= 0:
        warnings.warn(
            f"start Spark with {_SKEWED_BLOCK_FACTOR_KEY}=5 to split hot keys",
            stacklevel=2,
        )


def parallel_map(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``job`` to the items concurrently so small tables do not leave the cluster idle.

    All jobs finish before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> None:
    """Run independent zero-argument jobs concurrently using :func:`parallel_map`."""
    parallel_map(spark, operator.call, jobs)
