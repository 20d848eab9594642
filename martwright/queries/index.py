"""Discover the predefined queries and index them by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from martwright.queries import (
    analytics,
    checks,
    diagnostics,
    files,
    learning,
    merges,
    models,
    streams,
    suites,
)

_MODULES = (
    files,
    models,
    merges,
    suites,
    checks,
    diagnostics,
    analytics,
    streams,
    learning,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and not name.startswith("_")
    }
