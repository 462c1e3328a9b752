"""The ready-made queries: functions of a session and a folder of Parquet tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "star",
    "plans",
    "landing",
    "exports",
    "quality",
    "reports",
    "graphs",
    "sketches",
    "models",
    "sources",
    "operators",
)


def discover_queries() -> dict[str, Query]:
    """The queries of all packages, by name."""
    modules = [import_module(f"salesmart.{package}.queries") for package in PACKAGES]
    return {
        name: query
        for module in modules
        for name, query in get_module_queries(module).items()
    }


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """The public functions that a ``queries`` module defines, by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
