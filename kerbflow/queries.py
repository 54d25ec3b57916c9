"""Registry of the named queries that can run against a data directory."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from kerbflow import plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the ``queries`` modules, keyed by name."""
    modules = (
        module.name
        for package in (plans, streaming)
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
        if module.name.endswith(".queries")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(
            import_module(module), inspect.isfunction
        )
        if function.__module__ == module and not name.startswith("_")
    }
