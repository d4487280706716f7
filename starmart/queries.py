"""Query registry. Each query takes a session and a data directory, and is defined in a package's ``queries`` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "model",
    "reports",
    "plans",
    "loading",
    "quality",
    "changes",
    "analytics",
    "streaming",
    "learning",
)


def named_queries() -> dict[str, Query]:
    """Return the public functions defined in every ``queries`` module, keyed by name."""
    modules = (import_module(f"starmart.{package}.queries") for package in PACKAGES)
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
