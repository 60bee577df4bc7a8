"""Registry of query entry points that take `(spark, data_dir)`."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_PACKAGES = (
    "plans.cleaning",
    "plans.warehouse",
    "plans.quality",
    "plans.deliveries",
    "plans.feed",
    "plans.funds",
    "plans.investors",
    "plans.models",
    "streaming",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each package's `queries` module, keyed by name."""
    modules = [import_module(f"fundloom.{package}.queries") for package in _PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
