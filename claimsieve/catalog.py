"""Catalog of the named queries that run against a data directory."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_PACKAGES = (
    "plans",
    "detectors",
    "scoring",
    "sources",
    "features",
    "patterns",
    "billing",
    "reports",
    "network",
    "learning",
    "streaming",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of every ``queries`` module, keyed by name.

    Each function takes a SparkSession and a data directory.
    """
    modules = (import_module(f"claimsieve.{package}.queries") for package in _PACKAGES)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
