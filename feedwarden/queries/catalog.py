"""Discover the built-in queries and index them by name."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "releases",
    "files",
    "values",
    "rules",
    "rule_families",
    "verdicts",
    "comparison",
    "drift",
    "profiles",
    "history",
    "linkage",
    "streams",
    "learned",
    "contracts",
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions whose first parameters are `(spark, folder)`, keyed by name in topic order."""
    modules = (
        importlib.import_module(f"feedwarden.queries.{topic}") for topic in TOPICS
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "folder"]
    }
