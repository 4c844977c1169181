"""Query discovery and lookup by name."""

import importlib
import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "warehouse",
    "reports",
    "ingestion",
    "model",
    "marts",
    "trends",
    "markets",
    "products",
    "segments",
    "retention",
    "returns",
    "audits",
    "baskets",
    "incremental",
    "estimates",
    "streaming",
    "learning",
)


class Query(NamedTuple):
    """A query function and its DuckDB reference SQL, if any."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None


def catalog() -> dict[str, Query]:
    """Discover all public ``(spark, data_dir)`` functions defined in the topic modules."""
    modules = (importlib.import_module(f"{__package__}.{topic}") for topic in TOPICS)
    return {
        name: Query(function, getattr(module, f"{name.upper()}_SQL", None))
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
