"""Registry of queries that can be run by name, from the command line or programmatically."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tripstrata.models import queries as model_queries
from tripstrata.quality import queries as quality_queries
from tripstrata.reports import queries as report_queries

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in the given ``queries`` modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


REPORTS = discover_queries(report_queries, quality_queries, model_queries)
