"""Registry for looking up the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eventlake.plans import (
    dashboards,
    ingestion,
    maintenance,
    monitoring,
    predictions,
    serving,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions of the plan modules, keyed by name."""
    modules = (
        ingestion,
        streams,
        serving,
        maintenance,
        monitoring,
        dashboards,
        predictions,
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
