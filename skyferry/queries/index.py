"""Look up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skyferry.queries import (
    catalogs,
    estimation,
    maintenance,
    migration,
    source,
    staging,
    store,
    streams,
    verification,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    catalogs,
    source,
    staging,
    migration,
    verification,
    store,
    maintenance,
    streams,
    estimation,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
