"""Look up built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loadcast.queries import (
    accuracy,
    cleaning,
    days,
    features,
    forecasting,
    history,
    quality,
    store,
    streams,
    uploads,
)

_QUERY_MODULES = [
    uploads,
    quality,
    cleaning,
    days,
    history,
    features,
    forecasting,
    accuracy,
    store,
    streams,
]


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
