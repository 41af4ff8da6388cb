"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoptrail.queries import (
    actions,
    categories,
    conversion,
    deliveries,
    estimates,
    leaderboards,
    models,
    orders,
    pages,
    sessions,
)

_MODULES = (
    actions,
    categories,
    leaderboards,
    conversion,
    pages,
    sessions,
    orders,
    deliveries,
    estimates,
    models,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
