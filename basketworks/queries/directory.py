"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from basketworks.queries import (
    baskets,
    catalog,
    cleaning,
    enrichment,
    landing,
    layers,
    learning,
    mining,
    network,
    quality,
    runs,
    storage,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    landing,
    cleaning,
    quality,
    enrichment,
    catalog,
    baskets,
    mining,
    network,
    layers,
    storage,
    runs,
    streams,
    learning,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name and in module order."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
