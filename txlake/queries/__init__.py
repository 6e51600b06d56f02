"""Every job exposed as a named query over a snapshot directory: ``query(spark, data_dir) -> DataFrame``.

Queries that write use a sandbox and never modify the snapshot. Each query with an exactly
reproducible result has a matching ``<NAME>_SQL`` constant: the equivalent DuckDB SQL, which
the tests use as a reference.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from txlake.queries import (
    anomalies,
    audits,
    customers,
    estimates,
    learned,
    loading,
    quality,
    revenue,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    loading,
    quality,
    revenue,
    anomalies,
    customers,
    audits,
    streams,
    estimates,
    learned,
)


def get_query_catalogue() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_equivalent_sql(query: Query) -> str | None:
    """Return the equivalent DuckDB SQL for a query, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
