"""Every job and report, exposed as a function of ``(spark, data_dir)`` that returns a flat DataFrame.

``data_dir`` is a read-only directory of input tables. Queries that run a job publish to a new
scratch warehouse and read their results back from it.

Each module has a companion ``<module>_sql.py`` with equivalent DuckDB SQL. That SQL is only run by
the tests, which compare the two implementations.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from matinee.queries import (
    factors,
    loading,
    maintenance,
    search,
    serving,
    statistics,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions in this package, keyed by name."""
    modules = (
        factors,
        loading,
        maintenance,
        search,
        serving,
        statistics,
        streams,
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
