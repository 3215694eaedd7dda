"""Predefined queries over a data directory. Each is a function of ``(spark, data_dir)`` that returns a DataFrame.

Queries that can be expressed in SQL have a companion DuckDB statement named ``<QUERY>_SQL``. It is an
unoptimized reference implementation that the tests compare the query against.
"""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from followgraph.plans import events, files, graph, paths, sizing, streams, triangles

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    files,
    graph,
    paths,
    triangles,
    sizing,
    events,
    streams,
)


def catalog() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in getmembers(module, isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
