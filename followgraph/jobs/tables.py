"""Tables shared between jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from followgraph.errors import IncompleteInputError, UnsupportedLayoutError
from followgraph.operators.events import DECISION_SCHEMA, latest_decisions
from followgraph.sources.inputs import read_parquet_strict
from followgraph.sources.tables import EDGE_SCHEMA
from followgraph.sources.versioned import VersionedTable, get_table_kind

_APPENDED = "appended-edges"
_DECIDED = "decided-edges"


def open_append_only_edge_table(
    spark: SparkSession, path: str, keyed_by: str | None = None
) -> VersionedTable:
    """Open an append-only edge table."""
    return VersionedTable(spark, path, EDGE_SCHEMA, keyed_by=keyed_by, kind=_APPENDED)


def open_edge_state_table(
    spark: SparkSession, path: str, keyed_by: str | None = None
) -> VersionedTable:
    """Open an edge table that tracks the latest event per edge, including tombstones."""
    return VersionedTable(
        spark, path, DECISION_SCHEMA, latest_decisions, keyed_by=keyed_by, kind=_DECIDED
    )


def get_active_edges(edge_states: DataFrame) -> DataFrame:
    """Return active edges as ``(src, dst, followed_at)``. Initial edges with no events have a null timestamp."""
    return edge_states.filter("is_present").select(
        "src", "dst", col("event_time").alias("followed_at")
    )


def open_table(spark: SparkSession, path: str) -> DataFrame:
    """Read all current rows of a plain Parquet table or a versioned edge table.

    Any other layout raises an error instead of returning partial data.
    """
    kind = get_table_kind(spark, path)
    if kind is None:
        return read_parquet_strict(spark, path)
    if kind not in (_APPENDED, _DECIDED):
        raise UnsupportedLayoutError(
            f"{path} holds a table of the unknown kind {kind}."
        )
    table = (
        open_append_only_edge_table(spark, path)
        if kind == _APPENDED
        else open_edge_state_table(spark, path)
    )
    if not table.next_version():
        raise IncompleteInputError(f"No version of {path} was written to its end.")
    return table.read() if kind == _APPENDED else get_active_edges(table.read())
