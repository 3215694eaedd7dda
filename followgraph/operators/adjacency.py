"""Alternative graph representations: paginated adjacency lists and dense ids."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from followgraph.operators.edges import as_edges, degrees
from followgraph.scaling.joins import Joins
from followgraph.scaling.running import running_total_parts, running_totals


def _pages(numbered: DataFrame, page_size: int) -> DataFrame:
    page_no = expr(
        f"int((if(is_follower, follower_no, followee_no) - 1) DIV {page_size}) AS page_no"
    )
    return numbered.groupBy("vertex", page_no).agg(
        expr("sort_array(collect_list(if(is_follower, neighbor, NULL))) AS followers"),
        expr("sort_array(collect_list(if(is_follower, NULL, neighbor))) AS followees"),
    )


def adjacency_lists(edges: DataFrame, page_size: int = 1000) -> DataFrame:
    """Return sorted adjacency lists as ``(vertex, page_no, followers, followees)``, preserving duplicates.

    The lists are paginated, so no single row or task has to hold all of a hub's neighbors.
    """
    edges = as_edges(edges)
    entries = edges.selectExpr(
        "stack(2, src, dst, false, dst, src, true) AS (vertex, neighbor, is_follower)"
    )
    increments = {
        "follower_no": "int(is_follower)",
        "followee_no": "int(NOT is_follower)",
    }
    numbered = running_total_parts(
        entries, "vertex", Joins(edges).hubs, ["neighbor"], **increments
    )
    return reduce(DataFrame.union, (_pages(part, page_size) for part in numbered))


def dense_ids(edges: DataFrame) -> DataFrame:
    """Return ``(vertex, degree, new_id)``, with zero-based ids ordered by descending degree, then ascending id.

    With these ids, a cap of n keeps exactly the n highest-degree accounts.
    """
    accounts = degrees(edges).selectExpr("vertex", "in_degree + out_degree AS degree")
    ranked = running_totals(accounts, [desc("degree"), "vertex"], place="1")
    return ranked.selectExpr("vertex", "degree", "place - 1 AS new_id")


def relabel_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Relabel both endpoints of every edge using a materialized ``mapping`` from ``vertex`` to ``new_id``."""
    edges = as_edges(edges)
    new_ids = mapping.select("vertex", "new_id")
    relabelled = Joins(edges).attach(
        edges, new_ids, "src", "dst", at_most=new_ids.count()
    )
    return relabelled.selectExpr("src_new_id AS src", "dst_new_id AS dst")
