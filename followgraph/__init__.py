"""Path and triangle analysis for large follower graphs on Spark.

Common operators are re-exported here. See ``followgraph.operators`` and ``followgraph.models`` for the rest.
"""

from followgraph.operators.adjacency import adjacency_lists
from followgraph.operators.edges import (
    as_edges,
    cap_edges,
    degrees,
    edge_count,
    edge_endpoints,
    edge_multiplicity,
)
from followgraph.operators.paths import (
    closed_paths,
    closing_pairs,
    open_paths,
    two_hop_count,
    two_hop_counts_by_vertex,
    two_hop_paths,
)
from followgraph.operators.sizing import cap_sweep, count_report
from followgraph.operators.triangles import (
    all_closed_paths,
    closed_path_count,
    triangle_count,
    triangles,
)
from followgraph.sources.scratch import scratch_scope
from followgraph.sources.text import (
    read_edge_tokens,
    read_edges,
    read_paths,
    write_paths,
)

__all__ = [
    "adjacency_lists",
    "all_closed_paths",
    "as_edges",
    "cap_edges",
    "cap_sweep",
    "closed_path_count",
    "closed_paths",
    "closing_pairs",
    "count_report",
    "degrees",
    "edge_count",
    "edge_endpoints",
    "edge_multiplicity",
    "open_paths",
    "read_edge_tokens",
    "read_edges",
    "read_paths",
    "scratch_scope",
    "triangle_count",
    "triangles",
    "two_hop_count",
    "two_hop_counts_by_vertex",
    "two_hop_paths",
    "write_paths",
]
