"""Naive single-machine reference implementations of the graph algorithms, used as test oracles."""

from collections import Counter, defaultdict
from functools import cached_property

import numpy as np


class Graph:
    """Directed graph built from ``(src, dst)`` rows, ignoring nulls, self-loops and duplicate edges."""

    def __init__(self, rows):
        self.rows = [row for row in rows if None not in row]
        self.edges = {(src, dst) for src, dst in self.rows if src != dst}
        self.followees = defaultdict(set)
        self.followers = defaultdict(set)
        self.neighbors = defaultdict(set)
        for src, dst in self.edges:
            self.followees[src].add(dst)
            self.followers[dst].add(src)
            self.neighbors[src].add(dst)
            self.neighbors[dst].add(src)
        self.vertices = sorted(self.neighbors)

    def thirds(self, src, dst):
        return self.followees[dst] & self.followers[src]

    @cached_property
    def triangles(self):
        return sorted(
            (x, y, z) for x, y in self.edges for z in self.thirds(x, y) if x < min(y, z)
        )

    @cached_property
    def corners(self):
        return Counter(vertex for triangle in self.triangles for vertex in triangle)

    def paths(self):
        return [(x, y, z) for x, y in self.edges for z in self.followees[y] if x != z]


def distances(adjacency, source):
    hop_counts, queue = {source: 0}, [source]
    for vertex in queue:
        for neighbor in adjacency[vertex]:
            if neighbor not in hop_counts:
                hop_counts[neighbor] = hop_counts[vertex] + 1
                queue.append(neighbor)
    return hop_counts


def groups(items, get_group):
    seen = set()
    for item in items:
        if item not in seen:
            group = set(get_group(item))
            seen |= group
            yield group


def _membership(components):
    by_label = {min(members): members for members in components}
    return sorted(
        (vertex, label, len(members))
        for label, members in by_label.items()
        for vertex in members
    )


def weak_components(graph):
    return _membership(
        groups(graph.vertices, lambda vertex: distances(graph.neighbors, vertex))
    )


def strong_components(graph):
    def find_component(vertex):
        if not (graph.followees[vertex] and graph.followers[vertex]):
            return {vertex}
        return (
            distances(graph.followees, vertex).keys()
            & distances(graph.followers, vertex).keys()
        )

    return _membership(groups(graph.vertices, find_component))


def spread_distances(graph):
    hub = max(
        graph.vertices,
        key=lambda vertex: (len(graph.followers[vertex]), -vertex),
        default=None,
    )
    to_hub = distances(graph.followers, hub)
    from_hub = distances(graph.followees, hub)
    return [
        (vertex, to_hub.get(vertex), from_hub.get(vertex)) for vertex in graph.vertices
    ]


def _peel(graph, should_keep):
    while (
        remaining_edges := {edge for edge in graph.edges if should_keep(graph, *edge)}
    ) != graph.edges:
        graph = Graph(remaining_edges)
    return graph


def cycle_core(graph):
    core = _peel(
        graph,
        lambda subgraph, src, dst: subgraph.followers[src] and subgraph.followees[dst],
    )
    return [
        (vertex, len(core.followers[vertex]), len(core.followees[vertex]))
        for vertex in core.vertices
    ]


def cycle_truss(graph, min_triangles=2):
    truss = _peel(
        graph,
        lambda subgraph, src, dst: len(subgraph.thirds(src, dst)) >= min_triangles,
    )
    return sorted((src, dst, len(truss.thirds(src, dst))) for src, dst in truss.edges)


def core_numbers(graph):
    remaining, coreness, k = set(graph.vertices), {}, 0
    while remaining:
        low_degree = {
            vertex
            for vertex in remaining
            if len(graph.neighbors[vertex] & remaining) <= k
        }
        coreness |= dict.fromkeys(low_degree, k)
        remaining -= low_degree
        k += not low_degree
    return sorted(coreness.items())


def triangle_communities(graph):
    adjacent_edges = defaultdict(set)
    for x, y, z in graph.triangles:
        for triangle_edge in (triangle_edges := {(x, y), (y, z), (z, x)}):
            adjacent_edges[triangle_edge] |= triangle_edges
    first_edge_counts = Counter((x, y) for x, y, _ in graph.triangles)
    return sorted(
        (
            *min(edges),
            len({v for edge in edges for v in edge}),
            len(edges),
            sum(first_edge_counts[e] for e in edges),
        )
        for edges in groups(
            list(adjacent_edges), lambda edge: distances(adjacent_edges, edge)
        )
    )


def influence(graph):
    vertex_index = {vertex: i for i, vertex in enumerate(graph.vertices)}
    sources, targets = (
        np.array([vertex_index[edge[end]] for edge in graph.edges], dtype=int)
        for end in (0, 1)
    )
    out_degree = np.bincount(sources, minlength=len(vertex_index))
    scores = np.ones(len(vertex_index))
    for _ in range(300 if vertex_index else 0):
        inflow = np.bincount(
            targets, scores[sources] / out_degree[sources], len(vertex_index)
        )
        scores = 0.15 + 0.85 * (
            inflow + scores[out_degree == 0].sum() / len(vertex_index)
        )
    return dict(zip(graph.vertices, scores))


def audiences(graph, max_hops):
    """Yield how many other accounts reach each account within 1 to ``max_hops`` hops. Sets are stored as bitmasks."""
    reached_by = {vertex: 1 << i for i, vertex in enumerate(graph.vertices)}
    for _ in range(max_hops):
        previous = dict(reached_by)
        for src, dst in graph.edges:
            reached_by[dst] |= previous[src]
        yield {vertex: mask.bit_count() - 1 for vertex, mask in reached_by.items()}


def roc_auc(scores, labels):
    scores = np.array(scores)
    labels = np.array(labels, dtype=bool)
    positive = scores[labels]
    negative = np.sort(scores[~labels])
    doubled_ranks = np.searchsorted(negative, positive, "left") + np.searchsorted(
        negative, positive, "right"
    )
    return doubled_ranks.mean() / 2 / len(negative)


def modularity(graph, labels):
    volumes, internal_degree = Counter(), 0
    for vertex in graph.vertices:
        volumes[labels[vertex]] += len(graph.neighbors[vertex])
        internal_degree += sum(
            labels[neighbor] == labels[vertex] for neighbor in graph.neighbors[vertex]
        )
    total = volumes.total()
    return internal_degree / total - sum(
        (volume / total) ** 2 for volume in volumes.values()
    )


def squared_distances_to_centroids(points, assignments):
    """Return the matrix of squared point-to-centroid distances and the column index of each point's cluster."""
    _, cluster_indices = np.unique(assignments, return_inverse=True)
    centroids = np.array(
        [
            points[cluster_indices == i].mean(axis=0)
            for i in range(cluster_indices.max() + 1)
        ]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2), cluster_indices


def best_kmeans_cost(points, k, n_restarts=10):
    rng, costs = np.random.default_rng(1), []
    for _ in range(n_restarts):
        squared_distances = ((points[:, None] - rng.choice(points, k)) ** 2).sum(axis=2)
        for _ in range(40):
            squared_distances, _ = squared_distances_to_centroids(
                points, squared_distances.argmin(axis=1)
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)
