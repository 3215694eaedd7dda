"""Contract checks for queries without reference SQL. Each check validates the output of the query of the same name."""

from collections import Counter
from math import sqrt
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from pytest import approx

from tests import brute_force


class Dataset(brute_force.Graph):
    """A reference graph loaded from a data directory, with access to the directory's other tables."""

    def __init__(self, data_dir: Path):
        self._folder = data_dir
        super().__init__(self.table("follow_edges"))

    def table(self, name):
        return [
            tuple(row.values())
            for row in pq.read_table(self._folder / f"{name}.parquet").to_pylist()
        ]

    def degrees(self):
        return {
            "in": Counter(dst for _, dst in self.rows),
            "out": Counter(src for src, _ in self.rows),
        }


def _make_equality_check(compute_expected):
    def check(rows, data):
        assert rows == compute_expected(data)

    return check


weak_components = _make_equality_check(brute_force.weak_components)
strong_components = _make_equality_check(brute_force.strong_components)
spread_distances = _make_equality_check(brute_force.spread_distances)
cycle_core = _make_equality_check(brute_force.cycle_core)
cycle_truss = _make_equality_check(brute_force.cycle_truss)
core_numbers = _make_equality_check(brute_force.core_numbers)
triangle_communities = _make_equality_check(brute_force.triangle_communities)


def influence_rank(rows, data):
    assert [vertex for vertex, _ in rows] == data.vertices
    assert dict(rows) == approx(brute_force.influence(data), rel=0.005)


def follow_communities(rows, data):
    labels = {vertex: community for vertex, community, *_ in rows}
    sizes = Counter(labels.values())
    triangle_counts = Counter(
        labels[x] for x, y, z in data.triangles if labels[x] == labels[y] == labels[z]
    )
    assert rows == [
        (v, labels[v], sizes[labels[v]], triangle_counts[labels[v]])
        for v in data.vertices
    ]
    assert all(
        labels[community] == community <= vertex for vertex, community in labels.items()
    )


def approx_triangle_count(rows, data):
    [(n_paths, estimate, closure_rate)] = rows
    assert n_paths == len(data.paths())
    assert estimate == approx(len(data.triangles), rel=0.05)
    assert closure_rate == (approx(3 * estimate / n_paths) if n_paths else None)


def sampled_subgraph_triangles(rows, data):
    sample = brute_force.Graph([row[:2] for row in rows])
    assert sample.edges <= data.edges
    assert rows == sorted(
        (src, dst, len(sample.thirds(src, dst))) for src, dst in sample.edges
    )
    in_edge_sets = (
        {(src, dst) for src in data.followers[dst]} for dst in data.vertices
    )
    for edge_set in (
        data.edges,
        {edge for edge in data.edges if max(edge) < 30_000},
        *in_edge_sets,
    ):
        assert abs(len(edge_set & sample.edges) - len(edge_set) / 2) <= 3 * sqrt(
            len(edge_set)
        )


def sample_two_hop_paths(rows, data):
    paths = [(x, y, z, (z, x) in data.edges) for x, y, z in data.paths()]
    assert [row[0] for row in rows] == (list(range(1, 10_001)) if paths else [])
    assert {row[1:] for row in rows} <= set(paths)
    for column in range(4):
        sample_counts = Counter(row[1 + column] for row in rows)
        for value, count in Counter(path[column] for path in paths).items():
            assert abs(sample_counts[value] / len(rows) - count / len(paths)) <= 0.025


def approx_cap_sizes(rows, data):
    assert [row[0] for row in rows] == sorted(
        {cap for (cap,) in data.table("cap_candidates") if cap is not None}
    )
    for cap, est_vertices, est_edges in rows:
        capped_edges = {edge for edge in data.rows if max(edge) < cap}
        assert est_edges == approx(len(capped_edges), rel=0.05)
        assert est_vertices == approx(
            len({vertex for edge in capped_edges for vertex in edge}), rel=0.05
        )


def approx_degree_quantiles(rows, data):
    degrees = data.degrees()
    accounts = sorted(degrees["in"] | degrees["out"])
    values = {
        f"{direction}_degree": np.array([degrees[direction][v] for v in accounts])
        for direction in degrees
    }
    values["n_paths"] = values["in_degree"] * values["out_degree"]
    assert [row[:2] for row in rows] == [
        (name, p) for name in sorted(values) for p in (500, 900, 990, 999) if accounts
    ]
    for metric, permille, estimate in rows:
        assert estimate in values[metric]
        assert (values[metric] < estimate).sum() <= len(accounts) * (
            permille + 0.5
        ) / 1000 + 1
        assert (values[metric] <= estimate).sum() >= len(accounts) * (
            permille - 0.5
        ) / 1000 - 1


def approx_heavy_accounts(rows, data):
    degrees, n_edges = data.degrees(), len(data.rows)
    heavy_hitters = {
        (direction, v)
        for direction in degrees
        for v, degree in degrees[direction].items()
        if degree >= n_edges / 500
    }
    assert heavy_hitters <= {row[:2] for row in rows}
    for direction, vertex, estimate in rows:
        assert degrees[direction][vertex] >= n_edges / 1000
        assert abs(estimate - degrees[direction][vertex]) <= n_edges / 2000


def approx_three_hop_audience(rows, data):
    *_, exact = brute_force.audiences(data, 3)
    assert [vertex for vertex, _ in rows] == data.vertices
    assert all(estimate == 0 for vertex, estimate in rows if not exact[vertex])
    assert all(
        abs(estimate - exact[vertex]) <= 0.25 * exact[vertex] + 3
        for vertex, estimate in rows
    )
    n_within_tolerance = sum(
        abs(estimate - exact[vertex]) <= 0.1 * exact[vertex] + 1
        for vertex, estimate in rows
    )
    assert n_within_tolerance >= 0.95 * len(rows)


def approx_hop_plot(rows, data):
    exact = [sum(audience.values()) for audience in brute_force.audiences(data, 6)]
    assert rows == [
        (hops, approx(n_pairs, rel=0.1)) for hops, n_pairs in enumerate(exact, start=1)
    ]
    assert rows == sorted(rows, key=lambda row: row[1])


def stream_triangle_estimate(rows, data):
    _, _, n_sampled, est_edges, est_triangles, n_sampled_triangles, standard_error = (
        rows[-1]
    )
    assert n_sampled <= 250_000
    assert n_sampled < len(data.edges) or (n_sampled_triangles, standard_error) == (
        len(data.triangles),
        0,
    )
    assert (est_edges, est_triangles) == approx(
        (len(data.edges), len(data.triangles)), rel=0.1
    )


def account_roles(rows, data):
    followers = data.followers
    followees = data.followees
    assert [row[:5] for row in rows] == [
        (
            v,
            len(followers[v]),
            len(followees[v]),
            len(followers[v] & followees[v]),
            data.corners[v],
        )
        for v in data.vertices
    ]
    if rows:
        assert {row[5] for row in rows} == set(range(5))
        assert len({row[1:] for row in rows}) == len({row[1:5] for row in rows})
        points = np.log1p([row[1:5] for row in rows])
        sq_distances, assignments = brute_force.squared_distances_to_centroids(
            points, [row[5] for row in rows]
        )
        assert (sq_distances.argmin(axis=1) == assignments).mean() >= 0.95
        assert sq_distances[
            np.arange(len(rows)), assignments
        ].sum() <= 1.1 * brute_force.best_kmeans_cost(points, 5)


def account_embeddings(rows, data):
    assert [vertex for vertex, _ in rows] == data.vertices
    assert all(
        len(vector) == 32 and abs(np.linalg.norm(vector) - 1) < 1e-5
        for _, vector in rows
    )


def similar_accounts(rows, data):
    account_embeddings([row[:2] for row in rows], data)
    if not rows:
        return
    index = {vertex: i for i, vertex in enumerate(data.vertices)}
    k = min(10, len(rows) - 1)
    vectors = np.array([row[1] for row in rows])
    knn_indices = np.array([[index[v] for v in row[2]] for row in rows])
    distances = 1 - vectors @ vectors.T + 9 * np.eye(len(rows))
    assert all(len(set(row[2])) == k and row[3] == sorted(row[3]) for row in rows)
    assert np.allclose(
        [row[3] for row in rows],
        np.take_along_axis(distances, knn_indices, 1),
        atol=1e-4,
    )
    assert (
        np.mean([row[3] for row in rows])
        <= 1.15 * np.sort(distances)[:, :k].mean() + 1e-4
    )

    adjacency = np.eye(len(rows), dtype=np.float32)
    for src, dst in data.edges:
        adjacency[index[src], index[dst]] = adjacency[index[dst], index[src]] = 1
    intersection = adjacency / adjacency.sum(axis=1) @ adjacency
    jaccard = intersection / (
        np.diag(intersection)[:, None] + np.diag(intersection) - intersection
    ) - np.eye(len(rows))
    assert (
        np.take_along_axis(jaccard, knn_indices, 1).sum()
        >= 0.4 * np.sort(jaccard)[:, -k:].sum()
    )


def _assert_auc_no_worse(scores, baseline, labels, min_per_class, tolerance):
    if min(sum(labels), len(labels) - sum(labels)) >= min_per_class:
        assert (
            brute_force.roc_auc(scores, labels)
            >= brute_force.roc_auc(baseline, labels) - tolerance
        )


def ring_account_classifier(rows, data):
    labels = dict(data.table("account_labels"))
    accounts = sorted({*data.vertices, *labels})
    assert [row[:2] for row in rows] == [
        (v, v % 5 == 0 and labels.get(v) in (0, 1)) for v in accounts
    ]
    assert all(0 <= score <= 1 for *_, score in rows)
    held_out = {vertex: score for vertex, is_held_out, score in rows if is_held_out}
    _assert_auc_no_worse(
        [*held_out.values()],
        [data.corners[v] for v in held_out],
        [labels[v] for v in held_out],
        30,
        0.02,
    )


def closing_edge_prediction(rows, data):
    candidates = Counter(
        (z, x) for x, _, z in data.paths() if z % 5 == 0 and (z, x) not in data.edges
    )
    assert [row[:3] for row in rows] == sorted(
        (*pair, n_paths) for pair, n_paths in candidates.items()
    )
    assert all(0 <= score <= 1 for *_, score in rows)
    followed = {
        (src, dst)
        for _, src, dst, event_type, *_ in data.table("follow_events")
        if event_type == "follow"
    }
    _assert_auc_no_worse(
        [row[3] for row in rows],
        [row[2] for row in rows],
        [row[:2] in followed for row in rows],
        100,
        0,
    )
