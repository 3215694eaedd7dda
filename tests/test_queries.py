"""Check every catalog query against its reference SQL or a brute-force implementation.

Some datasets use scaled-out settings to verify that salting, tiling and the other large-graph strategies
return the same results as the broadcast strategies.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from followgraph.plans import catalog
from tests import made_up, promises
from tests.support import (
    as_configured,
    assert_matches_reference_sql,
    get_reference_sql,
    easily_hot,
    merging,
    scaled_out,
)

QUERIES = catalog()
REACH_QUERIES = ["top_missing_closers", "follow_suggestions", "two_hop_audience"]
JOIN_QUERIES = [
    "triangles",
    "closed_paths",
    "two_hop_paths",
    "triad_census",
    "follow_suggestions",
]

CASES = [
    pytest.param(dataset, session, name, id=f"{dataset}-{session.__name__}-{name}")
    for dataset, session, names in [
        ("busy", scaled_out, REACH_QUERIES),
        ("busy", easily_hot, REACH_QUERIES),
        ("odd", merging, JOIN_QUERIES),
        ("odd", scaled_out, QUERIES),
        ("sample", as_configured, QUERIES),
        ("edgeless", as_configured, QUERIES),
    ]
    for name in names
]


@pytest.fixture(scope="module")
def folders(data_root, odd_dir, tmp_path_factory):
    synthetic_datasets = {
        "deep": {"follow_edges": made_up.make_deep_graph()},
        "busy": {"follow_edges": made_up.make_skewed_graph()},
        "edgeless": made_up.make_edgeless_tables(),
    }
    synthetic_dirs = {
        name: made_up.write_tables(tmp_path_factory.mktemp(name), tables)
        for name, tables in synthetic_datasets.items()
    }
    return synthetic_dirs | {
        "sample": data_root / "sf0.001",
        "larger": data_root / "sf0.01",
        "odd": odd_dir,
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected cases concurrently and yield their futures. Each query uses only one core on inputs this small."""

    def run_query(dataset, session, name):
        return QUERIES[name](session(spark), str(folders[dataset])).toArrow()

    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=8) as pool:
        yield {
            item: pool.submit(run_query, **item.callspec.params)
            for item in selected_items
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("dataset", "session", "name"), CASES)
def test_query_matches_reference(request, results, folders, dataset, session, name):
    result = results[request.node].result()
    if sql := get_reference_sql(QUERIES[name]):
        assert_matches_reference_sql(result, sql, folders[dataset])
    else:
        rows = sorted(tuple(row.values()) for row in result.to_pylist())
        getattr(promises, name)(rows, promises.Dataset(folders[dataset]))
