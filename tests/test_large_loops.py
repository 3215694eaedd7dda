"""Test that iterative algorithms in large-graph mode retain few shuffle files and match small-graph results."""

import time

import numpy as np
import pytest

from followgraph import settings
from followgraph.operators.components import strong_components
from followgraph.scaling.joins import Joins
from followgraph.sources import scratch
from tests.support import (
    create_edges_df,
    generate_random_edges,
    collect_sorted_rows,
    scaled_out,
    short_of_room,
    get_shuffle_disk_bytes,
)

N_ACCOUNTS = 100
EDGES = generate_random_edges(N_ACCOUNTS, 600)


@pytest.fixture
def written(monkeypatch):
    """Record the row count of each write to scratch space."""
    row_counts, original_append = [], scratch._append

    def append_spy(*args, **kwargs):
        metrics = original_append(*args, **kwargs)
        row_counts.append(metrics["n_rows"])
        return metrics

    monkeypatch.setattr(scratch, "_append", append_spy)
    return row_counts


def _with_checkpoint_every_step(spark):
    session = scaled_out(spark)
    session.conf.set(settings.WAVE_BYTES, "1")
    return session


def test_save_cleans_up_shuffle_files(spark):
    initial_usage = get_shuffle_disk_bytes(spark)
    df = spark.range(10_000).repartition(3)
    saved = scratch.save(df)
    deadline = time.monotonic() + 5
    while get_shuffle_disk_bytes(spark) - initial_usage and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not get_shuffle_disk_bytes(spark) - initial_usage
    assert saved.rows.count() == 10_000


def test_giant_component_edges_are_not_rejoined(spark, monkeypatch):
    giant_edges = sorted(
        {*EDGES, *((i, (i + 1) % N_ACCOUNTS) for i in range(N_ACCOUNTS))}
    )
    tail_edges = [(i, i + 1) for i in range(N_ACCOUNTS - 1, N_ACCOUNTS + 8)]
    join_input_counts = []
    original_attach = Joins.attach

    def attach_spy(joins, df, *args, **kwargs):
        join_input_counts.append(df.count())
        return original_attach(joins, df, *args, **kwargs)

    monkeypatch.setattr(Joins, "attach", attach_spy)
    actual = collect_sorted_rows(
        strong_components(
            create_edges_df(short_of_room(spark), giant_edges + tail_edges)
        )
    )
    assert actual == [(i, 0, N_ACCOUNTS) for i in range(N_ACCOUNTS)] + [
        (i, i, 1) for i in range(N_ACCOUNTS, N_ACCOUNTS + 9)
    ]
    assert max(join_input_counts) < len(giant_edges) / 4
