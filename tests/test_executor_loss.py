"""Test that results are unchanged after an executor's cached blocks and shuffle output are lost."""

import pytest

import followgraph as fg
from followgraph.operators.components import strong_components
from followgraph.sources.tables import follow_edges
from tests import promises
from tests.support import collect_sorted_rows, scaled_out


@pytest.fixture
def lose_executor(spark):
    jsc = spark.sparkContext._jsc

    def simulate_executor_loss():
        for rdd in jsc.getPersistentRDDs().values():
            rdd.unpersist(True)
        jsc.env().mapOutputTracker().removeOutputsOnExecutor(jsc.env().executorId())

    return simulate_executor_loss


def test_salted_joins_recompute_the_same_rows(spark, odd_dir, lose_executor):
    triangles_df = fg.triangles(follow_edges(scaled_out(spark), odd_dir))
    rows_before = collect_sorted_rows(triangles_df)
    lose_executor()
    assert (
        collect_sorted_rows(triangles_df)
        == rows_before
        == promises.Dataset(odd_dir).triangles
    )
