from contextlib import ExitStack

import pytest

from followgraph.llm.support import lookups


@pytest.mark.parametrize("own_choice", ["false", "true"])
def test_overlapping_shuffle_cleanup_contexts_restore_session_config(spark, own_choice):
    session = spark.newSession()
    session.conf.set(lookups._FREE_SHUFFLES, own_choice)
    with ExitStack() as stack:
        with lookups._enable_shuffle_cleanup(session):
            stack.enter_context(lookups._enable_shuffle_cleanup(session))
        assert session.conf.get(lookups._FREE_SHUFFLES) == "true"
    assert (
        session.conf.get(lookups._FREE_SHUFFLES) == own_choice
        and not lookups._shuffle_cleanup_refcounts
    )
