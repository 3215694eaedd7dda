import pytest

from tests.support import scaled_out


def _with_few_partitions(session):
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


@pytest.fixture(scope="session")
def small(spark):
    """Provide a session that broadcasts small tables."""
    return _with_few_partitions(spark.newSession())


@pytest.fixture(scope="session")
def large(spark):
    """Provide a session that uses the scaled-out code paths for large corpora."""
    return _with_few_partitions(scaled_out(spark))
