import pytest

from adweave.session import scoped_settings


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    """Reduce shuffle partitions, since per-task Python overhead dominates on small tables."""
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield
