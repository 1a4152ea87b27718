import pytest


@pytest.fixture(scope="session")
def frame(spark):
    """Build a small table: frame(rows, schema)."""
    return lambda rows, schema: spark.createDataFrame(rows, schema).repartition(3)
