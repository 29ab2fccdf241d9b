import pytest
from pyspark.sql import functions as F


@pytest.fixture
def evaluate(spark):
    """Apply a column function to each input value and return the results in order."""

    def run(function, values, data_type="string"):
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return [row[0] for row in df.select(function(F.col("value"))).collect()]

    return run


@pytest.fixture
def check(evaluate):
    """Assert that a column function maps each key of a dict to its value."""

    def run(function, cases, data_type="string"):
        assert dict(zip(cases, evaluate(function, cases, data_type))) == cases

    return run
