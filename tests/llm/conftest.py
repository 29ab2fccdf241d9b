import pytest

from gleanmill.session import temporary_settings


@pytest.fixture
def as_if_large(spark):
    """Disable partition coalescing and auto-broadcast so small inputs behave like large tables."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, settings):
        yield
