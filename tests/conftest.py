import pytest

from gleanmill.operators.ordered import MIN_SLICE_ROWS_SETTING
from gleanmill.session import build_session, temporary_settings


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("gleanmill-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark):
    """Force large-table code paths on small inputs: enable slicing and disable auto-broadcast."""
    settings = {
        MIN_SLICE_ROWS_SETTING: "3",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, settings):
        yield


@pytest.fixture
def new_york_session(spark):
    """Use a session time zone with a DST gap from 02:00 to 03:00 on 2024-03-10."""
    with temporary_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        yield
