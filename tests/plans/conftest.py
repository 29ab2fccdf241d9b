import pytest

from gleanmill.sources import TableSet
from tests.rough_tables import write_empty_tables, write_dirty_tables
from tests.support import assert_same_rows, get_sample_data_dir, write_tables


@pytest.fixture(scope="session")
def sample_dir():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory):
    return write_dirty_tables(
        get_sample_data_dir("sf0.001"), tmp_path_factory.mktemp("rough")
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_empty_tables(
        get_sample_data_dir("sf0.001"), tmp_path_factory.mktemp("empty")
    )


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def run_with_a_stop(spark, tmp_path, output, monkeypatch):
    """Interrupt a job before its nth publish, rerun it to completion and check idempotency."""

    def run(job, fail_on_call, **tables):
        data_dir = write_tables(spark, tmp_path, **tables)
        original_publish = TableSet.publish
        calls = []

        def publish_or_interrupt(self):
            calls.append(self)
            if len(calls) == fail_on_call:
                raise InterruptedError
            original_publish(self)

        monkeypatch.setattr(TableSet, "publish", publish_or_interrupt)
        with pytest.raises(InterruptedError):
            job(spark, data_dir, output)
        result = job(spark, data_dir, output)
        assert_same_rows(job(spark, data_dir, output), result)
        return result

    return run
