"""Test that jobs survive executor loss and do not need the package installed on executors."""

import os
import subprocess
import sys
from pathlib import Path

import pytest

import gleanmill
from gleanmill.plans.accounts.changes import build_account_history
from gleanmill.plans.accounts.groups import account_group_roots
from gleanmill.plans.contacts.linking import resolve_contact_entities
from tests.support import assert_same_rows, get_sample_data_dir


def simulate_executor_loss(spark):
    """Drop all shuffle output and cached blocks, as happens when an executor's host is lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in spark._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "job", [build_account_history, account_group_roots, resolve_contact_entities]
)
def test_result_survives_executor_loss(spark, rough_dir, job):
    result = job(spark, rough_dir)
    expected = result.collect()
    simulate_executor_loss(spark)
    assert_same_rows(result, expected)


def test_executors_do_not_need_package_installed(tmp_path):
    script = f"""if True:
        import shutil, sys
        sys.path.insert(0, {str(Path(gleanmill.__file__).parents[1])!r})
        from gleanmill.operators import assign_greedily, price_index, strong_components
        from gleanmill.plans.readings.meters import find_level_shifts
        from gleanmill.session import build_session
        from gleanmill.streaming.alerts import watch_meters

        spark = build_session("elsewhere", "local[4]", {{"spark.sql.shuffle.partitions": "2"}})
        data_dir, links = {get_sample_data_dir("sf0.001")!r}, spark.range(60)
        assert find_level_shifts(spark, data_dir).collect()
        shutil.copy(data_dir + "/readings.parquet", "landing")
        assert watch_meters(spark, "landing", "alerts").collect()
        assert strong_components(links.selectExpr("id AS source", "id + 1 AS target")).collect()
        prices = links.selectExpr("id div 3 AS item", "id % 3 AS week", "id + 1 AS price")
        assert len(price_index(prices, [], ["item"], "week", "price").collect()) == 3
        chain = ["id div 3 AS bucket", "id % 3 > 0 AS is_left", "(id + 1) div 3 AS id"]
        assert assign_greedily(links.selectExpr(*chain, "2 AS weight")).count() == 20"""
    (tmp_path / "landing").mkdir()
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=env, check=True)
