import pytest
from pyspark.sql import functions as F

from gleanmill.errors import DataQualityError
from gleanmill.sources import Retention, TableSet, is_published, publish, read_published
from tests.support import assert_same_rows


def test_readers_keep_their_snapshot_after_new_publish(spark, tmp_path):
    path = str(tmp_path / "table")
    assert not is_published(spark, path)
    first_version = publish(spark.range(2), path, key=["id"])
    publish(read_published(spark, path).select((F.col("id") + 10).alias("id")), path)
    assert_same_rows(first_version, [(0,), (1,)])
    assert_same_rows(read_published(spark, path), [(10,), (11,)])


def test_failed_publish_preserves_current_version(spark, tmp_path):
    path = str(tmp_path / "table")
    publish(spark.range(1), path)
    with pytest.raises(DataQualityError):
        publish(spark.range(2).union(spark.range(2)), path, key=["id"])
    with pytest.raises(Exception, match="stopped midway"):
        publish(
            spark.range(9).filter(
                F.assert_true(F.col("id") < 8, "stopped midway").isNull()
            ),
            path,
        )
    assert_same_rows(read_published(spark, path), [(0,)])
    publish(spark.range(5, 6), path)
    assert_same_rows(read_published(spark, path), [(5,)])


@pytest.mark.parametrize("rows", [[], [("007", 1), (None, 2)]])
def test_partition_columns_keep_their_position_and_type(spark, tmp_path, rows):
    df = spark.createDataFrame(rows, "code string, n int")
    publish(df, str(tmp_path), partition_by=["code"])
    table = read_published(spark, str(tmp_path))
    assert table.dtypes == df.dtypes
    assert_same_rows(table, rows)


def test_reading_unpublished_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_published(spark, str(tmp_path))


def test_retention_removes_only_versions_of_its_own_run(spark, tmp_path):
    publish(spark.range(1), str(tmp_path))
    retention = Retention(2)
    tables = [
        publish(spark.range(n), str(tmp_path), retention=retention) for n in range(2, 6)
    ]
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "v000001",
        "v000004",
        "v000005",
    ]
    assert [table.count() for table in tables[-2:]] == [4, 5]


def test_table_set_publishes_atomically(spark, tmp_path):
    def stage_tables(row_id):
        tables = TableSet(spark, str(tmp_path))
        tables.replace("latest", spark.range(row_id, row_id + 1), "json")
        tables.append("log", spark.range(row_id, row_id + 1))
        return tables

    stage_tables(1).publish()
    assert stage_tables(2).read("log").count() == 2
    stage_tables(3).publish()
    tables = TableSet(spark, str(tmp_path))
    assert_same_rows(tables.read("latest"), [(3,)])
    assert_same_rows(tables.read("log"), [(1,), (3,)])
    assert "other" not in tables and tables.read("other", "id long").isEmpty()


def test_table_set_expires_only_its_own_unreferenced_data(spark, tmp_path):
    previous_run = TableSet(spark, str(tmp_path))
    previous_run.replace("latest", spark.range(1))
    previous_run.publish()
    tables = TableSet(spark, str(tmp_path), n_versions=2)
    for i in range(3):
        tables.replace("latest", spark.range(i))
        assert_same_rows(tables.append("log", spark.range(i, i + 1)), [(i,)])
        tables.publish()
    retained_versions = sorted(path.parent.name for path in tmp_path.glob("*/latest"))
    assert retained_versions == ["v000001", "v000003", "v000004"]
    assert TableSet(spark, str(tmp_path)).read("log").count() == 3
