"""Tests for Spark session settings, scratch storage and the CLI."""

from types import SimpleNamespace

import pytest

from gleanmill import cli
from gleanmill.filesystem import Location
from gleanmill.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    release,
    shared_folder,
    temporary_steps,
)
from gleanmill.session import temporary_settings
from gleanmill.sources import read_published
from tests.support import get_sample_data_dir


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert all(
        f"{shared_folder(spark)}/" in path for path in materialized_df.inputFiles()
    )


def test_release_deletes_materialized_files_and_rejects_other_tables(spark, tmp_path):
    materialized_df = materialize(spark.range(3))
    files = materialized_df.inputFiles()
    release(materialized_df)
    assert files and not any(Location(spark, path).exists() for path in files)
    spark.range(3).write.parquet(f"{tmp_path}/own")
    with pytest.raises(KeyError):
        release(spark.read.parquet(f"{tmp_path}/own"))


def test_temporary_steps_are_deleted_on_exit_unless_kept(spark):
    def check_exists(*paths):
        return [Location(spark, path).exists() for path in paths]

    with pytest.raises(InterruptedError), temporary_steps() as keep_outer:
        with temporary_steps() as keep_inner:
            materializers = (materialize, keep_inner, keep_outer)
            files = [
                materializer(spark.range(1)).inputFiles()[0]
                for materializer in materializers
            ]
        assert check_exists(*files) == [False, True, True]
        raise InterruptedError
    assert check_exists(*files) == [False, False, True]


def test_shared_folder_is_read_from_spark_conf():
    fake_session = SimpleNamespace(conf={SHARED_FOLDER_SETTING: "hdfs:///shared/"})
    assert shared_folder(fake_session) == "hdfs:///shared"


def test_temporary_settings_are_restored(spark):
    settings = {"spark.sql.shuffle.partitions": "3", "spark.gleanmill.example": "on"}
    with temporary_settings(spark, settings):
        assert {name: spark.conf.get(name) for name in settings} == settings
    assert [spark.conf.get(name, None) for name in settings] == ["8", None]


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_never_falls_back_to_local_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_cli_runs_job_with_options(spark, tmp_path):
    options = [
        "--data-dir",
        get_sample_data_dir("sf0.001"),
        "--months",
        "2",
        "--save",
        str(tmp_path),
    ]
    cli.main(["pivot_units_by_month", *options])
    assert read_published(spark, str(tmp_path)).columns == [
        "sku",
        "m2024_01",
        "m2024_02",
    ]


def test_cli_lists_jobs_and_enforces_required_arguments(capsys):
    assert "track_sessions" in cli.build_parser().format_help()
    with pytest.raises(SystemExit):
        cli.main(["track_sessions"])
    assert "--landing-dir" in capsys.readouterr().err
    with pytest.raises(SystemExit):
        cli.main(["load_payment_feeds", "--data-dir", "tables"])
    assert "required: --output-dir" in capsys.readouterr().err
