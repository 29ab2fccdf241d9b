import random
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from gleanmill.errors import SchemaConflictError
from gleanmill.sources import Generation, read_files, read_generations, write_table
from gleanmill.sources.files import FORMATS
from tests.support import assert_same_rows, parse_time, collect_rows

SCHEMA = "text string, time timestamp_ntz, number double, id long, more string"


def make_edge_case_rows():
    rng = random.Random(1)
    fragments = [
        *" \t\n\r\",\\'#<>&д🌿\xa0 \x85﻿",
        "\r\n",
        "null",
        "\\N",
        "</row>",
        "]]>",
        "&amp;",
        "<!--",
    ]
    texts = [
        None,
        "",
        *fragments,
        *["".join(rng.choices(fragments, k=4)) for _ in range(400)],
        "x" * 50_000,
    ]
    times = [
        None,
        parse_time("02:30:00.000001"),
        parse_time("1500-02-28 12:00"),
        parse_time("1969-12-31 23:59:59.5"),
    ]
    numbers = [
        None,
        0.1 + 0.2,
        -0.0,
        5e-324,
        1.7e308,
        float("nan"),
        float("inf"),
        float("-inf"),
    ]
    ids = [None, 0, -(2**63), 2**63 - 1]
    rows = [(text, *map(rng.choice, [times, numbers, ids, texts])) for text in texts]
    return [*rows, rows[5], (None,) * 5]


@pytest.mark.usefixtures("new_york_session")
@pytest.mark.parametrize("fmt", FORMATS)
def test_round_trip_is_lossless(spark, tmp_path, fmt):
    rows = make_edge_case_rows()
    write_table(spark.createDataFrame(rows, SCHEMA), f"{tmp_path}/table", fmt)
    actual = collect_rows(read_files(spark, f"{tmp_path}/table", fmt, SCHEMA))
    assert sorted(map(repr, actual)) == sorted(map(repr, rows))


@pytest.mark.parametrize("fmt", ["csv", "json", "xml"])
def test_only_xml_replaces_control_characters(spark, tmp_path, fmt):
    text = "\x00a\x01\ufffe"
    write_table(
        spark.createDataFrame([(text,)], "text string"), f"{tmp_path}/table", fmt
    )
    actual = read_files(spark, f"{tmp_path}/table", fmt, "text string").first().text
    assert actual == ("\ufffda\ufffd\ufffd" if fmt == "xml" else text)


def test_source_column_contains_input_file_path(spark, tmp_path):
    df = spark.range(6).withColumn("part", F.col("id") % 2)
    write_table(
        df, f"{tmp_path}/table", "json", partition_by=["part"], compression="gzip"
    )
    rows = collect_rows(
        read_files(spark, f"{tmp_path}/table", "json", df.schema, source_col="file")
    )
    assert len(rows) == 6
    assert all(Path(file).parent.name == f"part={part}" for _, part, file in rows)


@pytest.mark.parametrize("content", ["b,a\n1,2\n", "a,b\n1,x\n"])
def test_read_fails_on_invalid_header_or_value(spark, tmp_path, content):
    (tmp_path / "table.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_files(spark, str(tmp_path), "csv", "a int, b int").collect()


def test_overwrite_replaces_only_incoming_partitions(spark, tmp_path):
    def write(rows, **options):
        df = spark.createDataFrame(rows, "id int, year int")
        write_table(df, f"{tmp_path}/table", partition_by=["year"], **options)

    def get_other_partition_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in tmp_path.glob("table/year=[!2]*/*")
        }

    write([(1, 1), (2, 2), (3, 2), (4, None)])
    mtimes_before = get_other_partition_mtimes()
    with pytest.raises(AnalysisException, match="already exists"):
        write([(5, 2)])
    for correction in ([(5, 2)], [(5, 2)], []):
        write(correction, mode="overwrite")
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/table"), [(1, 1), (5, 2), (4, None)]
        )
    assert mtimes_before and get_other_partition_mtimes() == mtimes_before


def test_full_table_overwrite_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="publish"):
        write_table(spark.range(1), str(tmp_path), mode="overwrite")


def test_generations_are_unioned_by_column_name(spark, tmp_path):
    (tmp_path / "old.csv").write_text("id,total\n1,2.5\n")
    (tmp_path / "new.json").write_text('{"note": "n", "price": 4, "id": 2}\n')
    old = Generation(
        f"{tmp_path}/old.csv", "csv", "id int, total double", {"total": "price"}
    )
    new = Generation(
        f"{tmp_path}/new.json", "json", "note string, price double, id int"
    )
    combined_df = read_generations(spark, {1: old, 2: new}, "generation")
    assert_same_rows(combined_df, [(1, 1, 2.5, None), (2, 2, 4.0, "n")])

    conflicting = Generation(new.path, "json", "price string, id int")
    with pytest.raises(SchemaConflictError, match="price"):
        read_generations(spark, {1: old, 2: conflicting}, "generation")
