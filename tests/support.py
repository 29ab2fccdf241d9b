"""Helpers shared by the tests."""

import math
import os
from collections.abc import Callable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from gleanmill.sources import SCHEMAS


def get_sample_data_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def parse_time(text: str) -> datetime:
    """Parse an ISO timestamp or time of day; the date defaults to 2024-03-10."""
    return datetime.fromisoformat(text if "-" in text else f"2024-03-10 {text}")


def make_source_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with a source table's schema; omitted columns are null."""
    return spark.createDataFrame(rows, SCHEMAS[table])


def write_tables(spark: SparkSession, data_dir: Path, **tables: list[dict]) -> str:
    """Write small source tables as Parquet and return their directory."""
    for name, rows in tables.items():
        make_source_df(spark, name, rows).coalesce(2).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def query_duckdb(query: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        result = connection.sql(query)
        return result.columns, result.fetchall()


def _normalize_value(value):
    """Recursively convert Spark and DuckDB structs to tuples."""
    if isinstance(value, dict | tuple):
        return tuple(
            map(_normalize_value, value.values() if isinstance(value, dict) else value)
        )
    return list(map(_normalize_value, value)) if isinstance(value, list) else value


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    rounded_floats = [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)]
    return exact_values, rounded_floats


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | list[tuple], expected: DataFrame | list[tuple]
) -> None:
    """Assert that rows match in any order, tolerating float error caused by summation order."""
    actual, expected = (
        sorted(
            map(
                _normalize_value,
                rows.collect() if isinstance(rows, DataFrame) else rows,
            ),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row} ({len(actual)} rows against {len(expected)})"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    columns, rows = query_duckdb(query, data_dir)
    assert df.columns == columns
    assert_same_rows(df, rows)


def executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def row_group_sizes(df: DataFrame) -> list[int]:
    """Return the uncompressed byte size of each row group in the local input files of ``df``."""
    footers = [
        pq.read_metadata(path.removeprefix("file://")) for path in df.inputFiles()
    ]
    return [
        footer.row_group(n).total_byte_size
        for footer in footers
        for n in range(footer.num_row_groups)
    ]


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Callable[[], float]]:
    """Return an instrumented ``df`` and a function reporting how many times it was scanned."""
    n_rows = df.count()
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), lambda: rows_read.value / n_rows
