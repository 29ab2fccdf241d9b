import pytest
from pyspark.sql import functions as F

from gleanmill.errors import DataQualityError
from gleanmill.operators import validation
from gleanmill.operators.dedup import deduplicate, merge_fields
from gleanmill.operators.validation import (
    ForeignKey,
    Predicate,
    Unique,
    not_null,
    validate,
)
from tests.support import assert_same_rows

VERSIONS = [
    ("a", None, 1),
    ("a", 5, 2),
    ("a", 5, 3),
    ("a", 7, 4),
    (None, None, 5),
    (None, None, 6),
]


@pytest.mark.parametrize(
    ("keep", "expected"),
    [
        ("first", [("a", 5, 2, 4), (None, None, 5, 2)]),
        ("last", [("a", 7, 4, 4), (None, None, 6, 2)]),
    ],
)
def test_deduplicate_prefers_non_null_values(spark, keep, expected):
    df = spark.createDataFrame(VERSIONS, "key string, time int, id int")
    deduplicated_df = deduplicate(df, ["key"], ["time", "id"], keep, count_col="n")
    assert_same_rows(deduplicated_df, expected)
    assert_same_rows(
        deduplicate(deduplicated_df, ["key"], ["time", "id"], keep), expected
    )


def test_merge_fields_resolves_each_field_independently(spark):
    rows = [
        (1, None, "undated", "undated"),
        (1, 1, "old", None),
        (1, 2, None, None),
        (2, 1, None, None),
    ]
    df = spark.createDataFrame(rows, "key int, time int, a string, b string")
    merged_df = merge_fields(df, ["key"], ["a", "b"], ["time"], n=F.count("*"))
    assert_same_rows(merged_df, [(1, "old", "undated", 3), (2, None, None, 1)])


def test_validate_counts_each_kind_of_violation(spark):
    df = spark.createDataFrame(
        [(1,), (1,), (7,), (7,), (-1,), (None,), (None,)], "key long"
    )
    rules = {
        "filled": not_null("key"),
        "positive": Predicate(F.col("key") > 0),
        "unique": Unique(["key"]),
        "known": ForeignKey("key", spark.range(3).union(spark.range(3)), "id"),
    }
    expected = [("filled", 7, 2), ("positive", 7, 3), ("unique", 7, 3), ("known", 7, 3)]
    assert_same_rows(validate(df, rules), expected)
    assert_same_rows(validate(df.limit(0), rules), [(rule, 0, 0) for rule in rules])


@pytest.mark.parametrize("rows", [[(1, 1), (1, 1)], [(1, None)]])
def test_require_key_rejects_duplicates_and_nulls(spark, rows):
    with pytest.raises(DataQualityError, match="stock"):
        validation.require_key(
            spark.createDataFrame(rows, "a int, b int"), ["a", "b"], "stock"
        )


def test_set_aside_splits_all_rows_into_valid_and_invalid(spark):
    df = spark.createDataFrame([(1, 1), (1, None), (None, -1)], "a int, b int")
    valid_df, invalid_df = validation.set_aside(
        df, validation.build_null_checks("a") | {"negative b": F.col("b") < 0}
    )
    assert_same_rows(valid_df, [(1, 1), (1, None)])
    assert_same_rows(invalid_df, [(None, -1, "missing a; negative b")])
