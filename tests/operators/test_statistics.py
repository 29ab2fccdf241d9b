import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gleanmill.operators import distributions, summaries
from gleanmill.operators.baskets import item_pairs
from gleanmill.operators.profiling import profile
from gleanmill.operators.sampling import sample_per_group
from gleanmill.operators.sketches import frequent_values
from tests.support import assert_same_rows, executed_plan, collect_rows

NAN, INFINITY = float("nan"), float("inf")


def test_summarize_distinguishes_totals_from_null_keys(spark):
    df = spark.createDataFrame([("x", None), ("x", "y")], "a string, b string")
    metrics = {"n": F.count("*")}
    assert_same_rows(
        summaries.summarize(df, ["a", "b"], metrics, "rollup"),
        [(0, "x", None, 1), (0, "x", "y", 1), (1, "x", None, 2), (3, None, None, 2)],
    )
    assert_same_rows(
        summaries.summarize(df, ["a", "b"], metrics, [["b"]]),
        [(2, None, None, 1), (2, None, "y", 1)],
    )


def test_pivot_returns_requested_columns_and_all_keys(spark):
    rows = [("a", 1, 5), ("a", 1, -2), ("b", 9, 1), (None, None, 1)]
    df = spark.createDataFrame(rows, "key string, month int, n int")
    pivot_df = summaries.pivot_table(
        df, ["key"], "month", {1: "jan", 2: "feb"}, F.sum("n")
    )
    assert pivot_df.columns == ["key", "jan", "feb"]
    assert_same_rows(pivot_df, [("a", 3, None), ("b", None, None), (None, None, None)])


def test_top_n_applies_group_limit_before_shuffle(spark):
    df = spark.createDataFrame([(None, n) for n in (9, 8, 8, 7)], "key string, n int")
    top_df = summaries.top_n(df, ["key"], [F.desc("n")], 2, ties=True)
    assert_same_rows(top_df, [(None, 9, 1), (None, 8, 2), (None, 8, 2)])
    assert "2, Partial" in executed_plan(top_df)


def test_correlation_is_null_where_undefined(spark):
    points_by_key = {
        "line": [(1.0, 1.0), (2.0, -1.0), (3.0, -3.0), (NAN, 1.0), (4.0, INFINITY)],
        "flat": [(1.0, 0.1), (2.0, 0.1), (3.0, 0.1)],
        "upright": [(0.1, 1.0), (0.1, 2.0), (0.1, 3.0)],
        "single": [(1.0, 1.0)],
        None: [(1.0, None)],
    }
    rows = [(key, x, y) for key, points in points_by_key.items() for x, y in points]
    df = spark.createDataFrame(rows, "key string, x double, y double")
    assert_same_rows(
        summaries.correlate(df, ["key"], "x", "y"),
        [
            ("line", 3, -1.0, -2.0, 3.0),
            ("flat", 3, None, 0.0, 0.1),
            ("upright", 3, None, None, None),
            ("single", 1, None, None, None),
            (None, 0, None, None, None),
        ],
    )


@pytest.mark.usefixtures("as_if_large")
def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(6)
    groups = {
        key: [rng.randrange(200) / 4 for _ in range(n)]
        for key, n in [(None, 600), (1, 1), (2, 10)]
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    probabilities = {"least": 0.0, "low": 0.1, "middle": 0.5, "most": 1.0}
    df = spark.createDataFrame(rows, "key int, value double")
    assert_same_rows(
        distributions.exact_quantiles(df, ["key"], "value", probabilities),
        [
            (key, *np.quantile(values, list(probabilities.values())))
            for key, values in groups.items()
        ],
    )


def test_column_quantiles_are_exact_despite_approximate_bounds(spark):
    row_id = F.col("id")
    columns = {
        "spread": F.hash(row_id).cast("double"),
        "two_values": (row_id % 2).cast("double"),
        "mostly_equal": F.when(row_id % 3 == 0, row_id * 1.0).otherwise(7.0),
        "sparse": F.when(row_id % 1000 == 0, row_id * 1.0),
    }
    probabilities = {
        "high": 0.75,
        "least": 0.0,
        "middle": 0.5,
        "near": 0.501,
        "most": 1.0,
    }
    df = spark.range(30_000)
    matrix = df.select(*columns.values()).toPandas().to_numpy(float)
    assert_same_rows(
        distributions.compute_column_quantiles(df, columns, probabilities),
        list(
            zip(columns, *np.nanquantile(matrix, list(probabilities.values()), axis=0))
        ),
    )


@pytest.mark.parametrize(
    "values", [[3], [1, 1, 1, 2], list(range(10)), [1, 2, 2, 2, 2, 3, 4]]
)
def test_score_by_rank_uses_fraction_of_lower_values(spark, values):
    df = spark.createDataFrame([(value,) for value in values], "value int")
    expected = [
        (v, 1 + 5 * sum(other < v for other in values) // len(values)) for v in values
    ]
    assert_same_rows(
        distributions.score_by_rank(df, {"score": F.col("value")}, 5), expected
    )


def test_classify_by_share_starts_next_class_at_exact_threshold(spark):
    df = spark.createDataFrame([(2, 40), (1, 40), (3, 15), (4, 5)], "id int, value int")
    thresholds = {"A": Fraction(4, 5), "B": Fraction(19, 20)}
    assert_same_rows(
        distributions.classify_by_share(df, "value", "id", thresholds, "C").drop(
            "value"
        ),
        [(1, 1, 0.4, "A"), (2, 2, 0.8, "A"), (3, 3, 0.95, "B"), (4, 4, 1.0, "C")],
    )


def test_profile_handles_nulls_non_finite_values_and_dotted_names(spark):
    rows = [
        (1.0, "a", None),
        (3.0, "A", None),
        (NAN, "a", None),
        (INFINITY, None, None),
    ]
    df = spark.createDataFrame(rows, "`size.cm` double, name string, void int")
    null_stats = [None] * 7
    expected = [
        ("size.cm", 4, 2, 2, 1.0, 3.0, 2.0, 2**0.5, 1.5, 2.0, 2.5),
        ("name", 4, 1, 2, *null_stats),
        ("void", 4, 4, 0, *null_stats),
    ]
    assert_same_rows(profile(df, exact=True), expected)
    assert_same_rows(profile(df, ["name"], exact=True), expected[1:2])
    assert_same_rows(profile(df).drop("q1", "q2", "q3"), [row[:-3] for row in expected])


def test_frequent_values_finds_heavy_hitters_in_high_cardinality_column(spark):
    row_id = F.col("id")
    repeated_value = (
        F.when(row_id % 100 == 0, -1)
        .when(row_id % 250 == 1, -2)
        .when(row_id % 3 == 0, -3)
    )
    value = repeated_value.otherwise(row_id)
    df = spark.range(300_000).select(F.lit("all").alias("kind"), value.alias("value"))
    estimates = dict(
        collect_rows(
            frequent_values(df, ["kind"], "value", 0.01), "value", "n_estimated"
        )
    )
    assert estimates == {
        -1: pytest.approx(3000, abs=300),
        -3: pytest.approx(98_600, abs=300),
    }


def test_samples_are_uniform_deterministic_and_weighted(spark):
    df = spark.range(5003).withColumn(
        "key", F.when(F.col("id") < 5000, F.col("id") % 2)
    )
    sample = collect_rows(sample_per_group(df, ["key"], "id", 200))
    assert Counter(row[1:] for row in sample) == {
        (0, 2500, 12.5): 200,
        (1, 2500, 12.5): 200,
        (None, 3, 1): 3,
    }
    assert np.mean([row[0] for row in sample]) == pytest.approx(2500, abs=250)
    assert_same_rows(sample_per_group(df.repartition(5), ["key"], "id", 200), sample)
    assert set(collect_rows(sample_per_group(df, ["key"], "id", 200, seed=1))) != set(
        sample
    )


@pytest.mark.parametrize(("min_baskets", "block_size"), [(3, 100), (3, 4), (1, 4)])
def test_item_pairs_match_brute_force_counts(spark, min_baskets, block_size):
    rng = random.Random(8)
    item_lists = [
        rng.choices([None, *range(30)], k=rng.choice([0, 1, 2, 3, 3, 4, 4, 9]))
        for _ in range(90)
    ]
    item_lists += [list(range(30)), list(range(5, 25))]
    baskets = [sorted(set(items) - {None}) for items in item_lists]
    counts = Counter(item for items in baskets for item in items)
    n_baskets = sum(map(bool, baskets))
    pair_counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    expected = [
        (
            a,
            b,
            n_both,
            n_both / counts[a],
            n_both / counts[b],
            n_both * n_baskets / (counts[a] * counts[b]),
        )
        for (a, b), n_both in pair_counts.items()
        if n_both >= min_baskets
    ]
    df = spark.createDataFrame(
        [*enumerate(item_lists), (-1, None)], "id int, things array<int>"
    )
    assert_same_rows(item_pairs(df, "id", "things", min_baskets, block_size), expected)


def test_item_pairs_avoids_pair_explosion_for_large_baskets(spark):
    large_baskets_df = spark.range(2).select(
        "id", F.sequence(F.lit(0), F.lit(199_999)).alias("things")
    )
    first_item = (F.col("id") * 2).cast("int")
    small_baskets_df = spark.range(100_000).select(
        F.col("id") + 2, F.array(first_item, first_item + 1)
    )
    pairs_df = item_pairs(large_baskets_df.union(small_baskets_df), "id", "things", 3)
    summary_df = pairs_df.groupBy(F.col("item_b") - F.col("item_a"), "n_both").count()
    assert collect_rows(summary_df) == [(1, 3, 100_000)]
