from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from gleanmill.models.classification import fit_classifier
from gleanmill.models.clustering import fit_clusters
from gleanmill.models.forecasting import forecast_daily
from gleanmill.models.regression import estimate_by_group
from tests.support import collect_rows


def test_probabilities_match_observed_frequencies(spark):
    rows = [(0.0, 1.0, i < 200) for i in range(1000)] + [
        (1.0, 1.0, i < 900) for i in range(1000)
    ]
    df = spark.createDataFrame(rows, "sign double, constant double, outcome boolean")
    probability = fit_classifier(df, ["sign", "constant"], "outcome")
    assert dict(collect_rows(df.select("sign", probability))) == pytest.approx(
        {0: 0.2, 1: 0.9}, abs=0.005
    )


def test_probabilities_are_regularized_for_separable_or_single_class_data(spark):
    df = spark.createDataFrame(
        [(0.0, False), (1.0, True)] * 4, "sign double, outcome boolean"
    )
    probabilities = dict(
        collect_rows(df.select("sign", fit_classifier(df, ["sign"], "outcome")))
    )
    assert 0.05 < probabilities[0] < 0.5 < probabilities[1] < 0.95
    assert (
        df.select(fit_classifier(df.filter("outcome"), ["sign"], "outcome")).first()[0]
        == 5 / 6
    )


@pytest.mark.parametrize(
    "values", [[1.0, 1.0, 2.0], [0.0, 0.001, 0.002, 0.003, 0.004, 1000.0]]
)
def test_no_cluster_is_empty_given_enough_distinct_points(spark, values):
    df = spark.createDataFrame([(value,) for value in values], "value double")
    labels = {
        label
        for (label,) in collect_rows(df.select(fit_clusters(df, [F.col("value")], 5)))
    }
    assert labels == set(range(min(5, len(set(values)))))


def test_forecast_extrapolates_trend_and_weekly_seasonality(spark):
    start = date(2024, 6, 19)

    def compute_units(size, offset):
        return size * (100.0 + 2 * (offset // 7)) * [3, 1, 1, 0, 1, 1, 2][offset % 7]

    rows = [
        (size, start + timedelta(i), compute_units(size, i))
        for size in (1, 4)
        for i in range(-70, 10)
    ]
    df = spark.createDataFrame(rows, "size int, day date, units double")
    forecast = sorted(
        collect_rows(forecast_daily(df, ["size"], "day", "units", start, 10))
    )
    assert forecast == [
        (size, day, pytest.approx(value)) for size, day, value in rows if day >= start
    ]


@pytest.mark.parametrize("weekly", [[70.0], [35.0, 105.0], [90.0, 20.0, 100.0]])
def test_short_or_noisy_history_yields_negligible_trend(spark, weekly):
    start = date(2024, 6, 19)
    rows = [
        (1, start - timedelta(weeks=len(weekly) - i), units)
        for i, units in enumerate(weekly)
    ]
    df = spark.createDataFrame(rows, "size int, day date, units double")
    first, *_, last = sorted(
        collect_rows(forecast_daily(df, ["size"], "day", "units", start, 8))
    )
    assert first[2] == pytest.approx(70, abs=2) and last[2] == pytest.approx(
        first[2], abs=0.1
    )


def test_regression_ignores_outliers_and_falls_back_to_means(spark):
    training_rows = [("a", float(x), 100.0 - 2 * x) for x in range(21)]
    training_rows += [("a", 20.0, 1e6), ("a", 0.0, -1e6)]
    unlabeled_rows = [("a", 30.0, None), ("a", None, None), ("unseen", 1.0, None)]
    df = spark.createDataFrame(
        training_rows + unlabeled_rows, "key string, x double, y double"
    )
    estimates = estimate_by_group(df, ["key"], "x", "y", F.lit(True)).filter(
        F.col("y").isNull()
    )
    assert {
        (key, x): estimate for key, x, _, estimate in collect_rows(estimates)
    } == pytest.approx({("a", 30): 40, ("a", None): 80, ("unseen", 1): 80}, abs=0.1)
