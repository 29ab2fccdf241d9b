"""Evaluate models on holdout data and check that it does not leak into training."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pytest

from gleanmill.plans.accounts.groups import cluster_accounts
from gleanmill.plans.contacts.learning import learn_record_matcher
from gleanmill.plans.orders.outlook import (
    forecast_category_demand,
    predict_repeat_orders,
)
from gleanmill.plans.readings.meters import impute_missing_readings
from tests.support import assert_same_rows, collect_rows, query_duckdb


def query_to_pandas(query, data_dir):
    columns, rows = query_duckdb(query, data_dir)
    return pd.DataFrame(rows, columns=columns)


def test_matcher_is_accurate_on_holdout_reviews(spark, sample_dir):
    reviews = query_to_pandas("FROM match_reviews", sample_dir)
    scored = learn_record_matcher(spark, sample_dir).toPandas().merge(reviews)
    assert len(scored) == len(reviews)
    assert scored.is_training.equals(
        scored.is_match.notna() & (scored.queued_at < "2024-05-01")
    )
    assert scored.predicted.equals(scored.score >= 0.5)
    assert scored.groupby(["record_id", "account_id"]).score.nunique().max() == 1
    holdout = scored[scored.is_match.notna() & ~scored.is_training]
    assert (holdout.predicted == holdout.is_match).mean() >= 0.9


def test_clusters_are_compact_and_converged(spark, sample_dir):
    query = """
        SELECT account_id,
               (SELECT count(DISTINCT event_id) FROM activity_log WHERE account_id = a.account_id),
               (SELECT count(DISTINCT event_id) FROM activity_log
                WHERE account_id = a.account_id AND event_type = 'purchase'),
               (SELECT count(DISTINCT order_id) FROM order_docs WHERE account_id = a.account_id)
        FROM accounts AS a"""
    rows = collect_rows(cluster_accounts(spark, sample_dir))
    assert_same_rows([row[:4] for row in rows], query_duckdb(query, sample_dir)[1])

    points = np.log1p(np.array(rows)[:, 1:4])
    labels = np.array(rows)[:, 4]
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    assert np.sum((points - centroids[labels]) ** 2) <= 0.2 * np.sum(
        (points - points.mean(axis=0)) ** 2
    )
    nearest = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
    assert np.mean(nearest == labels) >= 0.99


def test_repeat_order_scores_meet_auc_and_calibration_thresholds(spark, sample_dir):
    query = """
        SELECT account_id, count(DISTINCT order_id) FILTER (placed_at < '2024-06-01') AS n,
               max(placed_at) FILTER (placed_at < '2024-06-01'),
               bool_or(strftime(placed_at, '%Y-%m') = '2024-06')
        FROM order_docs WHERE account_id IS NOT NULL GROUP BY 1 HAVING n > 0"""
    result = predict_repeat_orders(spark, sample_dir)
    assert_same_rows(result.drop("score"), query_duckdb(query, sample_dir)[1])

    scored = result.toPandas()
    positive_scores, negative_scores = (
        scored.score[scored.ordered_again == outcome].to_numpy()
        for outcome in (True, False)
    )
    assert np.mean(positive_scores[:, None] > negative_scores) >= 0.75
    assert scored.score.mean() == pytest.approx(scored.ordered_again.mean(), abs=0.1)


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    query = """
        SELECT (category, placed_at::DATE), sum(quantity)
        FROM (SELECT placed_at, unnest(order_lines, recursive := true)
              FROM (SELECT DISTINCT * FROM order_docs))
        JOIN products USING (sku) WHERE quantity > 0 GROUP BY 1"""
    units = dict(query_duckdb(query, sample_dir)[1])
    rows = collect_rows(forecast_category_demand(spark, sample_dir))
    assert (
        len(rows)
        == 14 * query_to_pandas("FROM products", sample_dir).category.nunique()
    )

    error = naive_error = 0
    for category, day, actual, forecast in rows:
        assert actual == units.get((category, day), 0) and forecast >= 0
        error += abs(forecast - actual)
        naive_error += abs(
            units.get((category, day.replace(day=10 + day.weekday())), 0) - actual
        )
    assert error <= 0.9 * naive_error


def test_imputation_beats_meter_median_on_holdout_sundays(spark, sample_dir):
    readings = query_to_pandas(
        "SELECT * REPLACE (if(isfinite(y), y, NULL) AS y) FROM readings", sample_dir
    )
    imputed = impute_missing_readings(spark, sample_dir).toPandas().merge(readings)
    assert len(imputed) == len(readings)
    assert imputed.is_training.equals(imputed.y.notna() & (imputed.ts.dt.weekday != 6))
    assert imputed.is_imputed.equals(imputed.y.isna())
    assert imputed.y_filled.equals(imputed.y.fillna(imputed.y_estimate))

    imputed["usual"] = imputed.series.map(
        imputed[imputed.is_training].groupby("series").y.median()
    )
    holdout = imputed[~imputed.is_training].dropna(subset=["x", "y", "usual"])
    errors = holdout[["y_estimate", "usual"]].sub(holdout.y, axis=0).abs().median()
    assert errors.y_estimate <= 0.75 * errors.usual


@pytest.mark.parametrize(
    ("job", "learned", "table", "without_answers"),
    [
        (
            learn_record_matcher,
            ["review_id", "score"],
            "match_reviews",
            "SELECT * REPLACE (if(queued_at < '2024-05-01', is_match, NULL) AS is_match) "
            "FROM source",
        ),
        (
            predict_repeat_orders,
            ["account_id", "score"],
            "order_docs",
            "FROM source WHERE placed_at < '2024-06-01'",
        ),
        (
            forecast_category_demand,
            ["category", "forecast_date", "forecast_units"],
            "order_docs",
            "FROM source WHERE placed_at < '2024-06-17'",
        ),
        (
            impute_missing_readings,
            ["reading_id", "y_estimate"],
            "readings",
            "SELECT * REPLACE (if(isodow(ts) = 7, NULL, y) AS y) FROM source",
        ),
    ],
    ids=["matcher", "repeat_orders", "demand", "readings"],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, tmp_path, rough_dir, job, learned, table, without_answers
):
    for path in Path(rough_dir).glob("*.parquet"):
        query = without_answers if path.stem == table else "FROM source"
        source = duckdb.read_parquet(f"{path}/*.parquet")
        source.query("source", query).write_parquet(f"{tmp_path}/{path.name}")
    predictions = collect_rows(job(spark, rough_dir), *learned)
    assert np.isfinite([row[-1] for row in predictions]).all()
    assert_same_rows(collect_rows(job(spark, str(tmp_path)), *learned), predictions)
