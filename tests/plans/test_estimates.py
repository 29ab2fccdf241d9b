"""Check that approximations and samples stay within their error bounds of the exact results."""

from collections import Counter

import numpy as np
import pytest

from gleanmill.plans.activity import estimates
from gleanmill.plans.payments.monitoring import sample_records_for_audit
from tests.support import collect_rows, get_sample_data_dir, query_duckdb


@pytest.fixture(params=["large", "rough"])
def data_dir(request, rough_dir):
    return get_sample_data_dir("sf0.1") if request.param == "large" else rough_dir


def assert_is_quantile(estimate, values, p, rank_error):
    values = np.array(values, dtype=float)
    assert estimate in values
    assert np.mean(values < estimate) <= p + rank_error
    assert np.mean(values <= estimate) >= p - rank_error


def test_approx_profile(spark, data_dir):
    columns, rows = query_duckdb("FROM activity_log", data_dir)
    report = {
        row.column_name: row
        for row in estimates.profile_activity_approx(spark, data_dir).collect()
    }
    assert list(report) == columns
    for name, values in zip(columns, zip(*rows)):
        stats = report[name]
        non_null = [value for value in values if value is not None]
        assert (stats.n_rows, stats.n_nulls) == (
            len(values),
            len(values) - len(non_null),
        )
        assert stats.n_distinct == pytest.approx(len(set(non_null)), rel=0.04, abs=1)
        if name not in ("event_id", "account_id", "value"):
            assert set(stats[4:]) == {None}
            continue
        numbers = np.array(non_null, dtype=float)
        expected_stats = (
            numbers.min(),
            numbers.max(),
            numbers.mean(),
            numbers.std(ddof=1),
        )
        assert stats[4:8] == pytest.approx(expected_stats, rel=1e-9)
        for estimate, p in zip(stats[8:], (0.25, 0.5, 0.75)):
            assert_is_quantile(estimate, numbers, p, 0.005)


def test_approx_unique_accounts(spark, data_dir):
    query = """
        SELECT grain, date_trunc(grain, ts)::DATE, count(*), count(DISTINCT account_id)
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM activity_log)
        WHERE ts IS NOT NULL AND account_id IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"""
    _, exact_counts = query_duckdb(query, data_dir)
    assert sorted(collect_rows(estimates.approx_unique_accounts(spark, data_dir))) == [
        (*period, pytest.approx(n_accounts, rel=0.04, abs=1))
        for *period, n_accounts in exact_counts
    ]


def test_approx_delay_quantiles(spark, data_dir):
    query = """
        SELECT received_at::DATE, list((epoch_us(received_at) - epoch_us(ts)) / 1e6)
        FROM activity_log WHERE ts IS NOT NULL GROUP BY 1"""
    delays_by_day = dict(query_duckdb(query, data_dir)[1])
    report = collect_rows(estimates.approx_delay_quantiles(spark, data_dir))
    assert {row[:3] for row in report} == {
        (day, len(delays), max(delays)) for day, delays in delays_by_day.items()
    }
    for day, _, _, *quantiles in report:
        for estimate, p in zip(quantiles, (0.5, 0.95, 0.99)):
            assert_is_quantile(estimate, delays_by_day[day], p, 0.001)


def test_approx_frequent_keys(spark, data_dir):
    query = """
        SELECT account_id::VARCHAR, CASE WHEN NOT json_valid(props) THEN NULL
               WHEN json_type(props, 'sku') = 'VARCHAR' THEN props ->> 'sku' END
        FROM activity_log"""
    _, rows = query_duckdb(query, data_dir)
    report = collect_rows(estimates.approx_frequent_keys(spark, data_dir))
    for kind, keys in zip(("account", "sku"), zip(*rows)):
        exact = Counter(key for key in keys if key is not None)
        total = exact.total()
        approx = {key: n for key_kind, key, n in report if key_kind == kind}
        assert approx and set(approx) >= {
            key for key, n in exact.items() if n >= 0.01 * total
        }
        for key, estimate in approx.items():
            assert exact[key] >= 0.005 * total
            assert abs(estimate - exact[key]) <= 0.001 * total


def test_audit_sample(spark, data_dir):
    query = """
        SELECT record_id, feed, received_at, raw, count(*) OVER (PARTITION BY feed) AS n,
               n / least(n, 50),
               (row_number() OVER (PARTITION BY feed ORDER BY record_id) - 0.5) / n
        FROM raw_records"""
    percentiles = {row[:-1]: row[-1] for row in query_duckdb(query, data_dir)[1]}
    sample = collect_rows(sample_records_for_audit(spark, data_dir))
    assert len(set(sample)) == len(sample)
    assert Counter(row[1] for row in sample) == {
        row[1]: min(row[4], 50) for row in percentiles
    }
    assert np.mean([percentiles[row] for row in sample]) == pytest.approx(0.5, abs=0.06)
