"""Check price indexes against a regression with item and period dummy variables."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from gleanmill.operators import price_index
from tests.support import assert_same_rows

SCHEMA = "shelf string, item int, week int, price double"


def reference_price_indexes(rows):
    groups = defaultdict(lambda: defaultdict(list))
    for group, item, period, price in rows:
        if period is not None and price is not None and 0 < price < math.inf:
            groups[group][item, period].append(math.log(price))
    for group, cells in groups.items():
        periods_by_item = defaultdict(set)
        for item, period in cells:
            periods_by_item[item].add(period)
        base_periods = {period: period for _, period in cells}
        for periods in [*periods_by_item.values()] * len(base_periods):
            base_periods |= dict.fromkeys(periods, min(map(base_periods.get, periods)))
        non_base_periods = [
            period for period in base_periods if base_periods[period] != period
        ]
        period_dummies = [
            [period == p for _, period in cells] for p in non_base_periods
        ]
        item_dummies = [[item == i for item, _ in cells] for i in periods_by_item]
        design = np.array(period_dummies + item_dummies, dtype=float).T
        log_prices = np.array([np.mean(values) for values in cells.values()])
        gram_inv = np.linalg.inv(design.T @ design)
        coefficients = gram_inv @ (design.T @ log_prices)
        residual_dof = len(design) - len(gram_inv)
        variance = np.sum((log_prices - design @ coefficients) ** 2) / max(
            residual_dof, 1
        )
        estimates = dict(zip(non_base_periods, zip(coefficients, gram_inv.diagonal())))
        for period in base_periods:
            effect, variance_factor = estimates.get(period, (0, 0))
            n_items = sum(period in periods for periods in periods_by_item.values())
            std_error = math.sqrt(variance * variance_factor) if residual_dof else None
            yield group, period, base_periods[period], n_items, 100 * math.exp(
                effect
            ), std_error


@pytest.mark.usefixtures("as_if_large")
def test_price_index_matches_dense_regression(spark):
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["a", "a", None]),
            rng.randrange(90),
            rng.randrange(-2, 9),
            rng.uniform(1, 50),
        )
        for _ in range(700)
    ]
    rows += [("a", None, week % 4, 5.0 + week % 7) for week in range(350)]
    rows += [("a", 1, 20, invalid) for invalid in (None, 0.0, -1.0, math.nan, math.inf)]
    rows += [("a", 1, None, 2.0), ("single", 1, 4, 2.0)]
    # Week 1 is connected to week 2 only through later weeks, and is disconnected from weeks 3 and 4.
    links = [(1, 9), (9, 7), (7, 2), (3, 4)]
    rows += [
        ("torn", item, week, 1.0 + week)
        for item, weeks in enumerate(links)
        for week in weeks
    ]
    actual = price_index(
        spark.createDataFrame(rows, SCHEMA), ["shelf"], ["item"], "week", "price"
    )
    assert_same_rows(actual, list(reference_price_indexes(rows)))


def test_price_index_controls_for_changing_product_mix(spark):
    rows = [
        (None, i, week, 2**i * 0.9**week) for i in range(20) for week in range(i, i + 3)
    ]
    actual = price_index(
        spark.createDataFrame(rows, SCHEMA), [], ["item"], "week", "price"
    )
    expected = [(week, 0, 100 * 0.9**week) for week in range(22)]
    assert_same_rows(actual.select("week", "base_period", "price_index"), expected)
