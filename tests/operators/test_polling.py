"""Check polling rates against a bisection solver that equalizes marginal gain across sources."""

import math
import random

import numpy as np
import pytest

from gleanmill.operators import share_polls
from tests.support import collect_rows

SCHEMA = "site string, id int, weight double, changes double"


def polls_by_bisection(weights, changes, budget):
    weights = np.array(weights)
    changes = np.array(changes)
    low = 1e-30
    high = 1e30
    for _ in range(200):
        marginal_gain = math.sqrt(low * high)
        rates = np.maximum(np.sqrt(weights * changes / marginal_gain) - changes, 0)
        low, high = (
            (marginal_gain, high) if rates.sum() > budget else (low, marginal_gain)
        )
    return rates


def poll_rates(spark, rows, budget):
    sources = spark.createDataFrame(rows, SCHEMA)
    allocation = share_polls(sources, ["site"], "id", "weight", "changes", budget)
    return np.array(
        [rate for _, rate in sorted(collect_rows(allocation, "id", "poll_rate"))]
    )


@pytest.mark.usefixtures("as_if_large")
def test_poll_allocation_is_optimal(spark):
    rng = random.Random(2)
    sites = ["large"] * 400 + [None] * 30 + ["single"]
    rows = [
        (site, key, float(rng.randint(1, 9)), rng.choice([0.5, rng.uniform(0.01, 3)]))
        for key, site in enumerate(sites)
    ]
    rates = poll_rates(spark, rows, budget=20)
    for site in set(sites):
        keys, weights, changes = map(
            np.array, zip(*[row[1:] for row in rows if row[0] == site])
        )
        site_rates = rates[keys]
        assert site_rates == pytest.approx(
            polls_by_bisection(weights, changes, 20), abs=1e-9
        )
        marginal_gains = weights * changes / (site_rates + changes) ** 2
        assert site_rates.sum() == pytest.approx(20)
        assert marginal_gains[site_rates > 0] == pytest.approx(marginal_gains.max())
    assert 0 < np.count_nonzero(rates[:400]) < 400


def test_sources_with_invalid_weight_or_change_rate_get_zero_poll_rate(spark):
    invalid = [None, 0.0, -1.0, math.nan, math.inf]
    metrics = [(1.0, 1.0), *[(x, 1.0) for x in invalid], *[(1.0, x) for x in invalid]]
    rows = [("a", key, *pair) for key, pair in enumerate(metrics)] + [
        ("b", 11, None, None)
    ]
    assert poll_rates(spark, rows, budget=3).tolist() == [3] + [0] * 11
    with pytest.raises(ValueError):
        poll_rates(spark, rows, budget=0)
