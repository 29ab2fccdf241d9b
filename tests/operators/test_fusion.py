import math
import random
import statistics

from gleanmill.operators import fuse_claims
from tests.support import assert_same_rows

SCHEMA = "item int, shop string, price double"


def reference_fusion(claims):
    weights = {shop: 1.0 for _, shop, _ in claims}

    def mean_log_price(item, exclude=None):
        samples = [
            (math.log(p), weights[s])
            for i, s, p in claims
            if i == item and s != exclude
        ]
        return statistics.fmean(*zip(*samples)) if samples else None

    def estimate_weight(shop):
        pairs = [
            (price, mean_log_price(item, shop))
            for item, s, price in claims
            if s == shop
        ]
        errors = [
            (math.log(price) - mean) ** 2 for price, mean in pairs if mean is not None
        ]
        return (len(errors) + 1) / (sum(errors) + 0.01)

    for _ in range(10):
        log_prices = {item: mean_log_price(item) for item, _, _ in claims}
        weights = {shop: estimate_weight(shop) for shop in weights}
    items = [item for item, _, _ in claims]
    return [
        (i, s, p, items.count(i), math.exp(log_prices[i]), weights[s])
        for i, s, p in claims
    ]


def test_unreliable_source_is_downweighted(spark):
    rng = random.Random(0)
    noise = {"a": 0.01, "b": 0.02, "c": 0.02, "d": 0.03, "wild": 1.0}
    claims = [
        (item, shop, item * math.exp(rng.gauss(0, stddev)))
        for item in range(1, 40)
        for shop, stddev in rng.sample(sorted(noise.items()), 4)
    ]
    claims += [
        (100, "alone", 5.0),
        (101, "wild", 7.0),
        (102, "a", 0.1),
        (102, "b", 0.1),
    ]
    fused = fuse_claims(
        spark.createDataFrame(claims, SCHEMA), "item", "shop", "price"
    ).collect()
    assert_same_rows(fused, reference_fusion(claims))
    weights = {row.shop: row.source_weight for row in fused}
    assert 100 * weights.pop("wild") < min(weights[shop] for shop in "abcd")
    assert all(abs(row.fused / row.item - 1) < 0.05 for row in fused if row.item < 100)
    assert all(row.fused == row.price for row in fused if row.item >= 100)
