import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from gleanmill.errors import DataQualityError
from gleanmill.operators.joins import Lookup, asof_join, enrich, join_groups
from gleanmill.session import temporary_settings
from tests.support import assert_same_rows, parse_time, executed_plan

SMALL_SKEW_THRESHOLDS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "64",
}


def test_enrich_chains_lookups_and_keeps_every_row(spark):
    facts = spark.createDataFrame([(1,), (1,), (2,), (9,), (None,)], "shop int")
    shops = spark.createDataFrame(
        [(1, "a"), (2, None), (None, "a"), (None, "b")], "shop int, town string"
    )
    towns = spark.createDataFrame([("a", "north")], "name string, area string")
    lookups = [
        Lookup(shops, "shop", ["town"], found_col="found"),
        Lookup(towns, "name", ["area"], on="town"),
    ]
    assert_same_rows(
        enrich(facts, lookups),
        [
            (1, "a", True, "north"),
            (1, "a", True, "north"),
            (2, None, True, None),
            (9, None, False, None),
            (None, None, False, None),
        ],
    )


def test_enrich_rejects_duplicate_lookup_keys(spark):
    shops = spark.createDataFrame([(1, "a"), (1, "b")], "id long, town string")
    with pytest.raises(DataQualityError, match='"id":1'):
        enrich(spark.range(3), [Lookup(shops, "id", ["town"])])


def test_join_groups_is_null_safe(spark):
    df = spark.createDataFrame([(None,), (None,), ("",)], "key string")
    assert_same_rows(
        join_groups(df, df.groupBy("key").count(), ["key"]),
        [(None, 2), (None, 2), ("", 1)],
    )


def test_skew_join_splits_hot_keys_when_broadcast_is_disabled(spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000)
    facts = spark.range(0, 200_000, numPartitions=8).select(
        key.alias("key"), F.xxhash64("id").alias("load")
    )
    lookup_df = spark.range(5000).select(
        F.col("id").alias("key"), F.hash("id").alias("value")
    )
    with temporary_settings(spark, SMALL_SKEW_THRESHOLDS):
        assert "skew=true" in executed_plan(
            enrich(facts, [Lookup(lookup_df, "key", ["value"])])
        )
        assert "skew=true" in executed_plan(
            join_groups(facts, facts.groupBy("key").count(), ["key"])
        )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("tolerance", [None, timedelta(minutes=3)])
def test_asof_join_matches_brute_force(spark, tolerance):
    rng = random.Random(3)

    def make_rows(count):
        times = [
            None,
            *[parse_time("01:00") + timedelta(minutes=i) for i in range(120)],
        ]
        return [
            (i, rng.choice([1, 1, 1, None, rng.randrange(9)]), rng.choice(times))
            for i in range(count)
        ]

    def find_latest_quote(key, time):
        candidates = [
            (quote_time, quote)
            for quote, quote_key, quote_time in quotes
            if None not in (key, time, quote_time)
            and key == quote_key
            and quote_time <= time
            if tolerance is None or time - quote_time <= tolerance
        ]
        return max(candidates, default=(None, None))[::-1]

    trades, quotes = make_rows(400), make_rows(60)
    joined = asof_join(
        spark.createDataFrame(trades, "trade int, key int, traded timestamp_ntz"),
        spark.createDataFrame(quotes * 2, "quote int, key int, quoted timestamp_ntz"),
        ["key"],
        ("traded", "quoted"),
        "quote",
        tolerance,
    )
    assert_same_rows(
        joined, [(i, key, ts, *find_latest_quote(key, ts)) for i, key, ts in trades]
    )
