import random
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gleanmill.operators import ordered
from gleanmill.operators.ordered import OrderedGroups
from gleanmill.session import temporary_settings
from tests.support import assert_same_rows, parse_time


def make_skewed_df(spark):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot", "hot", None, f"cold{rng.randrange(40)}"]),
            (
                None
                if i % 50 == 0
                else parse_time("01:00") + timedelta(microseconds=rng.randrange(300))
            ),
            i,
            rng.randrange(100) if rng.random() < 0.05 else None,
        )
        for i in range(800)
    ]
    return spark.createDataFrame(
        rows, "key string, time timestamp_ntz, id int, value int"
    )


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("slice_rows", [3, 10_000])
def test_scan_matches_native_window_functions(spark, keys, slice_rows):
    df = make_skewed_df(spark)
    with temporary_settings(spark, {ordered.MIN_SLICE_ROWS_SETTING: str(slice_rows)}):
        groups = OrderedGroups(df, keys, ["time", "id"])
    assert groups.is_sliced == (slice_rows == 3 or not keys)
    scanned = groups.scan(
        df,
        before=ordered.lag("value"),
        after=ordered.lead("value"),
        latest=ordered.last_non_null("value"),
        so_far=ordered.running_sum("value"),
        total=ordered.group_sum("value"),
        least=ordered.group_min("value"),
    )
    partition_window = Window.partitionBy(*keys)
    ordered_window = partition_window.orderBy("time", "id")
    expected = df.select(
        "*",
        F.lag("value").over(ordered_window),
        F.lead("value").over(ordered_window),
        F.last("value", True).over(ordered_window),
        F.zeroifnull(F.sum("value").over(ordered_window)),
        F.sum("value").over(partition_window),
        F.min("value").over(partition_window),
    )
    assert_same_rows(scanned, expected)


def test_skewed_group_is_split_across_tasks(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 5000)
    df = spark.range(90_000).withColumn("key", key)
    settings = {
        ordered.MIN_SLICE_ROWS_SETTING: "100",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, settings):
        scanned = OrderedGroups(df, ["key"], ["id"]).scan(
            df, no=ordered.running_sum(F.lit(1))
        )
        task_stats = (
            scanned.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.max("no"))
            .collect()
        )
    assert max(max_row_number for _, _, max_row_number in task_stats) == 30_000
    assert max(n_rows for _, n_rows, _ in task_stats) < 90_000 / 10


@pytest.mark.usefixtures("as_if_large")
def test_reports_unsplittable_sort_key_ties(spark):
    df = spark.range(900).withColumn("time", F.greatest("id", F.lit(300)))
    assert OrderedGroups(df, [], ["time"]).has_heavy_ties
    assert not OrderedGroups(df, [], ["time", "id"]).has_heavy_ties
