import pytest
from pyspark.sql import functions as F

from gleanmill.llm.salting import HotKeys
from tests.support import assert_same_rows


@pytest.mark.usefixtures("as_if_large")
def test_salted_join_spreads_hot_keys_across_partitions_and_joins_each_row_once(spark):
    join_key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id"))
    skewed_df = spark.range(3000).withColumn("key", join_key)
    lookup_df = spark.createDataFrame(
        [(0, "hot"), (None, "null"), (4, "rare")], "key long, name string"
    )
    joined_df = HotKeys(skewed_df, "key").join(skewed_df, lookup_df, "left")

    expected_names = [
        ["hot", "rare" if i == 4 else None, "null"][i % 3] for i in range(3000)
    ]
    assert_same_rows(joined_df.select("id", "name"), list(enumerate(expected_names)))
    partition_sizes = joined_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_sizes) < 3000 / 5
