"""Salted lookup joins for skewed join keys."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanmill.operators.joins import join_groups
from gleanmill.operators.sketches import frequent_values
from gleanmill.session import get_shuffle_partitions

# Caps the number of hot keys at 1,000. Adaptive query execution handles milder skew.
_MIN_HOT_KEY_FRACTION = 0.002
_SALTS_PER_PARTITION = 4


class HotKeys:
    """The values of ``key`` frequent enough to skew a partition, detected in a single pass.

    Adaptive query execution alone is slow to detect them, because it measures compressed bytes and
    identical keys compress very well. The estimates affect only partitioning, never the result.
    """

    def __init__(self, df: DataFrame, key: str, spread_by: str = "id"):
        self._spread_by = spread_by
        n_partitions = get_shuffle_partitions(df.sparkSession)
        key_hash = F.xxhash64(key)
        min_fraction = max(1 / (2 * n_partitions), _MIN_HOT_KEY_FRACTION)
        counts = dict(
            frequent_values(
                df.select(key_hash.alias("key")), [], "key", min_fraction
            ).collect()
        )
        salts_per_row = (
            _SALTS_PER_PARTITION * n_partitions / max(sum(counts.values()), 1)
        )
        salt_counts = [math.ceil(count * salts_per_row) for count in counts.values()]
        map_arrays = [
            F.lit(np.array(values, dtype=np.int64))
            for values in (list(counts), salt_counts)
        ]
        hot_key_salt_count = F.map_from_arrays(*map_arrays)[key_hash]
        self._key = key
        self._n_salts = F.when(
            key_hash.isin(list(counts)), hot_key_salt_count
        ).otherwise(1)

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        how: str = "inner",
        also_on: Sequence[str] = (),
    ) -> DataFrame:
        """Join ``df`` to a lookup table with one row per key, salting hot keys by ``spread_by``.

        Only the lookup rows for hot keys are replicated. The join is null-safe. ``also_on`` lists
        the additional columns of a composite join key.
        """
        salted = df.withColumn(
            "_salt", F.pmod(F.xxhash64(self._spread_by), self._n_salts)
        )
        replicated = lookup_df.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), self._n_salts - 1))
        )
        return join_groups(
            salted, replicated, [self._key, *also_on, "_salt"], how
        ).drop("_salt")
