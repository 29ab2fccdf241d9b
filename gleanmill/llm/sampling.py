"""Deterministic sampling with a bounded sample size."""

from pyspark.sql import Column, DataFrame

_HASH_SPACE_SIZE = 2**64


def sample_by_hash(
    df: DataFrame, row_hash: Column, n_rows: int, n_total: int
) -> DataFrame:
    """Return the ``n_rows`` of ``n_total`` rows with the smallest 64-bit ``row_hash``, in order.

    Rows with large hashes are filtered out first. Otherwise every task would send ``n_rows`` rows
    to the single task that merges them.
    """
    hash_range_size = min(
        _HASH_SPACE_SIZE * (2 * n_rows + 50) // max(n_total, 1), _HASH_SPACE_SIZE - 1
    )
    return (
        df.filter(row_hash <= hash_range_size - _HASH_SPACE_SIZE // 2)
        .orderBy(row_hash)
        .limit(n_rows)
    )
