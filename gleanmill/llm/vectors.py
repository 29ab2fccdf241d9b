"""Embedding vectors, and their cosine in double precision."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanmill.functions.columns import quoted
from gleanmill.llm.sampling import sample_by_hash

# More than two ways of computing one cosine can differ by.
COSINE_TOLERANCE = 1e-12
_PAIR_BATCH_SIZE = 4096


def select_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Each row's integer ``id`` and its ``vector``, which is null unless it can be compared.

    That takes an id, and components that are all finite and not all zero.
    """
    row_id = quoted(id_col).cast("long")
    vector = quoted(vector_col)
    # NaN sorts above infinity.
    low = F.array_min(vector)
    high = F.array_max(vector)
    is_finite = (
        (low > -math.inf) & (high < math.inf) & ~F.exists(vector, lambda x: x.isNull())
    )
    is_usable = row_id.isNotNull() & is_finite & ((low != 0) | (high != 0))
    return df.select(row_id.alias("id"), F.when(is_usable, vector).alias("vector"))


def sample_rows(vectors: DataFrame, n_rows: int, seed: int) -> pa.RecordBatch:
    """A repeatable sample of at most ``n_rows`` of a table that is not empty."""
    draw = F.xxhash64(F.lit(seed), "id", "vector")
    sample = sample_by_hash(vectors, draw, n_rows, vectors.count())
    return pa.concat_batches(sample.toArrow().to_batches())


def as_matrix(vectors: pa.Array, n_dimensions: int) -> np.ndarray:
    """Vectors as rows of doubles, with zeros after a short one.

    Each is scaled by a power of two, which changes no cosine but keeps its squares in range.
    """
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), n_dimensions))
    matrix[np.arange(n_dimensions) < lengths[:, None]] = vectors.flatten().to_numpy()
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True, initial=0))
    return np.ldexp(matrix, -exponents)


def norms(matrix: np.ndarray) -> np.ndarray:
    """The length of each row."""
    return np.sqrt((matrix * matrix).sum(axis=1))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """The rows at length 1. Their products are cosines, give or take ``ROUNDING``."""
    return matrix / norms(matrix)[:, None]


def exact_cosines(
    a: np.ndarray, b: np.ndarray, in_a: np.ndarray, in_b: np.ndarray
) -> np.ndarray:
    """The cosine of each pair of rows ``a[in_a[i]]``, ``b[in_b[i]]``.

    Unlike an entry of a matrix product, it is rounded alike wherever the two rows meet.
    """
    products = np.empty(len(in_a))
    for start in range(0, len(in_a), _PAIR_BATCH_SIZE):
        pairs = slice(start, start + _PAIR_BATCH_SIZE)
        products[pairs] = (a[in_a[pairs]] * b[in_b[pairs]]).sum(axis=1)
    return products / (norms(a)[in_a] * norms(b)[in_b])
