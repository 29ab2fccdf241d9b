"""Helpers for running NumPy code in Spark tasks on batches of bounded size."""

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

Batches = Iterator[pa.RecordBatch]

# Processing a text takes roughly 20 times its size in memory.
CHUNK_BYTES = 4 * 1024 * 1024


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Like ``mapInArrow``, but ``func`` yields plain sequences of columns in schema order."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        # Release unused memory, since this worker may sit idle while others need it.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def chunk_by_text_bytes(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Batches:
    """Split batches into chunks with about ``chunk_bytes`` of ``text``, keeping each text whole."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        yield from _split_on_key_change(batch, [end_offsets // chunk_bytes])


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Map each chunk of rows to the columns of ``schema``. ``text`` must be non-null."""
    return map_batches(
        df, lambda batches: map(func, chunk_by_text_bytes(batches, chunk_bytes)), schema
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[Batches], Iterable[Sequence]],
    schema: str,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Stream each group of the non-null integer ``keys`` through ``func``, sorted by ``order_by``.

    Unlike ``applyInArrow``, this guarantees row order within a group, so ``func`` can buffer the
    leading rows and stream any number of remaining rows.
    """

    def process_groups(batches: Batches) -> Iterator[Sequence]:
        chunks = (
            chunk
            for batch in batches
            for chunk in _split_on_key_change(
                batch, [batch[key].to_numpy() for key in keys]
            )
        )
        for _, group in itertools.groupby(
            chunks, lambda chunk: [chunk[key][0] for key in keys]
        ):
            yield from func(group)

    grouped = df.repartition(*keys).sortWithinPartitions(*keys, *order_by)
    return map_batches(grouped, process_groups, schema)


def split_leading(group: Batches, flag_col: str) -> tuple[pa.RecordBatch, Batches]:
    """Return a sorted group's rows before ``flag_col`` turns true, and an iterator of the rest."""
    leading = []
    for batch in group:
        n_leading = batch[flag_col].false_count
        leading.append(batch.slice(0, n_leading))
        if n_leading < batch.num_rows:
            return pa.concat_batches(leading), itertools.chain(
                [batch.slice(n_leading)], group
            )
    return pa.concat_batches(leading), iter(())


def chunk_by_rows(batches: Batches, max_rows: int) -> Batches:
    """Split batches into chunks of at most ``max_rows`` rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, max_rows):
            yield batch.slice(start, max_rows)


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first position and wherever any key changes."""
    is_start = np.zeros(len(keys[0]), dtype=bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return is_start


def list_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return each element's parent list index, for flattened lists of the given lengths."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def list_element_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's position in its list, for flattened lists of the given lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - np.cumsum(lengths) + lengths, lengths
    )


def as_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Group consecutive values into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def as_binary(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Like ``as_lists``, but encode each list as binary, which Spark transfers much faster."""
    offsets = np.append(0, np.cumsum(lengths, dtype=np.int64)) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def from_binary(encoded: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Decode ``as_binary`` output, or the bytes of non-null strings, into values and lengths."""
    large_binary = encoded.cast(pa.large_binary())
    _, offsets, data = large_binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        large_binary.offset : large_binary.offset + len(large_binary) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, np.diff(offsets) // values.itemsize


def _split_on_key_change(batch: pa.RecordBatch, keys: Sequence[np.ndarray]) -> Batches:
    bounds = [*np.flatnonzero(run_start_mask(*keys)), batch.num_rows]
    return (
        batch.slice(start, end - start) for start, end in itertools.pairwise(bounds)
    )
