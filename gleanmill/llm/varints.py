"""Varint encoding for lists of non-negative integers, with seven data bits per byte.

Conversion is vectorized over a whole column, so many short lists cost no more than a few long ones.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CONTINUATION_BIT = 0x80
_BYTE_LENGTH_THRESHOLDS = np.array(
    [_CONTINUATION_BIT**exponent for exponent in range(1, 10)], dtype=np.uint64
)


def pack(numbers: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Varint-encode non-negative ``numbers`` as one byte string per list of the given lengths."""
    numbers = numbers.astype(np.uint64)
    thresholds = _BYTE_LENGTH_THRESHOLDS[
        _BYTE_LENGTH_THRESHOLDS <= numbers.max(initial=0)
    ]
    byte_matrix = np.empty((len(numbers), len(thresholds) + 1), dtype=np.uint8)
    n_bytes = np.ones(len(numbers), dtype=np.uint8)
    for byte_index in range(byte_matrix.shape[1]):
        has_more = (numbers >= _CONTINUATION_BIT).view(np.uint8)
        byte_matrix[:, byte_index] = (
            numbers.astype(np.uint8) | has_more * _CONTINUATION_BIT
        )
        n_bytes += has_more
        numbers >>= np.uint64(7)
    data = byte_matrix[
        np.arange(byte_matrix.shape[1], dtype=np.uint8) < n_bytes[:, None]
    ]
    offsets = np.append(0, np.cumsum(n_bytes, dtype=np.int64))[
        np.append(0, np.cumsum(lengths))
    ]
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def unpack(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``pack`` into the original numbers and list lengths."""
    data = np.frombuffer(
        b"".join(packed.to_numpy(zero_copy_only=False)), dtype=np.uint8
    )
    last_byte_indices = np.flatnonzero(data < _CONTINUATION_BIT)
    n_bytes = np.diff(last_byte_indices, prepend=-1).astype(np.uint8)
    starts = last_byte_indices + 1 - n_bytes
    numbers = np.zeros(len(last_byte_indices), dtype=np.uint64)
    for byte_index in reversed(range(n_bytes.max(initial=0))):
        numbers <<= np.uint64(7)
        numbers |= (
            data[byte_index:].take(starts, mode="clip") & _CONTINUATION_BIT - 1
        ) * (n_bytes > byte_index)
    list_ends = np.searchsorted(
        last_byte_indices, np.cumsum(pc.binary_length(packed).to_numpy())
    )
    return numbers, np.diff(list_ends, prepend=0)


def pack_sorted(numbers: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Like ``pack``, but delta-encode ascending lists to save space. Lists must be non-empty."""
    starts = np.cumsum(lengths) - lengths
    deltas = np.diff(numbers, prepend=np.uint64(0))
    deltas[starts] = numbers[starts]
    return pack(deltas, lengths)


def unpack_sorted(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``pack_sorted`` into the original numbers and list lengths."""
    deltas, lengths = unpack(packed)
    prefix_sums = np.cumsum(deltas)
    starts = np.cumsum(lengths) - lengths
    return prefix_sums - np.repeat((prefix_sums - deltas)[starts], lengths), lengths
