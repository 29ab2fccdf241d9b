"""Remove word spans from texts, preserving the remaining text exactly."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from gleanmill.llm.tasks import as_binary, from_binary

_IS_WORD_BYTE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))


class SpanRemovalResult(NamedTuple):
    """Texts after span removal, with their original and removed word counts."""

    texts: pa.Array
    n_words: np.ndarray
    n_removed: np.ndarray


def count_words(texts: pa.Array) -> np.ndarray:
    """Count the words in each non-null text."""
    data, lengths = from_binary(texts, np.uint8)
    offsets = np.append(0, np.cumsum(lengths))
    return np.diff(np.searchsorted(_word_starts(data, offsets), offsets))


def remove_spans(
    texts: pa.Array, text_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> SpanRemovalResult:
    """Remove the word spans ``[starts, ends)`` from the texts at ``text_indices``.

    Spans may overlap and need not be sorted. Each word is removed with its trailing whitespace.
    """
    data, lengths = from_binary(texts, np.uint8)
    offsets = np.append(0, np.cumsum(lengths))
    word_starts = _word_starts(data, offsets)
    first_word_indices = np.searchsorted(word_starts, offsets)

    order = np.lexsort((starts, text_indices))
    text_indices = text_indices[order]
    ends = np.maximum.accumulate(first_word_indices[text_indices] + ends[order])
    starts = np.maximum(
        first_word_indices[text_indices] + starts[order], np.append(0, ends)[:-1]
    )
    word_starts = np.append(word_starts, len(data))
    byte_spans = np.minimum(
        word_starts[np.stack([starts, ends], axis=1)], offsets[text_indices + 1, None]
    )

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, values, len(texts)).astype(np.int64)

    segment_lengths = np.diff(byte_spans.ravel(), prepend=0, append=len(data))
    remaining_bytes = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    cleaned_texts = as_binary(
        remaining_bytes, lengths - sum_per_text(byte_spans[:, 1] - byte_spans[:, 0])
    ).view(pa.string())
    return SpanRemovalResult(
        cleaned_texts, np.diff(first_word_indices), sum_per_text(ends - starts)
    )


def _word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    is_word_byte = _IS_WORD_BYTE[data]
    follows_word_byte = np.append(False, is_word_byte)
    follows_word_byte[offsets] = False
    return np.flatnonzero(is_word_byte & ~follows_word_byte[:-1])
