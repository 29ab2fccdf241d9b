"""Word shingling and MinHash sketches using one-permutation hashing."""

import itertools
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from gleanmill.llm.tasks import (
    list_parent_indices,
    list_element_positions,
    run_start_mask,
)
from gleanmill.llm.words import (
    extend_hash,
    assign_hash_ranges,
    hash_strings,
    split_words,
)

_COLUMN_BATCH_SIZE = 2048


class ShingleSets(NamedTuple):
    """The distinct 64-bit shingle hashes of several texts, sorted per text and concatenated."""

    hashes: np.ndarray
    sizes: np.ndarray

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest of each set."""
        return list(
            map(
                xxhash.xxh3_128_digest,
                np.split(self.hashes, np.cumsum(self.sizes)[:-1]),
            )
        )


def build_shingle_sets(texts: pa.Array, n_words: int) -> ShingleSets:
    """Hash all shingles of ``n_words`` words. A shorter text has one, and an empty text has none."""
    words = split_words(texts)
    ends = np.cumsum(words.per_text)
    # Zero-pad each text so that a short one still forms a full shingle.
    padded = np.insert(
        hash_strings(words.vocabulary)[words.codes], np.repeat(ends, n_words - 1), 0
    )
    window_hashes = np.zeros(len(padded) - n_words + 1, dtype=np.uint64)
    for offset in range(n_words):
        window_hashes = extend_hash(
            window_hashes, padded[offset : offset + len(window_hashes)]
        )

    counts = np.maximum(words.per_text - n_words + 1, words.per_text > 0)
    text_starts = ends - words.per_text + np.arange(len(texts)) * (n_words - 1)
    text_indices = list_parent_indices(counts)
    hashes = window_hashes[text_starts[text_indices] + list_element_positions(counts)]
    for text_hashes in np.split(hashes, np.cumsum(counts)[:-1]):
        text_hashes.sort()
    is_first = run_start_mask(text_indices, hashes)
    return ShingleSets(
        hashes[is_first], np.bincount(text_indices[is_first], minlength=len(texts))
    )


def one_permutation_sketches(sets: ShingleSets, n_bins: int) -> np.ndarray:
    """Return one row per set, with the minimum hash in each of ``n_bins`` equal hash ranges.

    Empty bins are filled by optimal densification (Shrivastava, ICML 2017): each probes its own
    fixed random sequence of bins and copies the first non-empty one. Two sketches then agree in a
    bin with probability equal to their sets' Jaccard similarity. An empty set gives zeros.
    """
    set_indices = list_parent_indices(sets.sizes)
    bins = assign_hash_ranges(sets.hashes, n_bins)
    min_indices = np.flatnonzero(run_start_mask(set_indices, bins))
    sketches = np.zeros((len(sets.sizes), n_bins), dtype=np.uint64)
    is_filled = np.zeros(sketches.shape, dtype=bool)
    sketches[set_indices[min_indices], bins[min_indices]] = sets.hashes[min_indices]
    is_filled[set_indices[min_indices], bins[min_indices]] = True

    rows, empty_bins = np.nonzero(~is_filled & (sets.sizes > 0)[:, None])
    for attempt in itertools.count(1):
        if not len(rows):
            return sketches
        probes = extend_hash(np.arange(n_bins, dtype=np.uint64), np.uint64(attempt))
        source_bins = assign_hash_ranges(probes, n_bins)[empty_bins]
        found = is_filled[rows, source_bins]
        sketches[rows[found], empty_bins[found]] = sketches[
            rows[found], source_bins[found]
        ]
        rows = rows[~found]
        empty_bins = empty_bins[~found]


def band_keys(sketches: np.ndarray, band_width: int) -> np.ndarray:
    """Return an LSH bucket key per sketch and band of ``band_width`` bins; bands share no keys."""
    n_bands = sketches.shape[1] // band_width
    keys = np.arange(n_bands, dtype=np.uint64)
    for row in range(band_width):
        keys = extend_hash(keys, sketches[:, row * n_bands : (row + 1) * n_bands])
    return keys


def count_shared_shingles(sets: ShingleSets, is_left: np.ndarray) -> np.ndarray:
    """Count the shingles that each set marked ``is_left`` shares with each unmarked set."""
    order = np.argsort(sets.hashes)
    set_indices = list_parent_indices(sets.sizes)[order]
    shingle_ids = np.cumsum(run_start_mask(sets.hashes[order]))
    n_left = np.bincount(shingle_ids, is_left[set_indices])
    on_both_sides = ((n_left > 0) & (n_left < np.bincount(shingle_ids)))[shingle_ids]
    set_indices = set_indices[on_both_sides]
    columns = np.cumsum(run_start_mask(shingle_ids[on_both_sides]))
    split_points = np.flatnonzero(run_start_mask(columns // _COLUMN_BATCH_SIZE))[1:]

    counts = np.zeros((is_left.sum(), (~is_left).sum()), dtype=np.int64)
    for batch_rows, batch_columns in zip(
        np.split(set_indices, split_points),
        np.split(columns % _COLUMN_BATCH_SIZE, split_points),
    ):
        incidence = np.zeros(
            (len(sets.sizes), batch_columns.max(initial=0) + 1), dtype=np.float32
        )
        incidence[batch_rows, batch_columns] = 1
        counts += (incidence[is_left] @ incidence[~is_left].T).astype(np.int64)
    return counts
