"""Detect and collapse periodic runs: consecutively repeated words, as in degenerate model output.

Every word in a run occurs there at least ``min_repeats`` times. A word that is rarer within a
segment cannot be part of a run there, so the segment is split at that word. Splitting repeats until
every segment is stable or too short. This prefilter eliminates ordinary prose entirely.

The remaining segments are compared with themselves at every lag. A run matches for at least one
full period, so each lag needs one probe per period, or O(n log n) probes for a segment of n words.
"""

import itertools
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanmill.llm.spans import remove_spans
from gleanmill.llm.tasks import (
    as_lists,
    list_parent_indices,
    list_element_positions,
    concat_ranges,
    run_start_mask,
    chunk_by_text_bytes,
)
from gleanmill.llm.words import TokenizedTexts, split_words, sanitize_text

_COLLAPSED_SCHEMA = (
    "struct<text: string, runs: array<struct<start: long, length: long, period: long>>>"
)
# Limit on vectorized split passes. Segments still unstable by then lose only a few words per pass.
_SPLITS_IN_STEP = 8


def collapse_runs(
    docs: DataFrame, min_words: int = 12, min_repeats: int = 2, text_col: str = "text"
) -> DataFrame:
    """Find all periodic runs in each text and truncate them to one period, without a shuffle.

    A run is a maximal span whose words repeat exactly with a smallest ``period``. It has at least
    ``min_words`` words and ``min_repeats`` full periods. Runs may overlap or nest; a word is
    removed if it falls after the first period of any run that contains it.

    All rows and columns are preserved, including duplicate rows. The text column is replaced, and
    ``runs`` is added or overwritten with each run's ``start`` (0-based word offset), ``length`` and
    ``period``, sorted by start and then period. Null text is treated as empty and has no runs.
    Empty input returns an empty DataFrame.
    """
    if min_words < 1 or min_repeats < 2:
        raise ValueError("need min_words >= 1 and min_repeats >= 2")

    @F.arrow_udf(_COLLAPSED_SCHEMA)
    def collapse(texts: pa.Array) -> pa.Array:
        chunks = (
            batch["text"]
            for batch in chunk_by_text_bytes([pa.record_batch({"text": texts})])
        )
        return pa.concat_arrays(
            [_collapse_texts(chunk, min_words, min_repeats) for chunk in chunks]
        )

    collapsed = collapse(sanitize_text(text_col))
    return docs.withColumns({text_col: collapsed["text"], "runs": collapsed["runs"]})


def find_candidate_segments(
    words: TokenizedTexts, min_words: int, min_repeats: int
) -> np.ndarray:
    """Return the start and end of each maximal segment that could contain a run.

    A candidate has at least ``min_words`` words, each occurring at least ``min_repeats`` times
    within it.
    """
    ends = np.cumsum(words.per_text)
    segments = np.stack([ends - words.per_text, ends], axis=1)
    stable = []
    for _ in range(_SPLITS_IN_STEP):
        segments = segments[segments[:, 1] - segments[:, 0] >= min_words]
        starts, ends = segments.T
        positions = concat_ranges(starts, ends - starts)
        segment_idx = list_parent_indices(ends - starts)
        keys = (
            segment_idx.astype(np.int64) * len(words.vocabulary)
            + words.codes[positions]
        )
        _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
        is_rare = counts[inverse] < min_repeats
        is_split = np.bincount(segment_idx[is_rare], minlength=len(starts)) > 0
        split_points = positions[is_rare]
        stable.append(segments[~is_split])
        bounds = [
            np.append(starts[is_split], split_points + 1),
            np.append(ends[is_split], split_points),
        ]
        segments = np.sort(bounds).T
    for start, end in segments[segments[:, 1] - segments[:, 0] >= min_words]:
        parts = _split_from_both_ends(
            words.codes[start:end].tolist(), min_words, min_repeats
        )
        stable += [start + np.array([part]) for part in parts]
    return np.concatenate(stable)


def _split_from_both_ends(
    codes: list[int], min_words: int, min_repeats: int
) -> Iterator[tuple[int, int]]:
    """Split at rare words one at a time. Each split's cost is proportional to its smaller part."""
    positions_by_code = defaultdict(list)
    for position, code in enumerate(codes):
        positions_by_code[code].append(position)
    stack = [(0, len(codes))]
    while stack:
        start, end = stack.pop()
        if end - start < min_words:
            continue
        pointer_pairs = zip(range(start, (start + end + 1) // 2), reversed(range(end)))
        for position in itertools.chain.from_iterable(pointer_pairs):
            occurrences = positions_by_code[codes[position]]
            if (
                bisect_left(occurrences, end) - bisect_left(occurrences, start)
                < min_repeats
            ):
                stack += [(start, position), (position + 1, end)]
                break
        else:
            yield start, end


class _SubstringRanks:
    """Exact ranks for all substrings of 1, 2, 4, ... words (Karp, Miller and Rosenberg, 1972).

    ``codes`` must start and end with unique sentinels, so that no match extends past either end.
    """

    def __init__(self, codes: np.ndarray, n_levels: int):
        self._levels = [codes]
        for level in range(n_levels - 1):
            prev_ranks = self._levels[-1].astype(np.int64)
            pairs = prev_ranks << 32 | np.roll(prev_ranks, -(1 << level))
            self._levels.append(
                np.unique(pairs, return_inverse=True)[1].astype(np.int32)
            )

    def repeat(self, level: int, positions: np.ndarray, lags: np.ndarray) -> np.ndarray:
        """Check whether the ``2 ** level`` words starting at each position repeat at its lag."""
        ranks = self._levels[level]
        is_match = ranks.take(positions, mode="clip") == ranks.take(
            positions + lags, mode="clip"
        )
        return is_match & (positions >= 0)

    def match_around(
        self, positions: np.ndarray, lags: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the bounds of the longest span around each position that repeats at its lag."""
        starts, ends = positions.copy(), positions.copy()
        for level in reversed(range(len(self._levels))):
            starts[self.repeat(level, starts - (1 << level), lags)] -= 1 << level
            ends[self.repeat(level, ends, lags)] += 1 << level
        return starts, ends


def _find_periodic_runs(
    words: TokenizedTexts, segments: np.ndarray, min_words: int, min_repeats: int
) -> np.ndarray:
    """Return the start, end and period of each run in the segments, sorted by start and period."""
    lengths = segments[:, 1] - segments[:, 0]
    positions = concat_ranges(segments[:, 0], lengths)
    bounds = np.append(0, np.cumsum(lengths))
    # Insert a unique sentinel before and after each segment.
    codes = np.insert(
        words.codes[positions], bounds, len(words.vocabulary) + np.arange(len(bounds))
    )
    positions = np.insert(positions, bounds, -1)
    offsets = bounds[:-1] + np.arange(1, len(bounds))
    n_levels = int(lengths.max(initial=0)).bit_length()
    ranks = _SubstringRanks(codes, n_levels)
    run_batches = [np.empty((0, 3), dtype=np.int64)]
    for level in range(n_levels):
        min_lag = 1 << level
        n_lags = np.clip(lengths // min_repeats + 1 - min_lag, 0, min_lag)
        segment_idx = list_parent_indices(n_lags)
        lags = min_lag + list_element_positions(n_lags)
        n_probes = (lengths[segment_idx] - 1) // lags
        lags = np.repeat(lags, n_probes)
        probes = np.repeat(
            offsets[segment_idx], n_probes
        ) + lags * list_element_positions(n_probes)
        is_hit = ranks.repeat(0, probes, lags)
        probes, lags = probes[is_hit], lags[is_hit]
        # If the full period before a probe also matches, the previous probe finds the same run.
        is_redundant = ranks.repeat(level, probes - lags, lags)
        is_redundant &= ranks.repeat(level, probes - min_lag, lags)
        probes = probes[~is_redundant]
        lags = lags[~is_redundant]
        starts, ends = ranks.match_around(probes, lags)
        starts, run_lengths = positions[starts], ends + lags - starts
        is_run = run_lengths >= np.maximum(min_words, min_repeats * lags)
        run_batches.append(
            np.stack([starts, starts + run_lengths, lags], axis=1)[is_run]
        )

    # A run also matches at multiples of its period, so deduplicate and keep the smallest period.
    runs = np.concatenate(run_batches)
    runs = runs[np.lexsort(runs.T[::-1])]
    runs = runs[run_start_mask(runs[:, 0], runs[:, 1])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse_texts(
    texts: pa.Array, min_words: int, min_repeats: int
) -> pa.StructArray:
    words = split_words(texts, keep_case=True)
    segments = find_candidate_segments(words, min_words, min_repeats)
    starts, ends, periods = _find_periodic_runs(
        words, segments, min_words, min_repeats
    ).T
    text_ends = np.cumsum(words.per_text)
    lengths = ends - starts
    text_idx = np.searchsorted(text_ends, starts, side="right")
    starts = starts - (text_ends - words.per_text)[text_idx]

    runs = pa.StructArray.from_arrays(
        [starts, lengths, periods], ["start", "length", "period"]
    )
    runs_per_text = as_lists(runs, np.bincount(text_idx, minlength=len(texts)))
    collapsed_texts = remove_spans(
        texts, text_idx, starts + periods, starts + lengths
    ).texts
    return pa.StructArray.from_arrays(
        [collapsed_texts, runs_per_text], ["text", "runs"]
    )
