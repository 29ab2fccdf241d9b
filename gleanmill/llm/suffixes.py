"""Find the suffixes of a corpus at which a long maximal repeat can start.

A suffix tree over all suffixes would duplicate every word many times. However, a suffix only falls
under a deep node if its leading words (its window) also occur elsewhere. And if that window always
has the same predecessor word, every node above the suffix is redundant with a node of the previous
suffix. A prefilter drops both kinds of suffix:

1. Texts are packed into blocks and materialized.
2. Each block sends the fingerprint and predecessor hash of each distinct window to the shard that
   owns the fingerprint, so a frequent passage is shuffled only once per block.
3. Each shard responds with flags marking which fingerprints also occur in other blocks and which
   have mixed predecessors.

Fingerprint collisions only cause false positives. The suffix trees compare the actual words to
determine the repeats, their lengths and their first occurrences.
"""

import itertools
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanmill.llm.spans import count_words
from gleanmill.llm.tasks import (
    Batches,
    as_binary,
    as_lists,
    from_binary,
    map_batches,
    map_groups,
    map_texts,
    list_parent_indices,
    list_element_positions,
    concat_ranges,
    chunk_by_rows,
    run_start_mask,
)
from gleanmill.llm.words import (
    extend_hash,
    assign_hash_ranges,
    hash_strings,
    split_words,
)
from gleanmill.operators.union import union_by_name
from gleanmill.scratch import materialize, release

# Sentinel for a passage whose predecessor word is missing or differs between occurrences.
MIXED_PREDECESSORS = 0

_WINDOWS_PER_SHARD = 1_000_000
# Process the shards in multiple passes to limit how many fingerprints are on disk at once.
_N_PASSES = 2
_WORD_BATCH_SIZE = 1_000_000
# Base of the rolling hash. Any odd number works.
_HASH_BASE = 0x9E3779B97F4A7C15
_IS_SHARED, _FOLLOWS_VARIOUS = 1, 2

_BLOCK_SCHEMA = (
    "ids array<long>, fingerprints array<long>, texts array<string>, n_words long"
)
_REQUEST_SCHEMA = "block long, shard long, keys binary, before binary"
_RESPONSE_SCHEMA = "block long, shard long, flags binary"
_SUFFIX_SCHEMA = (
    "id long, fingerprint long, start long, before long, digest binary, words string"
)


def find_candidate_suffixes(
    df: DataFrame, min_words: int, block_bytes: int, in_relay: bool
) -> DataFrame:
    """Return the suffixes that may start a maximal repeat of at least ``min_words`` words.

    ``df`` must have non-null ``id``, ``fingerprint`` and ``text`` columns. The result is
    materialized and contains ``id``, ``fingerprint``, ``start`` (word offset), ``before`` (hash of
    the predecessor word), ``words`` and their ``digest``. In ``words``, each word is followed by a
    space. The column may be null if another row has the same digest.

    A suffix is truncated where no other suffix can still match it. With ``in_relay``, it also ends
    at the last window before the next suffix of its text, so each window belongs to one suffix.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    blocks = map_texts(df, partial(_pack_block, min_words), _BLOCK_SCHEMA, block_bytes)
    blocks = blocks.filter("n_words > 0")
    blocks = materialize(blocks.withColumn("block", F.monotonically_increasing_id()))
    n_shards = math.ceil(
        (blocks.agg(F.sum("n_words")).first()[0] or 1) / _WINDOWS_PER_SHARD
    )
    responses = []
    for pass_index in range(min(_N_PASSES, n_shards)):
        requests = map_batches(
            blocks, partial(_ask, min_words, n_shards, pass_index), _REQUEST_SCHEMA
        )
        responses.append(
            materialize(map_groups(requests, ["shard"], _answer, _RESPONSE_SCHEMA))
        )
    extract = partial(_extract_suffixes, min_words, n_shards, in_relay)
    combined = union_by_name([blocks, *responses])
    suffixes = materialize(
        map_groups(combined, ["block"], extract, _SUFFIX_SCHEMA, ["shard"])
    )
    release(blocks, *responses)
    return suffixes


class _BlockWindows:
    """The sliding word windows of a block. ``numbers`` indexes the sorted, distinct ``keys``."""

    def __init__(self, block: pa.RecordBatch, min_words: int, n_shards: int):
        self.words = split_words(block["texts"][0].values, keep_case=True)
        vocabulary, codes, word_counts = self.words
        hashes = hash_strings(vocabulary)[codes]
        self.owners = list_parent_indices(word_counts - min_words + 1)
        self.starts = list_element_positions(word_counts - min_words + 1)
        self.places = (np.cumsum(word_counts) - word_counts)[self.owners] + self.starts
        self.before = np.where(
            self.starts > 0, hashes[self.places - 1], MIXED_PREDECESSORS
        ).view(np.int64)

        window_hashes = _rolling_hashes(hashes, min_words)[self.places]
        keys = assign_hash_ranges(window_hashes, n_shards) << 32 | window_hashes.astype(
            np.uint32
        )
        self.keys, self.numbers = np.unique(keys, return_inverse=True)


def _rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the rolling hash of each window of ``width`` consecutive values."""

    def powers(base: int) -> np.ndarray:
        return np.cumprod(np.full(len(hashes), base, dtype=np.uint64))

    prefix_sums = np.cumsum(np.insert(hashes * powers(_HASH_BASE), 0, 0))
    window_sums = prefix_sums[width:] - prefix_sums[:-width]
    return extend_hash(
        window_sums * powers(pow(_HASH_BASE, -1, 2**64))[: len(window_sums)],
        np.uint64(0),
    )


def _common_predecessor(before: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Return the predecessor hash shared by all windows of each key, or ``MIXED_PREDECESSORS``."""
    common = np.empty(numbers.max() + 1, dtype=np.int64)
    common[numbers] = before
    common[numbers[common[numbers] != before]] = MIXED_PREDECESSORS
    return common


def _pack_block(min_words: int, chunk: pa.RecordBatch) -> list:
    n_words = count_words(chunk["text"])
    eligible = chunk.filter(n_words >= min_words)
    list_columns = [
        as_lists(eligible[name], np.array([len(eligible)]))
        for name in ("id", "fingerprint", "text")
    ]
    return [*list_columns, [n_words[n_words >= min_words].sum()]]


def _ask(min_words: int, n_shards: int, turn: int, blocks: Batches) -> Iterator[list]:
    for block in chunk_by_rows(blocks, 1):
        windows = _BlockWindows(block, min_words, n_shards)
        in_pass = (windows.keys >> 32) % _N_PASSES == turn
        keys, predecessors = (
            windows.keys[in_pass],
            _common_predecessor(windows.before, windows.numbers)[in_pass],
        )
        shards, n_keys = np.unique(keys >> 32, return_counts=True)
        packed = [
            as_binary(values, n_keys)
            for values in (keys.astype(np.uint32), predecessors)
        ]
        yield [np.full(len(shards), block["block"][0].as_py()), shards, *packed]


def _answer(shard: Batches) -> Iterator[list]:
    requests = pa.concat_batches(list(shard))
    keys, n_keys = from_binary(requests["keys"], np.uint32)
    _, key_indices, block_counts = np.unique(
        keys, return_inverse=True, return_counts=True
    )
    predecessors = _common_predecessor(
        from_binary(requests["before"], np.int64)[0], key_indices
    )
    flags = (
        (block_counts > 1) * _IS_SHARED
        | (predecessors == MIXED_PREDECESSORS) * _FOLLOWS_VARIOUS
    ).astype(np.uint8)
    yield [requests["block"], requests["shard"], as_binary(flags[key_indices], n_keys)]


def _extract_suffixes(
    min_words: int, n_shards: int, in_relay: bool, group: Batches
) -> Iterator[list]:
    """Yield candidate suffixes. ``group`` is a block row followed by its responses in key order."""
    rows = pa.concat_batches(list(group))
    windows = _BlockWindows(rows, min_words, n_shards)
    flags = from_binary(rows["flags"][1:], np.uint8)[0]
    is_shared = ((flags & _IS_SHARED > 0) | (np.bincount(windows.numbers) > 1))[
        windows.numbers
    ]
    is_start = is_shared & (flags & _FOLLOWS_VARIOUS > 0)[windows.numbers]
    is_stop = ~is_shared | (windows.starts == 0) | (is_start & in_relay)
    starts = np.flatnonzero(is_start)
    stops = np.flatnonzero(np.append(is_stop, True))
    lengths = (
        stops[np.searchsorted(stops, starts, side="right")] - starts + min_words - 1
    )

    bounds = np.flatnonzero(run_start_mask(np.cumsum(lengths) // _WORD_BATCH_SIZE))
    for batch_slice in itertools.starmap(
        slice, itertools.pairwise([*bounds, len(starts)])
    ):
        window_indices = starts[batch_slice]
        n_words = lengths[batch_slice]
        codes = windows.words.codes[
            concat_ranges(windows.places[window_indices], n_words)
        ]
        joined = pc.binary_join(
            as_lists(windows.words.vocabulary.take(codes), n_words), " "
        )
        yield [
            rows["ids"][0].values.take(windows.owners[window_indices]),
            rows["fingerprints"][0].values.take(windows.owners[window_indices]),
            windows.starts[window_indices],
            windows.before[window_indices],
            *_digest_and_deduplicate(pc.binary_join_element_wise(joined, "", " ")),
        ]


def _digest_and_deduplicate(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Return each text's digest, and the texts with duplicates replaced by null."""
    encoded = texts.dictionary_encode()
    distinct = encoded.dictionary
    indices = encoded.indices.to_numpy()
    digests = pa.array(
        map(xxhash.xxh3_128_digest, distinct.cast(pa.binary()).to_pylist())
    )
    is_duplicate = ~run_start_mask(np.maximum.accumulate(indices))
    return digests.take(indices), distinct.take(pa.array(indices, mask=is_duplicate))
