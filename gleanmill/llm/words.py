"""Word tokenization and hashing. Words are delimited by ASCII whitespace."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from gleanmill.functions.columns import quoted

_WHITESPACE = r"[\x20\x09-\x0D]"
_NON_WHITESPACE = r"[^\x20\x09-\x0D]"

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def sanitize_text(col_name: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD in a text column."""
    return F.make_valid_utf8(F.coalesce(quoted(col_name), F.lit("")))


def word_count(text: Column) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(f"{_NON_WHITESPACE}+"))).cast("long")


def truncate_words(text: Column, max_words: Column) -> Column:
    """Truncate ``text`` after its first ``max_words`` words."""
    tokens = F.split(text, f"(?<={_NON_WHITESPACE})(?={_WHITESPACE})")
    return F.array_join(F.slice(tokens, 1, max_words.cast("int")), "")


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to a single space and trim the result."""
    return F.trim(F.regexp_replace(text, rf"{_WHITESPACE}{{2,}}+|[\x09-\x0D]", " "))


class TokenizedTexts(NamedTuple):
    """A dictionary-encoded batch of texts, with concatenated ``codes`` indexing ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    per_text: np.ndarray


def split_words(texts: pa.Array, keep_case: bool = False) -> TokenizedTexts:
    """Tokenize non-null texts into words, lowercasing A-Z unless ``keep_case`` is set."""
    tokens = pc.ascii_split_whitespace(texts if keep_case else pc.ascii_lower(texts))
    is_word = pc.not_equal(pc.binary_length(tokens.values), 0)
    encoded = tokens.values.filter(is_word).dictionary_encode()
    text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    word_counts = np.bincount(text_indices, minlength=len(texts))
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), word_counts)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is deterministic across processes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def extend_hash(hashes: np.ndarray, following: np.ndarray | np.uint64) -> np.ndarray:
    """Return the updated sequence hashes after appending one element to each sequence."""
    mixed = hashes * _GOLDEN_GAMMA + following
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    return mixed ^ (mixed >> np.uint64(31))


def assign_hash_ranges(hashes: np.ndarray, n_ranges: int) -> np.ndarray:
    """Map each hash to the index of one of ``n_ranges`` contiguous, equal-width ranges."""
    shift = np.uint64(32)
    return ((hashes >> shift) * np.uint64(n_ranges) >> shift).view(np.int64)
