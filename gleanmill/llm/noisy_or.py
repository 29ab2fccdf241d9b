"""A noisy-or sentence classifier trained on document-level labels.

A word's score is the sum of its feature weights. The features are the whole word and its byte
n-grams, so inflected forms share weights. A sentence's odds of being toxic start from a very low
prior, and each word adds a term exponential in its score. One high-scoring word therefore
dominates, while many low-scoring words add little and benign words cannot offset toxic ones. A text
is toxic if any of its sentences is: ``1 - prod(1 - p)``, the noisy-or.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gleanmill.llm.tasks import list_parent_indices, run_start_mask
from gleanmill.llm.words import (
    TokenizedTexts,
    extend_hash,
    assign_hash_ranges,
    hash_strings,
    split_words,
)

# Odds for a sentence with no evidence. Low enough that no text is flagged for its length alone.
PRIOR_ODDS = 1e-7

# Cap word scores to avoid overflow.
_MAX_EVIDENCE = 100
_NGRAM_BYTE_LENGTHS = range(4, 10)
_WORD_BATCH_SIZE = 20_000
_FILTER_SIZE = 1 << 20
_COUNT_SKETCH_SIZE = 1 << 22
# A candidate feature must be this many times as frequent in toxic texts as in clean ones.
_MIN_LIFT = 4
_TRAINING_STEPS = 600
_INITIAL_STEP_SIZE = 0.5
# Delay the L1 penalty, because a weight it pins at zero gets too little gradient to recover.
_WARMUP_STEPS = 100
_DROPOUT = 0.25


class Sentences(NamedTuple):
    """Flattened sentences of several texts. In a source text they are one character apart."""

    texts: pa.Array
    per_text: np.ndarray


def split_sentences(texts: pa.Array) -> Sentences:
    """Split non-null texts on line feeds, and on a space after ``.``, ``!`` or ``?``."""
    for terminator in ".!?":
        texts = pc.replace_substring(texts, f"{terminator} ", f"{terminator}\n")
    sentence_lists = pc.split_pattern(texts, "\n")
    return Sentences(
        sentence_lists.values, pc.list_value_length(sentence_lists).to_numpy()
    )


class SentenceModel(NamedTuple):
    """Sorted hashes of the features that indicate toxicity, and their weights."""

    features: np.ndarray
    weights: np.ndarray

    def hazards(self, sentences: pa.Array) -> np.ndarray:
        """Return ``-log(1 - p)`` for each sentence, which is additive under the noisy-or."""
        words = split_words(sentences)
        word_idx, feature_idx = _find_features(words.vocabulary, self.features)
        scores = np.bincount(word_idx, self.weights[feature_idx], len(words.vocabulary))
        odds = np.bincount(
            list_parent_indices(words.per_text),
            _evidence_to_odds(scores)[words.codes],
            len(sentences),
        )
        return np.log1p(PRIOR_ODDS + odds)


def fit_sentence_model(
    texts: pa.Array, is_toxic: np.ndarray, weights: np.ndarray, l1: float
) -> SentenceModel:
    """Maximise the weighted log-likelihood of the labels, with an L1 penalty of strength ``l1``.

    Toxic words tend to co-occur, so the first one learned would explain away the others. Each step
    therefore applies seeded word dropout to the toxic texts. Near-duplicates split the dropout rate
    among them; otherwise their benign words would be learned as proxies for the toxic word.
    """
    loss = LabelLoss(texts, is_toxic, weights)
    rng = np.random.default_rng(0)
    # Projected gradient descent with momentum and Adam-style per-feature step scaling.
    coefs, first_moment, second_moment = np.zeros((3, len(loss.features)))
    for step, step_size in enumerate(
        np.linspace(_INITIAL_STEP_SIZE, 0, _TRAINING_STEPS)
    ):
        keep_mask = rng.random(len(loss.dropout)) >= loss.dropout
        grad = loss.gradient(coefs, keep_mask) + (l1 if step >= _WARMUP_STEPS else 0)
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.1 * (grad**2 - second_moment)
        coefs = np.maximum(
            coefs - step_size * first_moment / (np.sqrt(second_moment) + 1e-9), 0
        )
    return SentenceModel(loss.features[coefs > 0], coefs[coefs > 0])


class LabelLoss:
    """Weighted negative log-likelihood of the labels, as a function of the ``features`` weights.

    ``dropout`` is the dropout probability for each token that has at least one of these features.
    """

    def __init__(self, texts: pa.Array, is_toxic: np.ndarray, weights: np.ndarray):
        sentences = split_sentences(texts)
        words = split_words(sentences.texts)
        sentence_to_text = list_parent_indices(sentences.per_text)
        token_to_sentence = list_parent_indices(words.per_text)
        token_to_text = sentence_to_text[token_to_sentence]
        novelty = _compute_novelty_weights(
            words, np.bincount(token_to_text, minlength=len(texts))
        )
        self.features = _select_toxic_features(words, token_to_text, is_toxic, novelty)

        # Only track words that have a selected feature, and the sentences that contain them.
        word_idx, self._held = _find_features(words.vocabulary, self.features)
        active_words, self._holders = np.unique(word_idx, return_inverse=True)
        token_idx = np.flatnonzero(np.isin(words.codes, active_words))
        self._used_word = np.searchsorted(active_words, words.codes[token_idx])
        active_sentences, self._used_in = np.unique(
            token_to_sentence[token_idx], return_inverse=True
        )
        self._owner = sentence_to_text[active_sentences]
        n_inactive = sentences.per_text - np.bincount(self._owner, minlength=len(texts))
        self._plain_hazards = n_inactive * np.log1p(PRIOR_ODDS)
        self._is_toxic, self._weights = is_toxic, weights
        self.dropout = _DROPOUT * (is_toxic * novelty)[self._owner[self._used_in]]

    def gradient(
        self, coefs: np.ndarray, keep_mask: np.ndarray | bool = True
    ) -> np.ndarray:
        word_odds = _evidence_to_odds(np.bincount(self._holders, coefs[self._held]))
        odds = PRIOR_ODDS + np.bincount(
            self._used_in, word_odds[self._used_word] * keep_mask
        )
        hazards = (
            np.bincount(self._owner, np.log1p(odds), len(self._weights))
            + self._plain_hazards
        )
        text_grad = self._weights * np.where(
            self._is_toxic, np.exp(-hazards) / np.expm1(-hazards), 1
        )
        token_grad = (text_grad[self._owner] / (1 + odds))[self._used_in] * keep_mask
        word_grad = np.bincount(self._used_word, token_grad) * (PRIOR_ODDS + word_odds)
        return np.bincount(self._held, word_grad[self._holders], len(self.features))


def _evidence_to_odds(scores: np.ndarray) -> np.ndarray:
    """Convert word scores to their additive contribution to the sentence odds."""
    return PRIOR_ODDS * np.expm1(np.minimum(scores, _MAX_EVIDENCE))


def _iter_feature_batches(
    vocabulary: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word indices and their feature hashes in batches of bounded size."""
    for start in range(0, max(len(vocabulary), 1), _WORD_BATCH_SIZE):
        for word_idx, hashes in _iter_features_by_kind(
            vocabulary.slice(start, _WORD_BATCH_SIZE)
        ):
            yield word_idx + start, hashes


def _iter_features_by_kind(
    vocabulary: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield whole-word features, then n-grams of each length, ignoring case and punctuation."""
    cleaned = pc.replace_substring_regex(
        pc.utf8_lower(vocabulary), r"[^\pL\pN\pM]+", " "
    )
    parts = pc.split_pattern(pc.ascii_trim(cleaned, " "), " ")
    word_idx = pc.list_parent_indices(parts).to_numpy().astype(np.int32)
    yield word_idx, hash_strings(parts.values)

    delimited = pc.binary_join_element_wise(
        "<", parts.values.cast(pa.string()), ">", ""
    )
    lengths = pc.binary_length(delimited).to_numpy()
    data = np.frombuffer(delimited.buffers()[2] or b"", np.uint8)[: lengths.sum()]
    byte_to_part = list_parent_indices(lengths)
    hashes = data.astype(np.uint64)
    for offset in range(1, max(_NGRAM_BYTE_LENGTHS)):
        hashes = extend_hash(hashes[:-1], data[offset:])
        if offset + 1 in _NGRAM_BYTE_LENGTHS:
            is_same_part = byte_to_part[:-offset] == byte_to_part[offset:]
            yield word_idx[byte_to_part[offset:][is_same_part]], hashes[is_same_part]


def _find_features(
    vocabulary: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return word and feature indices for each match in ``features``, which must be sorted."""
    prefilter = np.zeros(_FILTER_SIZE, dtype=bool)
    prefilter[assign_hash_ranges(features, _FILTER_SIZE)] = True
    pairs = []
    for word_idx, hashes in _iter_feature_batches(vocabulary):
        candidates = np.flatnonzero(prefilter[assign_hash_ranges(hashes, _FILTER_SIZE)])
        feature_idx = np.searchsorted(features, hashes[candidates], side="right") - 1
        is_match = features[feature_idx] == hashes[candidates]
        pairs.append((word_idx[candidates[is_match]], feature_idx[is_match]))
    word_idx, feature_idx = map(np.concatenate, zip(*pairs))
    return word_idx, feature_idx


def _compute_novelty_weights(
    words: TokenizedTexts, text_lengths: np.ndarray
) -> np.ndarray:
    """Weight each text by its inverse median trigram count, so near-duplicates count as one."""
    trigrams = words.codes.astype(np.uint64)
    for shift in (1, 2):
        trigrams = extend_hash(trigrams, np.roll(words.codes, shift).astype(np.uint64))
    sorted_trigrams = np.sort(trigrams)

    def estimate_median_count(text_trigrams: np.ndarray) -> float:
        sample = np.sort(text_trigrams)[:32]
        counts = np.searchsorted(sorted_trigrams, sample, "right") - np.searchsorted(
            sorted_trigrams, sample
        )
        return np.median(counts) if len(text_trigrams) else 1

    return 1 / np.array(
        list(
            map(estimate_median_count, np.split(trigrams, np.cumsum(text_lengths)[:-1]))
        )
    )


def _select_toxic_features(
    words: TokenizedTexts,
    token_to_text: np.ndarray,
    is_toxic: np.ndarray,
    novelty: np.ndarray,
) -> np.ndarray:
    """Select features significantly associated with toxic texts, using a likelihood ratio test."""
    n_words = len(words.vocabulary)
    pairs = np.sort(token_to_text.astype(np.int64) * n_words + words.codes)
    text_idx, word_idx = np.divmod(pairs[run_start_mask(pairs)], n_words)
    toxic_doc_freq = np.bincount(word_idx, (novelty * is_toxic)[text_idx], n_words)
    clean_doc_freq = np.bincount(word_idx, (novelty * ~is_toxic)[text_idx], n_words)
    if not toxic_doc_freq.any() or not clean_doc_freq.any():
        return np.empty(0, dtype=np.uint64)

    base_rate = toxic_doc_freq.sum() / (toxic_doc_freq.sum() + clean_doc_freq.sum())
    # Correct for multiple comparisons: a larger vocabulary produces higher ratios by chance.
    min_log_ratio = 0.75 * np.log(n_words)
    hashes, n_toxic, n_clean = _find_frequent_features(
        words.vocabulary,
        toxic_doc_freq,
        clean_doc_freq,
        least_toxic=min_log_ratio / -np.log(base_rate),
    )
    has_lift = n_toxic * (1 - base_rate) > _MIN_LIFT * n_clean * base_rate
    hashes = hashes[has_lift]
    n_toxic = n_toxic[has_lift]
    n_clean = n_clean[has_lift] + 1e-9
    log_ratios = n_toxic * np.log(n_toxic / (n_toxic + n_clean) / base_rate)
    log_ratios += n_clean * np.log(n_clean / (n_toxic + n_clean) / (1 - base_rate))
    return hashes[log_ratios > min_log_ratio]


def _find_frequent_features(
    vocabulary: pa.Array,
    toxic_doc_freq: np.ndarray,
    clean_doc_freq: np.ndarray,
    least_toxic: float,
) -> tuple[np.ndarray, ...]:
    """Return features whose toxic count may reach ``least_toxic``, with toxic and clean counts.

    Counts are summed over the words that have the feature. A first pass counts features in shared
    hash buckets. Collisions can only overestimate, so it safely prunes rare features, which are the
    majority.
    """

    def sum_by_hash(hashes: np.ndarray, *counts: np.ndarray) -> tuple[np.ndarray, ...]:
        unique_hashes, inverse = np.unique(hashes, return_inverse=True)
        return unique_hashes, *(np.bincount(inverse, values) for values in counts)

    sketch = np.zeros(_COUNT_SKETCH_SIZE)
    partial_sums = []
    for word_idx, hashes in _iter_feature_batches(vocabulary):
        np.add.at(
            sketch,
            assign_hash_ranges(hashes, _COUNT_SKETCH_SIZE),
            toxic_doc_freq[word_idx],
        )
    for word_idx, hashes in _iter_feature_batches(vocabulary):
        mask = sketch[assign_hash_ranges(hashes, _COUNT_SKETCH_SIZE)] >= least_toxic
        partial_sums.append(
            sum_by_hash(
                hashes[mask],
                toxic_doc_freq[word_idx[mask]],
                clean_doc_freq[word_idx[mask]],
            )
        )
    return sum_by_hash(*map(np.concatenate, zip(*partial_sums)))
