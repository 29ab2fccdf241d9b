"""An n-gram language model represented as a weighted automaton with failure arcs.

Each n-gram seen in training is an arc from the state of its prefix. A state with no arc for the
next token backs off along its failure arc, which drops the oldest token from the history. Backoff
ends at the root, which has an arc for every token (Allauzen, Mohri and Roark, ACL 2003).
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from gleanmill.llm.tasks import run_start_mask
from gleanmill.llm.words import extend_hash

# End-of-text token. Its state is also the start state of the next text.
END = 0
ROOT = 0

_LANE_LENGTH = 256
# Heaps' law: vocabulary size grows roughly as the sample size raised to this power.
_HEAPS_EXPONENT = 0.75


def hash_ngrams(
    hashes: np.ndarray, tokens: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the end position and hash key of each n-gram of the given ``length`` in ``tokens``.

    ``tokens`` indexes the word ``hashes`` and must finish with ``END``, which wraps around to
    precede the first text. An n-gram may start at the ``END`` before its text, but no earlier.
    """
    token_hashes = hashes[tokens]
    keys = token_hashes
    is_within_text = np.ones(len(tokens), dtype=bool)
    for lag in range(1, length):
        keys = extend_hash(np.roll(keys, 1), token_hashes)
        if lag < length - 1:
            is_within_text &= np.roll(tokens, lag) != END
    return np.flatnonzero(is_within_text), keys[is_within_text]


class NGrams(NamedTuple):
    """The distinct n-grams of one length, sorted by hash key.

    ``prefix`` and ``suffix`` index the (n-1)-grams without the last and first token, respectively.
    """

    last_token: np.ndarray
    prefix: np.ndarray
    suffix: np.ndarray


def find_ngrams(hashes: np.ndarray, tokens: np.ndarray, order: int) -> list[NGrams]:
    """Return the n-grams of lengths 1 to ``order``. ``tokens`` indexes the sorted ``hashes``."""
    root_indices = np.zeros(len(hashes), dtype=np.int32)
    ngrams = [NGrams(np.arange(len(hashes)), root_indices, root_indices)]
    ngram_ids = tokens
    for length in range(2, order + 1):
        ends, keys = hash_ngrams(hashes, tokens, length)
        by_key = np.argsort(keys)
        ends = ends[by_key]
        is_first = run_start_mask(keys[by_key])
        positions = ends[is_first]
        ngrams.append(
            NGrams(tokens[positions], ngram_ids[positions - 1], ngram_ids[positions])
        )
        ngram_ids = np.zeros(len(tokens), dtype=np.int32)
        ngram_ids[ends] = np.cumsum(is_first) - 1
    return ngrams


class BackoffAutomaton:
    """The states and arcs reachable by a batch of texts, with log10 weights from corpus counts.

    Each history ``h`` uses the lower-order distribution as a prior worth ``t`` pseudo-counts:
    ``P(w | h) = (c(h w) + t * P(w | shorter h)) / (c(h) + t)``. Witten-Bell smoothing (1991) sets
    ``t`` to the number of distinct words after ``h``. Here it is ``prior_weight * c(h) ** 0.75``,
    which grows at a similar rate and avoids a second counting pass over the corpus.
    """

    def __init__(
        self,
        ngrams: Sequence[NGrams],
        counts: Sequence[np.ndarray],
        root_probabilities: np.ndarray,
        prior_weight: float,
    ):
        self._n_tokens = len(root_probabilities)
        self._memory = len(counts) - 1
        arcs = []
        failure_arcs = [(np.array([ROOT], dtype=np.int32), np.zeros(1))]
        n_states = 1
        # Tracked for each (n-1)-gram: its target state and probability, plus its count and prior
        # weight when used as a history.
        target = np.array([ROOT], dtype=np.int32)
        probability = root_probabilities
        history_count = prior = None
        for length, (grams, count) in enumerate(zip(ngrams, counts), 1):
            if length > 1:
                # A hash collision can give an n-gram the wrong count. Cap it so that no arc is
                # created from a history that has no state.
                count = np.minimum(count, history_count[grams.prefix])
                smoothed = count + prior[grams.prefix] * probability[grams.suffix]
                probability = smoothed / (history_count + prior)[grams.prefix]
            has_arc = (count > 0) | (length == 1)
            is_state = (count > 0) & (length <= self._memory)
            is_state &= (length == 1) | (grams.last_token != END)
            history_count = count * is_state
            prior = prior_weight * np.maximum(history_count, 1) ** _HEAPS_EXPONENT

            source = target[grams.prefix[has_arc]]
            target = target[grams.suffix]
            backoff_weights = (prior / (history_count + prior))[is_state]
            failure_arcs.append((target[is_state], np.log10(backoff_weights)))
            target[is_state] = n_states + np.arange(len(backoff_weights))
            n_states += len(backoff_weights)
            keys = self._arc_key(source, grams.last_token[has_arc])
            arcs.append((keys, target[has_arc], np.log10(probability[has_arc])))

        keys, targets, weights = map(np.concatenate, zip(*arcs))
        by_key = np.argsort(keys)
        self._keys = keys[by_key]
        self._targets = targets[by_key]
        self._weights = weights[by_key]
        self._n_arcs = np.bincount(keys // self._n_tokens, minlength=n_states).astype(
            np.int32
        )
        self._last_arcs = np.cumsum(self._n_arcs, dtype=np.int32) - 1
        self._failure_targets, self._failure_weights = map(
            np.concatenate, zip(*failure_arcs)
        )
        if self._n_arcs[ROOT] != self._n_tokens:
            raise ValueError("the root must have exactly one arc for every token")

    def step(
        self, states: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one token per state and return the next states and log10 probabilities."""
        states, weights = states.copy(), np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            state, token = states[pending], tokens[pending]
            keys = self._arc_key(state, token)
            # Root arcs are indexed by token ID, and most other states have only one arc.
            arc = np.where(state == ROOT, token, self._last_arcs[state])
            needs_search = (self._n_arcs[state] > 1) & (state != ROOT)
            arc[needs_search] = (
                np.searchsorted(self._keys, keys[needs_search], side="right") - 1
            )
            has_arc = self._keys[arc] == keys
            matched = pending[has_arc]
            pending = pending[~has_arc]
            weights[matched] += self._weights[arc[has_arc]]
            states[matched] = self._targets[arc[has_arc]]
            weights[pending] += self._failure_weights[states[pending]]
            states[pending] = self._failure_targets[states[pending]]
        return states, weights

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token, scored left to right from the start state.

        Tokens are split into fixed-size chunks (lanes) that are scored in lockstep, regardless of
        text length. A state depends only on the last ``order - 1`` tokens, so overlapping the
        chunks by that many tokens gives exactly the same states as a sequential traversal.
        """
        padded = np.pad(
            tokens, (self._memory, -len(tokens) % _LANE_LENGTH), constant_values=END
        )
        starts = np.arange(0, len(tokens), _LANE_LENGTH)
        states = np.full(len(starts), ROOT)
        weights = np.empty((len(starts), self._memory + _LANE_LENGTH))
        for offset in range(weights.shape[1]):
            states, weights[:, offset] = self.step(states, padded[starts + offset])
        return weights[:, self._memory :].ravel()[: len(tokens)]

    def _arc_key(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        return states.astype(np.int64) * self._n_tokens + tokens
