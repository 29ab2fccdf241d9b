import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gleanmill.llm import automaton, language_model
from gleanmill.llm.automaton import (
    END,
    ROOT,
    BackoffAutomaton,
    find_ngrams,
    hash_ngrams,
)
from gleanmill.llm.language_model import count_ngrams, score_texts, score_with_counts
from gleanmill.llm.varints import pack, pack_sorted, unpack, unpack_sorted
from tests.llm.corpus import make_documents_df, make_random_text, extract_words
from tests.support import assert_same_rows


def is_training():
    return F.col("doc_id") % 3 != 0


def score_brute_force(
    rows, order, prior_weight, is_training_id=lambda doc_id: doc_id % 3 != 0
):
    """Yield reference scores by interpolating all n-gram orders per token, without an automaton."""

    def iter_token_ngrams(text):
        tokens = [None, *extract_words(text), None]
        for end in range(2, len(tokens) + 1):
            yield [tuple(tokens[end - n : end]) for n in range(1, min(order, end) + 1)]

    rows = [
        (doc_id, doc_id is not None and is_training_id(doc_id), text)
        for doc_id, text in rows
    ]
    train_texts = [text for _, is_train, text in rows if is_train]
    counts = Counter(
        ngram
        for text in train_texts
        for ngrams in iter_token_ngrams(text)
        for ngram in ngrams
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    total = sum(unigram_counts)
    for doc_id, is_train, text in rows:
        n_tokens = 0
        n_known = 0
        base_score = 0.0
        score = 0.0
        for unigram, *higher_order_ngrams in iter_token_ngrams(text):
            p = (counts[unigram] + 0.5) / (total + 0.5 * (len(unigram_counts) + 1))
            n_tokens = n_tokens + 1
            n_known = n_known + (unigram in counts)
            base_score += math.log10(p)
            for ngram in higher_order_ngrams:
                if context_count := counts[ngram[:-1]]:
                    prior = prior_weight * context_count**0.75
                    p = (counts[ngram] + prior * p) / (context_count + prior)
            score += math.log10(p)
        yield doc_id, is_train, n_tokens, n_known, total, base_score, score


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_match_brute_force_interpolation(spark, order):
    rng = random.Random(order)
    texts = [
        make_random_text(rng.randrange(400), seed, rng.choice([3, 30, 900]))
        for seed in range(90)
    ]
    texts += [None, "", " \n", "W1 É é\x0bw2", "</s> <s>", None, "unseen words only"]
    rows = [*enumerate(texts), (1, texts[1]), (None, "w1 w2 w0")]
    scores = score_texts(
        make_documents_df(spark, rows), is_training(), order, 2.0, block_bytes=5000
    )
    assert_same_rows(scores, list(score_brute_force(rows, order, 2.0)))


def test_long_texts_are_fully_scored_across_shards(spark):
    rows = [
        (1, make_random_text(700_000, 1, 20)),
        (3, make_random_text(400_000, 2, 25)),
        (4, ""),
    ]
    scores = score_texts(make_documents_df(spark, rows), is_training(), 2, 500.0)
    assert_same_rows(scores, list(score_brute_force(rows, 2, 500.0)))


def test_distinguishes_bigrams_with_same_hash_prefix(spark):
    rows = [(1, "a4000 cat"), (3, "u9356 dog one two three four five six")]
    scores = score_texts(make_documents_df(spark, rows), is_training(), block_bytes=5)
    assert_same_rows(scores, list(score_brute_force(rows, 3, 3.0)))


def test_scoring_terminates_despite_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(
        automaton, "extend_hash", lambda a, b: (3 * a + b) % 61 << np.uint64(58)
    )
    rows = [(doc_id, make_random_text(12, doc_id, 300)) for doc_id in range(60)]
    scores = score_texts(
        make_documents_df(spark, rows), is_training(), block_bytes=100
    ).collect()
    assert len(scores) == 60 and all(-math.inf < row.score < 0 for row in scores)


def test_handles_empty_training_set_and_empty_input(spark):
    scores = score_texts(
        make_documents_df(spark, [(3, "a b"), (6, None)]), is_training()
    )
    assert_same_rows(
        scores, [(3, False, 3, 0, 0, 0.0, 0.0), (6, False, 1, 0, 0, 0.0, 0.0)]
    )
    assert score_texts(make_documents_df(spark, []), is_training()).collect() == []


def test_scores_from_saved_counts_match_held_out_scores(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(language_model, "_TOKENS_PER_SHARD", 50)
    texts = [make_random_text(seed * 5, seed, 40) for seed in range(45)] + [
        None,
        None,
        "",
        "new words",
    ]
    rows = [*enumerate(texts), (3, texts[3]), (4, texts[4]), (None, "w1 w2")]
    docs = make_documents_df(spark, rows)
    count_ngrams(docs.filter(is_training()), block_bytes=3000).write.parquet(
        f"{tmp_path}/counts"
    )

    held_out_docs = docs.filter(~is_training().eqNullSafe(True))
    scores = score_with_counts(
        held_out_docs, spark.read.parquet(f"{tmp_path}/counts"), 2.0, 3000
    )
    assert_same_rows(
        scores, [row for row in score_brute_force(rows, 3, 2.0) if not row[1]]
    )


def test_empty_counts_treat_all_tokens_as_out_of_vocabulary(spark):
    counts = count_ngrams(make_documents_df(spark, []))
    scores = score_with_counts(make_documents_df(spark, [(1, "a b")]), counts)
    assert_same_rows(scores, [(1, False, 3, 0, 0, 0.0, 0.0)])


def test_transition_probabilities_sum_to_one_for_every_state():
    vocab_size = 6
    tokens = np.append(np.random.default_rng(0).integers(vocab_size - 1, size=80), END)
    hashes = np.arange(vocab_size, dtype=np.uint64)
    ngrams = find_ngrams(hashes, tokens, 3)
    counts = [np.bincount(tokens, minlength=vocab_size)]
    counts += [
        np.unique_counts(hash_ngrams(hashes, tokens, n)[1]).counts for n in (2, 3)
    ]
    model = BackoffAutomaton(
        ngrams, counts, (counts[0] + 1) / (len(tokens) + vocab_size), 1.5
    )

    states = {ROOT}
    for _ in range(3):
        for state in list(states):
            next_states, log_probs = model.step(
                np.full(vocab_size, state), np.arange(vocab_size)
            )
            assert (10**log_probs).sum() == pytest.approx(1)
            states |= set(next_states)
    assert len(states) > 20


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.lists(st.integers(0, 2**64 - 1), min_size=1).map(sorted), min_size=2)
)
def test_varint_lists_round_trip_after_slicing(lists):
    numbers = np.array(sum(lists, []), dtype=np.uint64)
    lengths = np.array(list(map(len, lists)))
    for encode, decode in [(pack, unpack), (pack_sorted, unpack_sorted)]:
        decoded = [array.tolist() for array in decode(encode(numbers, lengths)[1:])]
        assert decoded == [sum(lists[1:], []), lengths[1:].tolist()]
