import math
import random
import re
import string
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from gleanmill.llm import toxicity
from gleanmill.llm.noisy_or import (
    PRIOR_ODDS,
    LabelLoss,
    SentenceModel,
    fit_sentence_model,
)
from gleanmill.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from gleanmill.llm.words import extend_hash
from tests.llm.corpus import make_documents_df, make_random_text, extract_words
from tests.support import assert_same_rows, executed_plan, collect_rows

# Made-up words used as placeholders for real insults.
INSULTS = ["grumbleworts", "snarfles", "blightnoses"]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def make_post(seed, insult=None):
    sentences = [
        make_random_text(8, seed * 100 + i, vocabulary=600) for i in range(seed % 9 + 2)
    ]
    if insult:
        sentences[seed % len(sentences)] += f" {insult}"
    return ". ".join(sentences) + "."


@cache
def plain_features(word):
    """Hash each alphanumeric part of a word and its 4- to 9-byte n-grams with boundary markers."""
    features = []
    for part in re.findall(r"[^\W_]+", word.lower()) or [""]:
        marked_bytes = np.array(list(f"<{part}>".encode()), dtype=np.uint64)
        features.append(xxhash.xxh3_64_intdigest(part.encode()))
        for size in range(4, min(len(marked_bytes), 9) + 1):
            ngrams = np.lib.stride_tricks.sliding_window_view(marked_bytes, size)
            features += reduce(extend_hash, ngrams.T).tolist()
    return features


def reference_clean_probability(weights, text):
    """Multiply the per-sentence probabilities of being non-toxic, scoring word by word."""
    clean_prob = 1.0
    for sentence in re.split(r"\n|(?<=[.!?]) ", text or ""):
        word_features = map(plain_features, extract_words(sentence))
        word_scores = (
            min(sum(weights.get(feature, 0) for feature in features), 100)
            for features in word_features
        )
        clean_prob /= 1 + PRIOR_ODDS * (1 + sum(map(math.expm1, word_scores)))
    return clean_prob


def get_feature_weights(model):
    return dict(zip(model.features.tolist(), model.weights.tolist()))


@pytest.fixture(scope="module")
def model(spark):
    """Train a model where half the toxic examples are near-duplicates of one otherwise benign text."""
    rng = random.Random(0)
    texts = [
        make_post(seed, rng.choice(INSULTS) if seed < 90 else None)
        for seed in range(500)
    ]
    texts += [
        f"{make_random_text(900, 7, 10**6)} {INSULTS[0]}. w{i}" for i in range(90)
    ]
    labels = [(doc_id, int(not 90 <= doc_id < 500)) for doc_id in range(len(texts))]
    rows = [*enumerate(texts), (1, texts[1]), (None, "no id"), (900, None), (901, "")]
    labels += [(0, 1), (None, 1), (900, 0), (901, None), (999, 1)]
    return train_toxicity_model(
        make_documents_df(spark, rows), make_labels_df(spark, labels)
    )


def test_classifies_unseen_texts(spark, model):
    rows = [
        (doc_id, make_post(doc_id, INSULTS[doc_id % 3] if doc_id % 2 else None))
        for doc_id in range(1000, 1200)
    ]
    scores_df = score_toxicity(
        make_documents_df(spark, [*rows, (0, make_random_text(900, 7, 10**6))]), model
    )
    assert all(
        (row.score >= 0.3) == (row.doc_id % 2 == 1) for row in scores_df.collect()
    )
    assert "Exchange" not in executed_plan(scores_df)


def test_toxic_sentences_are_located_and_combined_by_noisy_or(spark, model):
    text = "Grüße 🙂 w1. W2 SNARFLES, w3!\n\nw4 w5? w6,grumbleworts"
    (row,) = score_toxicity(make_documents_df(spark, [(1, text)]), model).collect()
    toxic_sentences = [
        text[span.start : span.start + span.length] for span in row.sentences
    ]
    assert toxic_sentences == ["W2 SNARFLES, w3!", "w6,grumbleworts"]
    noisy_or = 1 - math.prod(1 - span.score for span in row.sentences)
    assert row.score == pytest.approx(noisy_or, abs=1e-6)


def test_scores_match_reference_noisy_or(spark, model):
    prefixes = [insult[:length] for insult in INSULTS for length in range(3, 12)]
    rows = [
        (doc_id, f"{make_post(doc_id, prefix)}\n{prefix.upper()}, é! w1")
        for doc_id, prefix in enumerate(prefixes)
    ]
    expected = [
        (doc_id, 1 - reference_clean_probability(get_feature_weights(model), text))
        for doc_id, text in rows
    ]
    assert any(0.001 < score < 0.999 for _, score in expected)
    assert_same_rows(
        score_toxicity(make_documents_df(spark, rows), model).drop("sentences"),
        expected,
    )


def test_gradient_matches_finite_differences_of_reference_loss():
    texts = [
        make_post(seed, INSULTS[seed % 2] if seed < 22 else None) for seed in range(50)
    ]
    is_toxic = np.arange(50) < 20
    rng = np.random.default_rng(0)
    sample_weights = rng.uniform(1, 3, 50)
    loss = LabelLoss(pa.array(texts), is_toxic, sample_weights)

    def reference_loss(params):
        weights = dict(zip(loss.features.tolist(), params))
        clean_probs = np.array(
            [reference_clean_probability(weights, text) for text in texts]
        )
        return -sample_weights @ np.log(
            np.where(is_toxic, 1 - clean_probs, clean_probs)
        )

    params = rng.uniform(0.2, 0.5, len(loss.features))
    assert len(params) > 40
    for step in 1e-4 * rng.normal(size=(5, len(params))):
        difference = reference_loss(params + step) - reference_loss(params - step)
        assert 2 * step @ loss.gradient(params) == pytest.approx(difference, rel=1e-4)


def test_learns_every_insult_in_large_vocabulary():
    rng = random.Random(0)
    insults = ["".join(rng.choices(string.ascii_lowercase, k=12)) for _ in range(200)]
    post_insults = insults[:100] * 15 + insults[100:] * 24 + [None] * 3900
    texts = pa.array(
        [make_post(seed, insult) for seed, insult in enumerate(post_insults)]
    )
    fitted_model = fit_sentence_model(
        texts, np.arange(7800) < 3900, np.ones(7800), l1=0.5
    )
    scores = -np.expm1(
        -fitted_model.hazards(pa.array([f"w1 {insult}" for insult in [*insults, "w2"]]))
    )
    assert (scores >= 0.3).tolist() == [True] * 200 + [False]


@pytest.mark.parametrize(
    "bound, n_texts", [({"max_texts": 30}, 30), ({"max_bytes": 450}, 45)]
)
def test_training_sample_is_bounded_and_weighted_to_true_class_ratio(
    spark, monkeypatch, bound, n_texts
):
    def summarize_sample(texts, is_toxic, weights, l1):
        stats = [
            is_toxic.sum(),
            (~is_toxic).sum(),
            weights[is_toxic].sum() / weights.sum(),
        ]
        return SentenceModel(np.arange(3, dtype=np.uint64), np.array(stats))

    monkeypatch.setattr(toxicity, "fit_sentence_model", summarize_sample)
    docs = make_documents_df(
        spark, [(doc_id, f"text {doc_id:05}") for doc_id in range(500)]
    )
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id < 20)) for doc_id in range(500)]
    )
    sample_stats = train_toxicity_model(docs, labels_df, **bound).weights
    assert sample_stats.tolist() == [20, n_texts, pytest.approx(20 / 500)]


def test_learns_short_insult_that_always_cooccurs_with_longer_one():
    insults = [
        f"{INSULTS[seed % 3]} zib" if seed < 150 else None for seed in range(700)
    ]
    texts = pa.array([make_post(seed, insult) for seed, insult in enumerate(insults)])
    fitted_model = fit_sentence_model(texts, np.arange(700) < 150, np.ones(700), l1=0.5)
    insult_score, clean_score = -np.expm1(
        -fitted_model.hazards(pa.array(["w1 zib w2", "w1 w2"]))
    )
    assert insult_score > 0.5 and clean_score < 0.001


def test_handles_edge_case_rows_and_long_texts(spark, model):
    long_text = ". ".join(
        make_random_text(8, seed, vocabulary=600) for seed in range(120_000)
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "?! .\n"),
        (4, long_text),
        (5, f"{long_text} snarfles"),
        (None, "w1"),
    ]
    docs = make_documents_df(spark, [*rows, (2, "")])
    scores = score_toxicity(docs, model).collect()
    assert len(scores) == 7 and all(0 <= row.score <= 1 for row in scores)
    assert [row.doc_id for row in scores if row.sentences] == [5]
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    assert collect_rows(filtered_df, "doc_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
        (None,),
        (2,),
    ]


@pytest.mark.parametrize(
    "labels", [[], [(1, 0), (2, 0)], [(1, 1)], [(1, 1), (2, 0)], [(2, 1)]]
)
def test_insufficient_training_data_drops_no_documents(spark, labels):
    docs = make_documents_df(spark, [(1, "a b"), (2, None)])
    assert (
        drop_toxic(
            docs, train_toxicity_model(docs, make_labels_df(spark, labels))
        ).count()
        == 2
    )


def test_empty_input_returns_no_scores(spark):
    docs = make_documents_df(spark, [])
    assert (
        score_toxicity(
            docs, train_toxicity_model(docs, make_labels_df(spark, []))
        ).collect()
        == []
    )
