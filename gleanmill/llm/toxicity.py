"""Toxicity detection by multiple-instance learning: train on labelled texts, score sentences."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanmill.functions.columns import quoted
from gleanmill.llm.noisy_or import SentenceModel, fit_sentence_model, split_sentences
from gleanmill.llm.sampling import sample_by_hash
from gleanmill.llm.tasks import (
    Batches,
    as_lists,
    map_batches,
    list_parent_indices,
    chunk_by_text_bytes,
)
from gleanmill.llm.words import sanitize_text
from gleanmill.scratch import materialize, release

_TOXICITY_SCHEMA = (
    "score double, sentences array<struct<start: long, length: int, score: double>>"
)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_texts: int = 4000,
    max_bytes: int = 10_000_000,
    l1: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> SentenceModel:
    """Fit a sentence model to the labelled texts, where a positive label means toxic.

    Training uses a deterministic stratified sample of distinct full texts, capped at ``max_texts``
    and ``max_bytes`` per class and reweighted to the original class proportions. Null labels and
    ids are ignored, and a text with conflicting labels is treated as toxic. If either class has no
    examples, the model flags nothing as toxic. Other columns are ignored regardless of their names.
    """
    texts = docs.select(
        quoted(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    texts = texts.withColumn("draw", F.xxhash64("text"))
    doc_labels = labels.groupBy(quoted(id_col).alias("id")).agg(
        F.max(quoted(label_col).cast("int") > 0).alias("is_toxic")
    )
    examples = materialize(
        texts.select("id", "draw", F.octet_length("text").alias("n_bytes"))
        .join(doc_labels.dropna(), "id")
        .groupBy("draw", "n_bytes")
        .agg(F.max("is_toxic").alias("is_toxic"))
    )
    sample = _sample_per_class(examples, max_texts, max_bytes)
    release(examples)

    def fit(batches: Batches) -> Iterator[list]:
        if all_batches := list(batches):
            rows = pa.concat_batches(all_batches).sort_by("draw")
            is_toxic, weights = (
                np.asarray(rows[name]) for name in ("is_toxic", "weight")
            )
            model = fit_sentence_model(
                rows["text"], is_toxic, weights / weights.min(), l1
            )
            yield [model.features.view(np.int64), model.weights]

    sample_df = F.broadcast(docs.sparkSession.createDataFrame(sample))
    training_df = texts.join(sample_df, "draw").dropDuplicates(["draw"]).repartition(1)
    fitted = map_batches(training_df, fit, "feature long, weight double").toArrow()
    return SentenceModel(
        fitted["feature"].to_numpy().view(np.uint64), fitted["weight"].to_numpy()
    )


def score_toxicity(
    docs: DataFrame,
    model: SentenceModel,
    threshold: float = 0.3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Score each full text and locate its toxic sentences, without a shuffle.

    Returns one row per input row, including duplicate and null ids: the id, the noisy-or ``score``
    and the flagged ``sentences``, each with its ``start`` (zero-based character offset), ``length``
    and ``score``. A text that meets ``threshold`` lists the sentences that also meet it, or its
    highest-scoring sentence if none does. Null and empty texts score close to 0. Empty input
    produces an empty result. Other columns are ignored regardless of their names.
    """
    toxicity = _toxicity_column(sanitize_text(text_col), model, threshold)
    scored = docs.select(quoted(id_col).alias("id"), toxicity.alias("assessment"))
    return scored.select(F.col("id").alias(id_col), "assessment.*")


def drop_toxic(
    docs: DataFrame,
    model: SentenceModel,
    threshold: float = 0.3,
    text_col: str = "text",
) -> DataFrame:
    """Keep the rows whose text scores below ``threshold``, including null and empty texts.

    All columns and duplicate rows are preserved. Empty input produces an empty result.
    """
    return docs.filter(
        _toxicity_column(sanitize_text(text_col), model, threshold)["score"] < threshold
    )


def _sample_per_class(examples: DataFrame, max_texts: int, max_bytes: int) -> pa.Table:
    """Sample each class in hash order, within the ``max_texts`` and ``max_bytes`` limits."""
    sample = []
    for is_toxic, n_examples in examples.groupBy("is_toxic").count().collect():
        class_examples = examples.filter(F.col("is_toxic") == is_toxic)
        text_hashes, remaining_bytes = [], max_bytes
        for example in sample_by_hash(
            class_examples, F.col("draw"), max_texts, n_examples
        ).collect():
            if example.n_bytes <= remaining_bytes:
                text_hashes.append(example.draw)
                remaining_bytes -= example.n_bytes
        weight = n_examples / max(len(text_hashes), 1)
        sample += [
            {"draw": text_hash, "is_toxic": is_toxic, "weight": weight}
            for text_hash in text_hashes
        ]
    schema = pa.schema(
        {"draw": pa.int64(), "is_toxic": pa.bool_(), "weight": pa.float64()}
    )
    return pa.Table.from_pylist(sample, schema)


def _toxicity_column(text: Column, model: SentenceModel, threshold: float) -> Column:
    @F.arrow_udf(f"struct<{_TOXICITY_SCHEMA}>")
    def score_texts(texts: pa.Array) -> pa.Array:
        chunks = chunk_by_text_bytes([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [_score_text_batch(chunk["text"], model, threshold) for chunk in chunks]
        )

    return score_texts(text)


def _score_text_batch(
    texts: pa.Array, model: SentenceModel, threshold: float
) -> pa.StructArray:
    sentences = split_sentences(texts)
    text_indices = list_parent_indices(sentences.per_text)
    offsets = np.cumsum(sentences.per_text)
    offsets -= sentences.per_text
    hazards = model.hazards(sentences.texts)
    text_scores = -np.expm1(-np.add.reduceat(hazards, offsets))
    sentence_scores = -np.expm1(-hazards)

    cutoffs = np.minimum(np.maximum.reduceat(sentence_scores, offsets), threshold)
    is_flagged = (text_scores >= threshold)[text_indices] & (
        sentence_scores >= cutoffs[text_indices]
    )
    lengths = pc.utf8_length(sentences.texts).to_numpy().astype(np.int32)
    starts = np.cumsum(lengths + 1) - (lengths + 1)
    starts -= starts[offsets][text_indices]
    spans = pa.StructArray.from_arrays(
        [starts[is_flagged], lengths[is_flagged], sentence_scores[is_flagged]],
        ["start", "length", "score"],
    )
    spans_per_text = as_lists(
        spans, np.bincount(text_indices[is_flagged], minlength=len(texts))
    )
    return pa.StructArray.from_arrays(
        [text_scores, spans_per_text], ["score", "sentences"]
    )
