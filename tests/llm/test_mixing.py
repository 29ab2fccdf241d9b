import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from gleanmill.llm.mixing import apply_mixture, plan_mixture
from gleanmill.llm.prefix_sums import with_prefix_sum
from tests.llm.corpus import make_documents_df, make_random_text, extract_words
from tests.support import assert_same_rows, executed_plan, collect_rows


def water_filling(sizes, weight_cycle, max_epochs):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: weight_cycle[rank % len(weight_cycle)]
        for rank, source in enumerate(sources)
    }
    capped_targets = {}
    while True:
        level = Fraction(
            sum(sizes.values()) - sum(capped_targets.values()), sum(weights.values())
        )
        over_cap = [
            source
            for source in weights
            if level * weights[source] > max_epochs * sizes[source]
        ]
        if not over_cap:
            return capped_targets | {
                source: level * weight for source, weight in weights.items()
            }
        for source in over_cap:
            capped_targets[source] = max_epochs * sizes[source]
            del weights[source]


@pytest.mark.usefixtures("as_if_large")
def test_each_source_gets_exactly_its_budget(spark):
    rng = random.Random(0)
    doc_counts = {
        "b": 300,
        "B": 2,
        "a10": 60,
        "a2": 25,
        "é": 40,
        "～": 9,
        "😀": 30,
        "": 5,
        None: 50,
    }
    rows = [(None, "only empty"), (" \t", "b"), (make_random_text(200_000, 1), "b")]
    rows += [
        (make_random_text(rng.randrange(400), n), name)
        for name in doc_counts
        for n in range(doc_counts[name])
    ]
    rows = [(doc_id, text, source) for doc_id, (text, source) in enumerate(rows)]
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(extract_words(text))
    targets = water_filling(sizes, (5, 2, 1), 3)

    docs = make_documents_df(spark, rows)
    plan = plan_mixture(docs, (5, 2, 1))
    plan_rows = sorted(plan.collect())
    sampled_words, n_truncated = Counter(), Counter()
    for row, (doc_id, text, source) in zip(plan_rows, rows, strict=True):
        assert (row.doc_id, row.size, row.source_size) == (
            doc_id,
            len(extract_words(text)),
            sizes[source],
        )
        assert row.target == pytest.approx(float(targets[source]), rel=1e-14)
        assert 0 <= row.taken <= 3 * row.size
        sampled_words[source] += row.taken
        n_truncated[source] += row.taken % max(row.size, 1) > 0
    assert sampled_words == {
        name: int(target + Fraction(1, 2)) for name, target in targets.items()
    }
    assert max(n_truncated.values()) == 1
    assert_same_rows(plan_mixture(docs.repartition(7), (5, 2, 1)), plan_rows)

    mixture = apply_mixture(docs, plan)
    mixed_words = Counter()
    assert mixture.dtypes == docs.dtypes
    for doc_id, text in collect_rows(mixture, "doc_id", "text"):
        assert rows[doc_id][1].startswith(text)
        mixed_words[doc_id] += len(extract_words(text))
    assert mixed_words == Counter({row.doc_id: row.taken for row in plan_rows})
    assert not any(
        name in executed_plan(mixture) for name in ("Python", "Pandas", "Arrow")
    )


def test_redistributes_excess_budget_from_capped_sources(spark):
    sizes = {"a": 1, "b": 10, "c": 89}
    docs = make_documents_df(
        spark, [(size, make_random_text(size, 0), name) for name, size in sizes.items()]
    )
    plan = plan_mixture(docs, (5, 2, 1)).select("source", "target", "taken")
    assert_same_rows(plan, [("a", 3.0, 3), ("b", 30.0, 30), ("c", 67.0, 67)])
    capped_plan = plan_mixture(docs, (1,), share=9, max_epochs=2).select(
        "source", "taken"
    )
    assert_same_rows(capped_plan, [("a", 2), ("b", 20), ("c", 178)])


def test_named_weights_with_duplicate_rows_and_null_ids(spark):
    rows = [
        (1, " a\nb  c ", "x"),
        (1, " a\nb  c ", "x"),
        (None, "d e", None),
        (2, "f g", "unlisted"),
    ]
    docs = make_documents_df(spark, rows)
    mixture = apply_mixture(docs, plan_mixture(docs, {"x": 8, None: 2, "absent": 5}))
    expected = [(1, " a\nb  c "), (1, " a\nb  c "), (1, " a\nb"), (None, "d e")]
    assert_same_rows(mixture.select("doc_id", "text"), expected)


def test_empty_input_returns_empty_mixture(spark):
    docs = make_documents_df(spark, [])
    plan = plan_mixture(docs, (5, 2, 1))
    assert plan.collect() == apply_mixture(docs, plan).collect() == []


@pytest.mark.usefixtures("as_if_large")
def test_prefix_sums_span_partitions_of_large_group(spark):
    numbers = spark.range(3000).withColumn("kind", F.when(F.col("id") >= 2500, "late"))
    prefix_sums = with_prefix_sum(numbers, "before", F.col("id"), ["kind"], ["id"])
    assert len(prefix_sums.inputFiles()) == 8
    expected = [(n, sum(range(0 if n < 2500 else 2500, n))) for n in range(3000)]
    assert_same_rows(prefix_sums.select("id", "before"), expected)
