"""Tests for the corpus jobs and pipeline against the sample tables."""

import os
import subprocess
import sys
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from gleanmill.llm import jobs
from gleanmill.llm.tables import read_corpus_table
from gleanmill.plans import get_sql_statement
from gleanmill.scratch import materialize
from tests.llm import test_language_model
from tests.llm.corpus import (
    compute_cosine_matrix,
    make_documents_df,
    make_random_text,
    extract_words,
)
from tests.plans.test_recovery import simulate_executor_loss
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    get_sample_data_dir,
)


@pytest.mark.parametrize(
    "job",
    [
        jobs.group_similar_documents,
        jobs.archive_pages,
        jobs.group_similar_embeddings,
        jobs.remove_repeated_passages,
        jobs.search_for_benchmark_items,
    ],
)
def test_job_result_matches_reference_sql(spark, job):
    data_dir = get_sample_data_dir("sf0.01")
    assert_matches_sql(job(spark, data_dir), get_sql_statement(job), data_dir)


@pytest.mark.parametrize("job", jobs.CORPUS_JOBS)
def test_job_result_survives_executor_loss(spark, job):
    result = job(spark, get_sample_data_dir("sf0.001"))
    expected = result.collect()
    simulate_executor_loss(spark)
    assert expected
    assert_same_rows(result, expected)


def test_jobs_run_without_package_installed_on_executors(tmp_path):
    script = f"""if True:
        import sys
        sys.path.insert(0, {str(Path(corpus_pipeline.__file__).parent)!r})
        import corpus_pipeline
        from gleanmill.llm.jobs import CORPUS_JOBS
        from gleanmill.session import build_session
        spark = build_session("elsewhere", "local[4]", {{"spark.sql.shuffle.partitions": "4"}})
        for job in (*CORPUS_JOBS, corpus_pipeline.run):
            assert job(spark, {get_sample_data_dir("sf0.001")!r}).collect()"""
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    subprocess.run(
        [sys.executable, "-c", script], cwd=tmp_path, env=environment, check=True
    )


def read_sample_rows(spark, table, *columns):
    return collect_rows(
        read_corpus_table(spark, get_sample_data_dir("sf0.01"), table), *columns
    )


def assign_fold(doc_id, n_folds):
    return zlib.crc32(b"%d" % doc_id) % n_folds


@pytest.fixture(scope="module")
def tokens_by_id(spark):
    model_path = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    encode = sentencepiece.SentencePieceProcessor(model_path).encode
    return {
        doc_id: encode(text)
        for doc_id, text in read_sample_rows(spark, "documents", "doc_id", "text")
    }


def test_token_counts_match_tokenizer(spark, tokens_by_id):
    counts = jobs.count_document_tokens(spark, get_sample_data_dir("sf0.01"))
    assert [dtype for _, dtype in counts.dtypes] == ["bigint"] * 3 + ["boolean"]
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(tokens_by_id[doc_id]),
            len(tokens_by_id[doc_id]) > 4096,
        )
        for doc_id, text in read_sample_rows(spark, "documents", "doc_id", "text")
    ]
    assert_same_rows(counts, expected)


def test_documents_can_be_reconstructed_from_token_batches(spark, tokens_by_id):
    chunks = defaultdict(list)
    for batch in jobs.pack_token_batches(
        spark, get_sample_data_dir("sf0.01")
    ).collect():
        (width,) = set(map(len, batch.rows))
        assert width <= 2048 and width * len(batch.rows) <= 32_768
        for row, (doc_id, start, n_tokens) in zip(
            batch.rows, batch.sequences, strict=True
        ):
            assert set(row[n_tokens:]) <= {-1}
            chunks[doc_id].append((start, row[:n_tokens]))
    reconstructed = {
        key: sum((chunk for _, chunk in sorted(chunks[key])), [])
        for key in tokens_by_id
    }
    assert reconstructed == tokens_by_id


def test_likelihoods_match_reference_model_trained_on_four_of_five_folds(spark):
    rows = read_sample_rows(spark, "documents", "doc_id", "text")
    expected = test_language_model.score_brute_force(
        rows, 3, 3.0, lambda doc_id: assign_fold(doc_id, 5) != 1
    )
    scores = jobs.score_document_likelihood(spark, get_sample_data_dir("sf0.01"))
    assert [dtype for _, dtype in scores.dtypes[1:]] == ["boolean"] + ["bigint"] * 3 + [
        "double"
    ] * 2
    assert_same_rows(
        scores, [(doc_id, not is_train, *rest) for doc_id, is_train, *rest in expected]
    )


def test_source_mixture_matches_reference_targets(spark):
    rows = read_sample_rows(spark, "documents", "doc_id", "text", "source")
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(extract_words(text))
    weights = {source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted(sizes))}
    targets, remaining = {}, sizes.total()
    for source in sorted(sizes, key=lambda source: sizes[source] / weights[source]):
        targets[source] = min(
            remaining * weights[source] / sum(weights.values()), 3.0 * sizes[source]
        )
        remaining -= targets[source]
        del weights[source]
    plan = jobs.plan_source_mixture(spark, get_sample_data_dir("sf0.01"))
    assert_same_rows(
        plan.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            F.col("taken") <= 3 * F.col("size"),
        ),
        [
            (doc_id, len(extract_words(text)), sizes[src], targets[src], True)
            for doc_id, text, src in rows
        ],
    )
    assert dict(collect_rows(plan.groupBy("source").sum("taken"))) == pytest.approx(
        targets, abs=0.5
    )


def test_nearest_embeddings_meet_recall_threshold_for_sampled_queries(spark):
    embeddings = read_corpus_table(spark, get_sample_data_dir("sf0.1"), "embeddings")
    ids, vectors = map(
        np.array, zip(*collect_rows(embeddings.sort("vec_id"), "vec_id", "embedding"))
    )
    cosines = compute_cosine_matrix(vectors) - 3 * np.eye(len(ids))
    expected = {
        (query_id, neighbour_id)
        for query_id, row in zip(ids, cosines)
        for neighbour_id in (
            ids[np.argsort(-row, kind="stable")[:5]] if query_id % 50 == 0 else ()
        )
    }
    neighbours = jobs.find_nearest_embeddings(spark, get_sample_data_dir("sf0.1"))
    actual = collect_rows(neighbours, "query_id", "vec_id")
    assert len(actual) == len(expected) and len(expected & set(actual)) >= 0.93 * len(
        expected
    )


def test_language_model_outperforms_unigram_baseline_on_held_out_texts(spark):
    scores = jobs.score_document_likelihood(
        spark, get_sample_data_dir("sf0.01")
    ).filter("held_out")
    score, base_score, n_tokens = scores.agg(
        *map(F.sum, ["score", "base_score", "n_tokens"])
    ).first()
    assert base_score / n_tokens < -4 and score / n_tokens > -3.35


def test_toxicity_is_accurate_on_held_out_labels(spark):
    data_dir = get_sample_data_dir("sf0.1")
    scores = materialize(jobs.score_document_toxicity(spark, data_dir))
    assert [dtype for _, dtype in scores.dtypes[:4]] == [
        "bigint",
        "boolean",
        "double",
        "int",
    ]
    for doc_id, held_out, score, predicted, _ in scores.collect():
        assert (held_out, predicted) == (assign_fold(doc_id, 4) == 2, score >= 0.3)
    labelled = scores.filter("held_out").join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    confusion_matrix = Counter(collect_rows(labelled, "toxic", "predicted"))
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        >= 0.85
    )
    assert (
        confusion_matrix[0, 1] / (confusion_matrix[0, 1] + confusion_matrix[0, 0])
        <= 0.01
    )


def test_each_pipeline_stage_transforms_its_input(spark):
    data_dir = get_sample_data_dir("sf0.01")
    tables = [read_corpus_table(spark, data_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        tables.append(materialize(stage(spark, tables[-1], data_dir)))
    raw, filtered, deduplicated, mixed, batches = tables
    assert raw.dtypes == filtered.dtypes == deduplicated.dtypes == mixed.dtypes
    ids = [set(collect_rows(table, "doc_id")) for table in tables]
    assert ids[0] > ids[1] > ids[2] > ids[3] == ids[4]
    assert deduplicated.count() == deduplicated.select("text").distinct().count()

    n_words = [
        sum(len(extract_words(row.text)) for row in df.collect())
        for df in (deduplicated, mixed)
    ]
    assert n_words[1] == pytest.approx(n_words[0], abs=10)
    assert batches.agg(F.sum("n_tokens")).first()[0] == n_words[1]
    assert_same_rows(corpus_pipeline.run(spark, data_dir), batches)


@pytest.mark.parametrize(
    "rows, words_per_id",
    [
        ([], {}),
        (
            [
                (1, None),
                (2, ""),
                (3, "a b"),
                (3, "a b"),
                (4, "A b"),
                (None, "c"),
                (5, make_random_text(99_000, 1)),
            ],
            {3: 2, None: 1, 5: 99_000},
        ),
    ],
    ids=["empty", "odd"],
)
def test_pipeline_handles_empty_and_edge_case_tables(
    spark, tmp_path, rows, words_per_id
):
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame(
        [(1, None), (None, 1), (3, 0)], "doc_id long, toxic int"
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    batches = corpus_pipeline.run(spark, str(tmp_path))
    assert dict(collect_rows(batches.groupBy("doc_id").sum("n_tokens"))) == words_per_id


@pytest.mark.parametrize(
    "name, ids",
    [
        ("toxicity", [1, 2, 3, 3, 4, None, 5]),
        ("near_duplicates", [1, 2, 3, None, 5]),
        ("mixing", [3, 3, 4, None, 5]),
        ("packing", [1, 2, 3, 3, 4, None, *[5] * 25]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, name, ids):
    rows = [(1, None), (2, ""), (3, "a b"), (3, "a b"), (4, "A b"), (None, "c")]
    docs = make_documents_df(spark, [*rows, (5, make_random_text(50_000, 1))])
    labels = spark.createDataFrame(
        [(1, None), (None, 1), (3, 0)], "doc_id long, toxic int"
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path))
    assert name == "packing" or result.dtypes == docs.dtypes
    assert_same_rows(result.select("doc_id"), [(doc_id,) for doc_id in ids])
