import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from gleanmill.llm import suffixes
from gleanmill.llm.substrings import find_repeats, find_maximal_repeats, remove_repeats
from gleanmill.llm.suffix_tree import SuffixTree
from gleanmill.llm.suffixes import find_candidate_suffixes
from gleanmill.llm.words import normalize_whitespace
from gleanmill.scratch import materialize
from tests.llm.corpus import (
    make_large_documents_df,
    make_documents_df,
    extract_cased_words,
    make_random_text,
)
from tests.support import assert_same_rows, row_group_sizes, collect_rows


def run_deduplication(spark, rows, min_words=50, **options):
    docs = make_documents_df(spark, rows)
    deduplicated_df = remove_repeats(docs, find_repeats(docs, min_words, **options))
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", normalize_whitespace(F.col("text"))
    )


def sliding_windows(words, width):
    return enumerate(zip(*(words[offset:] for offset in range(width))))


def brute_force_deduplicate(rows, min_words=50):
    """Remove words covered by a window that also occurs in a document with a lower ID."""
    rows, first_doc_by_window = [
        (doc_id, extract_cased_words(text)) for doc_id, text in rows
    ], {}
    for doc_id, words in sorted(row for row in rows if row[0] is not None):
        for _, window in sliding_windows(words, min_words):
            first_doc_by_window.setdefault(window, doc_id)
    for doc_id, words in rows:
        keep_mask = np.ones(len(words), dtype=bool)
        for start, window in sliding_windows(words, min_words):
            keep_mask[start : start + min_words] &= (
                doc_id is None or first_doc_by_window[window] == doc_id
            )
        kept_words = [word for word, is_kept in zip(words, keep_mask) if is_kept]
        yield doc_id, len(words), len(words) - len(kept_words), " ".join(kept_words)


def reference_maximal_repeats(rows, min_words):
    """Find maximal repeats by enumerating every word span with its adjacent words."""
    occurrences_by_text = defaultdict(list)
    for doc_id, text in rows:
        words = [object(), *extract_cased_words(text), object()]
        for start in range(1, len(words)):
            for end in range(start + min_words, len(words)):
                occurrences_by_text[" ".join(words[start:end])].append(
                    (doc_id, words[start - 1], words[end])
                )
    for text, occurrences in occurrences_by_text.items():
        doc_ids, prev_words, next_words = zip(*occurrences)
        if len(set(prev_words)) > 1 and len(set(next_words)) > 1:
            yield text, text.count(" ") + 1, len(doc_ids), min(doc_ids)


def make_overlapping_docs(seed):
    """Generate small-vocabulary documents with shared substrings and shuffled IDs."""
    rng, texts = random.Random(seed), []
    for _ in range(70):
        words = []
        for _ in range(rng.randrange(4)):
            words += rng.choices(["a", "A", "a\x01", "ab", "é"], k=rng.randrange(7))
            words += rng.choice(texts or [[]])[rng.randrange(3) :][: rng.randrange(25)]
        texts.append(words)
    texts += [texts[30]] * 35
    return [
        (doc_id, " ".join(words))
        for doc_id, words in zip(rng.sample(range(-9, 200), 105), texts)
    ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "min_words, group_bytes", [(1, 10**6), (3, 10**6), (5, 300), (9, 150)]
)
def test_deduplication_matches_brute_force(spark, monkeypatch, min_words, group_bytes):
    monkeypatch.setattr(suffixes, "_WINDOWS_PER_SHARD", 500)
    rows = make_overlapping_docs(min_words)
    deduplicated_df = run_deduplication(spark, rows, min_words, group_bytes=group_bytes)
    assert_same_rows(deduplicated_df, list(brute_force_deduplicate(rows, min_words)))


def test_fingerprint_collisions_do_not_affect_results(spark, monkeypatch):
    def compute_weak_hashes(hashes, width):
        return hashes[: len(hashes) - width + 1] % 40 + hashes[width - 1 :] % 9

    monkeypatch.setattr(suffixes, "_rolling_hashes", compute_weak_hashes)
    rows = make_overlapping_docs(1) + [
        (300 + i, make_random_text(30, i % 20, 300)) for i in range(25)
    ]
    assert_same_rows(
        run_deduplication(spark, rows, 6), list(brute_force_deduplicate(rows, 6))
    )


@pytest.mark.parametrize("group_bytes", [10**6, 400])
def test_maximal_repeats_match_brute_force(spark, group_bytes):
    rows = make_overlapping_docs(2)
    repeats_df = find_maximal_repeats(
        make_documents_df(spark, [*rows, (None, rows[30][1])]), 4, group_bytes
    )
    assert_same_rows(repeats_df, list(reference_maximal_repeats(rows, 4)))


def test_prefix_groups_fit_size_limit_and_source_is_lowest_doc_id(spark):
    base_words = make_random_text(150, 1).split()
    rng = random.Random(0)
    variants = [
        f"{' '.join(base_words[:n])} {make_random_text(n % 3, n)}"
        for n in range(5, 150)
    ]
    rows = list(zip(rng.sample(range(1000), 290), variants * 2))
    docs = make_documents_df(spark, rows)

    texts_df = docs.selectExpr("doc_id AS id", "0L AS fingerprint", "text")
    tree = SuffixTree(
        find_candidate_suffixes(texts_df, 10, 20_000, in_relay=True),
        10,
        group_bytes=15_000,
    )
    sizes = [
        size for _, size in collect_rows(tree.groups().groupBy("prefix").sum("n_bytes"))
    ]
    assert sum(sizes) > 50_000 and max(sizes) <= 15_000

    repeats_df = find_repeats(docs, 10, group_bytes=15_000)
    text_by_id = dict(rows)
    for doc_id, start, n_words, source_id in collect_rows(
        repeats_df, "doc_id", "start", "n_words", "source_id"
    ):
        passage = " ".join(text_by_id[doc_id].split()[start : start + n_words])
        assert (
            doc_id
            > source_id
            == min(other_id for other_id, text in rows if f" {passage} " in f" {text} ")
        )
    deduplicated_df = remove_repeats(docs, repeats_df)
    assert_same_rows(
        deduplicated_df.select("doc_id", "n_words", "n_removed", F.trim("text")),
        list(brute_force_deduplicate(rows, 10)),
    )


def test_long_and_repetitive_texts_are_compared_without_truncation(spark):
    long_text = make_random_text(300_000, 1)
    suffix = make_random_text(50, 2)
    rows = [
        (1, f"{long_text} {suffix}"),
        (2, f"x {suffix} y"),
        (3, long_text),
        (4, "ha " * 100_000),
    ]
    rows += [(5, "ha " * 60), (6, "ha " * 49), (7, suffix.partition(" ")[2])]
    assert_same_rows(
        run_deduplication(spark, rows).select("doc_id", "n_removed"),
        [(1, 0), (2, 50), (3, 300_000), (4, 0), (5, 60), (6, 0), (7, 0)],
    )


def test_batch_and_row_group_sizes_are_bounded_for_large_partitions(spark, monkeypatch):
    sizes, original_ask = [], suffixes._ask

    def materialize_and_record_sizes(df):
        materialized_df = materialize(df)
        sizes.extend(row_group_sizes(materialized_df))
        return materialized_df

    def ask_with_size_check(min_words, n_shards, pass_index, batches):
        for batch in batches:
            assert batch.nbytes < 24_000_000
            yield from original_ask(min_words, n_shards, pass_index, [batch])

    monkeypatch.setattr(suffixes, "materialize", materialize_and_record_sizes)
    monkeypatch.setattr(suffixes, "_ask", ask_with_size_check)
    docs = make_large_documents_df(spark, 700)
    duplicate_df = make_large_documents_df(spark, 1).withColumn("doc_id", F.lit(700))
    repeats_df = find_repeats(docs.union(duplicate_df))
    assert collect_rows(repeats_df, "doc_id", "start", "n_words", "source_id") == [
        (700, 0, 1000, 0)
    ]
    assert sum(sizes) > 45_000_000 and max(sizes) < 16_000_000


def test_edge_case_rows_preserve_columns_and_whitespace(spark):
    rows = [
        (1, "a b c x a b c"),
        (1, "a b c"),
        (None, "a b c"),
        (2, None),
        (3, ""),
        (4, " \n"),
    ]
    rows += [(5, " Ä\n a\tb\n\nc  d e ")] * 2 + [(5, "A b c"), (6, "a b c")]
    docs = make_documents_df(spark, rows).withColumn("n_words", F.lit("old"))
    deduplicated_df = remove_repeats(docs, find_repeats(docs, min_words=3))
    assert deduplicated_df.columns == [*docs.columns, "n_removed"]
    expected = [(1, "a b c x a b c", 7, 0), (1, "a b c", 3, 0), (None, "a b c", 3, 0)]
    expected += [
        (2, "", 0, 0),
        (3, "", 0, 0),
        (4, " \n", 0, 0),
        (5, "A b c", 3, 0),
        (6, "", 3, 3),
    ]
    expected += [(5, " Ä\n d e ", 5, 3)] * 2
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "n_words", "n_removed"), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert run_deduplication(spark, []).collect() == []
    assert find_maximal_repeats(make_documents_df(spark, [])).collect() == []
