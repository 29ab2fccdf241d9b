import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from gleanmill.llm.minhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    choose_band_width,
)
from gleanmill.llm.shingles import (
    one_permutation_sketches,
    count_shared_shingles,
    build_shingle_sets,
)
from tests.llm.corpus import (
    make_documents_df,
    make_random_text,
    label_connected_components,
    extract_words,
)
from tests.support import assert_same_rows, collect_rows


def get_shingles(text, n_words):
    words = extract_words(text)
    starts = range(max(len(words) - n_words + 1, 1)) if words else ()
    return {tuple(words[start : start + n_words]) for start in starts}


def brute_force_near_duplicates(texts, n_words, threshold_percent):
    shingle_sets = {
        doc_id: get_shingles(text, n_words) for doc_id, text in texts.items()
    }
    edges = [
        (a, b)
        for (a, x), (b, y) in itertools.combinations(shingle_sets.items(), 2)
        if x and 100 * len(x & y) >= threshold_percent * len(x | y)
    ]
    groups = label_connected_components(shingle_sets, edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), group, doc_id == group)
        for doc_id, group in groups.items()
    ]


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.fixture(scope="module")
def tangled_texts():
    """Return near-threshold clusters, a transitive chain, duplicates and texts sharing a passage."""
    rng = random.Random(1)
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one",
        "one two",
        "ONE\x0btwo ",
        "É a",
        "é a",
        "a " * 50,
    ]
    for seed in range(3):
        variants = [
            apply_random_edits(make_random_text(150, seed), rng.randrange(7), rng)
            for _ in range(40)
        ]
        texts += variants + [
            apply_random_edits(variant, 1, rng) for variant in variants[:15]
        ]
    chain_words = make_random_text(900, 10).split()
    texts += [" ".join(chain_words[start : start + 150]) for start in range(0, 750, 10)]
    texts += [
        f"{make_random_text(80, 11)} {make_random_text(rng.randrange(4, 30), seed)}"
        for seed in range(20, 100)
    ]
    texts += [make_random_text(40, 12)] * 120
    rng.shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("n_words, percent, block", [(3, 85, 1_000_000), (5, 80, 8000)])
def test_groups_match_brute_force_pairwise_comparison(
    spark, tangled_texts, n_words, percent, block
):
    docs = make_documents_df(spark, tangled_texts.items())
    groups = find_near_duplicate_groups(
        docs, n_words, percent / 100, block_shingles=block
    )
    assert_same_rows(
        groups, brute_force_near_duplicates(tangled_texts, n_words, percent)
    )


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    words = make_random_text(22, 1).split()
    other_words = make_random_text(102, 2).split()
    long_text = make_random_text(700_000, 3)
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:19])),
        (3, " ".join(other_words)),
        (4, " ".join(other_words[:86])),
        (5, long_text + " ending"),
        (-6, long_text),
        (7, "twice the same"),
        (7, "twice the same"),
        (None, "twice the same"),
        (8, None),
        (9, None),
    ]
    docs = make_documents_df(spark, rows)
    groups = find_near_duplicate_groups(docs, 3, 0.85)
    # A Jaccard similarity of 17/20 exactly meets the threshold; 84/100 falls just below it.
    assert_same_rows(
        groups,
        [(1, 20, 1, True), (2, 17, 1, False), (3, 100, 3, True), (4, 84, 4, True)]
        + [
            (5, 699_999, -6, False),
            (-6, 699_998, -6, True),
            (7, 1, 7, True),
            (7, 1, 7, True),
        ]
        + [(None, 1, None, True), (8, 0, 8, True), (9, 0, 9, True)],
    )
    deduplicated = drop_near_duplicates(docs, groups)
    assert deduplicated.dtypes == docs.dtypes
    assert_same_rows(
        collect_rows(deduplicated, "doc_id"),
        [(doc_id,) for doc_id in (1, 3, 4, -6, 7, None, 8, 9)],
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("size", [6, 60, 3000])
def test_sketch_match_rate_estimates_jaccard_similarity(size):
    word_lists = [make_random_text(size, seed, 10**9).split() for seed in range(60)]
    texts = [
        " ".join(part)
        for words in word_lists
        for part in (words, words[: size * 2 // 3])
    ]
    sketches = one_permutation_sketches(build_shingle_sets(pa.array(texts), 1), 256)
    assert sketches.all()
    assert (sketches[::2] == sketches[1::2]).mean() == pytest.approx(2 / 3, abs=0.02)


def test_shared_shingle_counts_match_intersection_sizes():
    texts = [make_random_text(3000, seed, vocabulary=5000) for seed in range(4)]
    counts = count_shared_shingles(
        build_shingle_sets(pa.array(texts), 1), np.arange(4) < 2
    )
    shingle_sets = [get_shingles(text, 1) for text in texts]
    assert counts.tolist() == [
        [len(a & b) for b in shingle_sets[2:]] for a in shingle_sets[:2]
    ]


def test_lower_threshold_selects_narrower_bands():
    assert [choose_band_width(threshold, 256) for threshold in (0.5, 0.8, 0.85, 1)] == [
        3,
        6,
        8,
        256,
    ]
