import itertools
import random
import time
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gleanmill.llm import periodic_runs
from gleanmill.llm.periodic_runs import collapse_runs, find_candidate_segments
from gleanmill.llm.words import split_words
from tests.llm.corpus import make_documents_df, extract_cased_words, make_random_text
from tests.support import assert_same_rows, executed_plan, collect_rows


def reference_periodic_runs(words, min_words=12, min_repeats=2):
    """Find periodic runs by brute force, comparing the words at every candidate lag."""
    periods = {}
    for lag in range(1, len(words) // min_repeats + 1):
        start = 0
        for is_match, group in itertools.groupby(map(str.__eq__, words, words[lag:])):
            n_matches = len(list(group))
            if is_match and n_matches + lag >= max(min_words, min_repeats * lag):
                periods.setdefault((start, n_matches + lag), lag)
            start += n_matches
    return sorted(
        ((*span, lag) for span, lag in periods.items()), key=lambda run: run[::2]
    )


def reference_collapse_runs(words, runs):
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped_indices]


def make_repetitive_text(rng):
    """Generate text with nested and interrupted repeats from a small vocabulary."""
    words = []
    for _ in range(rng.randrange(8)):
        words += rng.choices("aAbcdefg"[: rng.randint(2, 8)], k=rng.randrange(6))
        pattern = words[-rng.randint(1, 20) :]
        words += (pattern * 5)[: rng.randrange(40)]
    return " ".join(words)


@pytest.mark.parametrize("min_words, min_repeats", [(12, 2), (1, 2), (5, 3)])
def test_runs_match_brute_force(spark, min_words, min_repeats):
    rng = random.Random(min_words)
    fibonacci = ["a", "a b"]
    while len(fibonacci[-1]) < 1000:
        fibonacci.append(f"{fibonacci[-1]} {fibonacci[-2]}")
    # Distinct substrings of the Thue-Morse sequence collide under polynomial hashing.
    thue_morse = " ".join("ab"[i.bit_count() % 2] for i in range(4200))
    texts = [make_repetitive_text(rng) for _ in range(600)] + [
        fibonacci[-1],
        thue_morse,
    ]
    collapsed_df = collapse_runs(
        make_documents_df(spark, enumerate(texts)), min_words, min_repeats
    )
    for doc_id, runs, text in collect_rows(collapsed_df, "doc_id", "runs", "text"):
        words = extract_cased_words(texts[doc_id])
        assert runs == reference_periodic_runs(words, min_words, min_repeats)
        assert text.split() == reference_collapse_runs(words, runs)


def reference_segments(words, start, min_words, min_repeats):
    counts = Counter(words)
    split_index = next(
        (i for i, word in enumerate(words) if counts[word] < min_repeats), None
    )
    if len(words) < min_words:
        return []
    if split_index is None:
        return [[start, start + len(words)]]
    return [
        *reference_segments(words[:split_index], start, min_words, min_repeats),
        *reference_segments(
            words[split_index + 1 :], start + split_index + 1, min_words, min_repeats
        ),
    ]


@pytest.mark.parametrize("splits_in_step", [1, 8])
@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.sampled_from("abcdefghij"), max_size=40),
    st.integers(1, 5),
    st.integers(2, 3),
)
def test_segments_are_split_until_no_rare_words_remain(
    splits_in_step, words, min_words, min_repeats
):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(periodic_runs, "_SPLITS_IN_STEP", splits_in_step)
        segments = find_candidate_segments(
            split_words(pa.array([" ".join(words)])), min_words, min_repeats
        )
    assert sorted(segments.tolist()) == reference_segments(
        words, 0, min_words, min_repeats
    )


def test_removing_one_word_per_split_is_not_quadratic():
    chain = " ".join(f"w{i + 1} w{i}" for i in range(100_000))
    words = split_words(pa.array([f"{chain} {'a b ' * 6}"]))
    start_time = time.process_time()
    assert find_candidate_segments(words, 12, 2).tolist() == [[200_000, 200_012]]
    assert time.process_time() - start_time < 5


def test_long_texts_are_searched_without_truncation(spark):
    pattern = make_random_text(90_000, 1)
    prefix = make_random_text(200_000, 2)
    rows = [
        (1, "ha " * 400_000),
        (2, f"{pattern} {pattern} {pattern}"),
        (3, f"{prefix} {'a b ' * 6}"),
    ]
    assert_same_rows(
        collapse_runs(make_documents_df(spark, rows)).select(
            "doc_id", "runs", F.rtrim("text")
        ),
        [
            (1, [(0, 400_000, 1)], "ha"),
            (2, [(0, 270_000, 90_000)], pattern),
            (3, [(200_000, 12, 2)], f"{prefix} a b"),
        ],
    )


def test_edge_case_rows_preserve_columns_and_whitespace(spark):
    repetitive_text = " Ä\n\n" + "ja ja\tJA " * 6 + "\r\nend "
    short_text = "x " * 11
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, repetitive_text),
        (4, repetitive_text),
        (None, short_text),
        (6, short_text),
    ]
    docs = make_documents_df(spark, rows).withColumn("runs", F.lit("old"))
    collapsed_df = collapse_runs(docs)
    assert collapsed_df.columns == docs.columns
    collapsed_row = (4, " Ä\n\nja ja\tJA end ", [(1, 12, 2)])
    assert_same_rows(
        collapsed_df.select("doc_id", "text", "runs"),
        [
            (1, "", []),
            (2, "", []),
            (3, " \n", []),
            collapsed_row,
            collapsed_row,
            (None, short_text, []),
            (6, short_text, []),
        ],
    )
    plan = executed_plan(collapsed_df)
    assert "Exchange" not in plan and plan.count("collapse(") == 1
    assert collapse_runs(docs.limit(0)).collect() == []
