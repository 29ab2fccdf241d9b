import os
import shutil

import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from gleanmill.llm.token_counts import count_tokens, load_tokenizer
from tests.llm.corpus import make_documents_df, make_random_text
from tests.support import assert_same_rows, collect_rows

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
TEXTS = [
    None,
    "",
    " ",
    "  two  spaces ",
    "<s>a</s> <|endoftext|>",
    "Grüße 你好 🙂\n\x00",
    "same",
]
ROWS = [
    *enumerate(TEXTS),
    (7, "same"),
    (7, "same"),
    (None, "no id"),
    (8, make_random_text(150_000, 1)),
]


def load_reference_token_counter(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text))
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", [SENTENCEPIECE_MODEL, "word_bpe_49k.json"])
def test_token_counts_match_tokenizer_library(spark, name):
    token_counter = load_reference_token_counter(name)
    expected = [
        (doc_id, len((text or "").encode()), token_counter(text or ""), False)
        for doc_id, text in ROWS
    ]
    assert_same_rows(
        count_tokens(make_documents_df(spark, ROWS), load_tokenizer(name)), expected
    )


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    def get_cache_hit_flags(texts, name=SENTENCEPIECE_MODEL, **options):
        docs = make_documents_df(spark, enumerate(texts))
        counts_df = count_tokens(docs, load_tokenizer(name), str(tmp_path), **options)
        return [
            was_cached
            for _, was_cached in sorted(collect_rows(counts_df, "doc_id", "was_cached"))
        ]

    def count_cache_rows():
        return spark.read.parquet(str(tmp_path), recursiveFileLookup=True).count()

    assert (get_cache_hit_flags(["a", "a", None]), count_cache_rows()) == (
        [False] * 3,
        2,
    )
    assert (get_cache_hit_flags(["a", "", "b"]), count_cache_rows()) == (
        [True, True, False],
        3,
    )
    assert (get_cache_hit_flags(["A", "B"], normalise=F.lower), count_cache_rows()) == (
        [True, True],
        3,
    )
    assert (get_cache_hit_flags(["a"], "byte_bpe_50k.json"), count_cache_rows()) == (
        [False],
        4,
    )

    # Concurrent runs may write duplicate cache entries for the same text.
    for run_dir in list(tmp_path.glob("*/run-*")):
        shutil.copytree(run_dir, f"{run_dir}-twin")
    assert get_cache_hit_flags(["a", "b"]) == [True, True]


def test_invalid_utf8_is_counted_as_replacement_characters(spark):
    docs = spark.sql("SELECT 1 AS doc_id, string(X'61FF') AS text")
    expected = (1, 4, load_reference_token_counter(SENTENCEPIECE_MODEL)("a�"), False)
    assert collect_rows(count_tokens(docs, load_tokenizer(SENTENCEPIECE_MODEL))) == [
        expected
    ]


def test_empty_input_returns_no_counts(spark):
    assert (
        count_tokens(
            make_documents_df(spark, []), load_tokenizer(SENTENCEPIECE_MODEL)
        ).collect()
        == []
    )
