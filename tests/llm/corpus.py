"""Small synthetic corpora and reference implementations of the operators."""

import random
import re
import string
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    id key row digest size count total score rank group block draw fingerprint vector payload
    assessment taken kept start words term _repeats _slice odd.name""".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def extract_cased_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def extract_words(text: str | None) -> list[str]:
    return extract_cased_words((text or "").translate(_LOWER))


def extract_terms(text: str | None) -> list[str]:
    return re.findall(r"[0-9a-z\x80-\U0010FFFF]+", (text or "").translate(_LOWER))


def make_random_text(n_words: int, seed: int, vocabulary: int = 100_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (id, text[, source]) rows, adding columns to test name collisions."""
    rows = [(*row, None)[:3] for row in rows]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return with_conflicting_columns(df.coalesce(3))


def make_embeddings_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    rows = [
        (vec_id, vec.tolist() if isinstance(vec, np.ndarray) else vec)
        for vec_id, vec in rows
    ]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return with_conflicting_columns(df.coalesce(3))


def compute_cosine_matrix(matrix: np.ndarray) -> np.ndarray:
    norms = np.sqrt((matrix * matrix).sum(axis=1))
    return np.array([(matrix * row).sum(axis=1) for row in matrix]) / np.outer(
        norms, norms
    )


def label_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def make_large_documents_df(spark, n_docs):
    """Build a single-partition DataFrame of incompressible 65 kB texts with no duplicate words."""
    words_expr = "transform(sequence(1, 1000), n -> sha2(concat(id, '-', n), 256))"
    ids_df = spark.range(n_docs, numPartitions=1)
    return ids_df.selectExpr("id AS doc_id", f"array_join({words_expr}, ' ') AS text")
