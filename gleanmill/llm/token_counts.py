"""Token counting with a cache that avoids encoding a text twice with the same tokenizer."""

import hashlib
import os
import uuid
from collections.abc import Callable, Iterator
from importlib import metadata
from pathlib import Path
from typing import NamedTuple

import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanmill.filesystem import Location
from gleanmill.functions.columns import quoted
from gleanmill.llm.salting import HotKeys
from gleanmill.llm.tasks import Batches, map_batches, chunk_by_text_bytes
from gleanmill.llm.words import sanitize_text
from gleanmill.scratch import materialize, release, create_scratch_folder

_LIBRARY_OF_SUFFIX = {".json": "tokenizers", ".model": "sentencepiece"}
_CACHE_SCHEMA = "digest binary, n_tokens long"


class TokenizerFile(NamedTuple):
    """A tokenizer vocabulary and the library that loads it, serialized with tasks that use it."""

    library: str
    content: bytes

    def version(self) -> str:
        """Return a digest of the vocabulary and the library's name and version."""
        library_version = f"{self.library} {metadata.version(self.library)}\n"
        return hashlib.sha256(library_version.encode() + self.content).hexdigest()

    def encoder(self) -> Callable[[str], list[int]]:
        """Return a text-to-token-ids function with no added special tokens, truncation or padding."""
        if self.library == "sentencepiece":
            return sentencepiece.SentencePieceProcessor(model_proto=self.content).encode
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def load_tokenizer(name: str, folder: str | None = None) -> TokenizerFile:
    """Load a ``.json`` or ``.model`` file from a local folder, by default ``$TOKENIZER_DIR``."""
    path = Path(folder or os.environ.get("TOKENIZER_DIR", "")) / name
    if path.suffix not in _LIBRARY_OF_SUFFIX:
        raise ValueError(
            f"{name} is neither a tokenizers .json nor a sentencepiece .model file"
        )
    return TokenizerFile(_LIBRARY_OF_SUFFIX[path.suffix], path.read_bytes())


def count_tokens(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    cache_dir: str | None = None,
    normalise: Callable[[Column], Column] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Count the tokens in each full text, encoding only distinct texts missing from the cache.

    Texts are normalised first: nulls become empty strings, invalid UTF-8 is replaced, and
    ``normalise`` is applied if given. The cache key is the normalised text's SHA-256 and the
    tokenizer version. New counts are appended to ``cache_dir``; if it is not set, the cache is
    scoped to this call.

    Returns one row per input row, including duplicate and null ids: the id, ``n_bytes`` and
    ``n_tokens`` of the normalised text, and ``was_cached``. Empty input produces an empty result.
    Other columns are ignored regardless of their names.
    """
    spark = docs.sparkSession
    cache_path = f"{cache_dir or create_scratch_folder(spark, 'token-counts')}/{tokenizer.version()}"
    text = normalise(sanitize_text(text_col)) if normalise else sanitize_text(text_col)
    texts = docs.select(
        quoted(id_col).alias("id"), F.coalesce(text, F.lit("")).alias("text")
    )
    texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))

    doc_digests = materialize(
        texts.select("id", "digest", F.octet_length("text").alias("n_bytes"))
    )
    distinct_digests = doc_digests.groupBy("digest").agg(F.min("id").alias("id"))
    cache_lookup = materialize(
        distinct_digests.join(_read_cache(spark, cache_path), "digest", "left")
    )
    counts = cache_lookup.filter("n_tokens IS NOT NULL").select(
        "digest", "n_tokens", F.lit(True)
    )
    misses = cache_lookup.filter("n_tokens IS NULL")
    if not misses.isEmpty():
        # Write each run to its own directory so that concurrent runs can append safely.
        run_path = f"{cache_path}/run-{uuid.uuid4().hex}"
        _write_missing_counts(texts, misses, tokenizer, run_path)
        counts = counts.union(_read_cache(spark, run_path).select("*", F.lit(False)))

    counts = materialize(counts.toDF("digest", "n_tokens", "was_cached"))
    release(cache_lookup)
    doc_counts = HotKeys(doc_digests, "digest").join(doc_digests, counts)
    return doc_counts.select(
        F.col("id").alias(id_col),
        F.col("n_bytes").cast("long"),
        "n_tokens",
        "was_cached",
    )


def encode_texts(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's integer id and ``tokens``, the token ids that ``count_tokens`` counts.

    Null texts are treated as empty. Rows with duplicate or null ids are preserved. Empty input
    produces an empty result. Other columns are ignored regardless of their names.
    """

    def encode_chunks(batches: Batches) -> Iterator[list]:
        encode = tokenizer.encoder()
        for chunk in chunk_by_text_bytes(batches):
            yield [chunk["id"], list(map(encode, chunk["text"].to_pylist()))]

    texts = docs.select(
        quoted(id_col).cast("long").alias("id"), sanitize_text(text_col).alias("text")
    )
    return map_batches(texts, encode_chunks, "id long, tokens array<int>").toDF(
        id_col, "tokens"
    )


def _read_cache(spark: SparkSession, path: str) -> DataFrame:
    """Read cached counts, deduplicating digests written by concurrent runs."""
    if not Location(spark, path).exists():
        return spark.createDataFrame([], _CACHE_SCHEMA).limit(0)
    cached_counts = spark.read.schema(_CACHE_SCHEMA).parquet(
        path, recursiveFileLookup=True
    )
    return cached_counts.dropDuplicates(["digest"])


def _write_missing_counts(
    texts: DataFrame, misses: DataFrame, tokenizer: TokenizerFile, path: str
) -> None:
    """Write a token count for each uncached digest, using its representative row in ``misses``."""

    def count_batch_tokens(batches: Batches) -> Iterator[list]:
        encode = tokenizer.encoder()
        for batch in batches:
            yield [
                batch["digest"],
                [len(encode(text.as_py())) for text in batch["text"]],
            ]

    # Include the id in the join key to avoid skew from duplicate texts. Materialize the misses so
    # that Spark knows when they are small enough to broadcast, which avoids shuffling the texts.
    join_key = F.struct("id", "digest").alias("key")
    missing_keys = materialize(misses.select(join_key))
    uncached = (
        texts.select(join_key, "text")
        .join(missing_keys, "key", "left_semi")
        .dropDuplicates(["key"])
    )
    map_batches(
        uncached.select("key.digest", "text"), count_batch_tokens, _CACHE_SCHEMA
    ).write.parquet(path)
    release(missing_keys)
