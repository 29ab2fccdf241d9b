"""Jobs that run each corpus operator on a full table in a data directory.

Where a job can be expressed in plain SQL, the query is next to this module in ``<job name>.sql``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanmill.llm.html_text import render_pages
from gleanmill.llm.language_model import score_texts
from gleanmill.llm.lexical_search import index_texts, search_index
from gleanmill.llm.minhash import find_near_duplicate_groups
from gleanmill.llm.mixing import plan_mixture
from gleanmill.llm.neighbours import find_nearest_neighbours
from gleanmill.llm.packing import fill_batches, pack_batches
from gleanmill.llm.periodic_runs import collapse_runs
from gleanmill.llm.range_join import find_near_duplicate_vectors
from gleanmill.llm.substrings import find_repeats, remove_repeats
from gleanmill.llm.tables import read_corpus_table
from gleanmill.llm.token_counts import count_tokens, encode_texts, load_tokenizer
from gleanmill.llm.toxicity import score_toxicity, train_toxicity_model
from gleanmill.llm.warc import read_warc, write_warc
from gleanmill.llm.words import normalize_whitespace, word_count
from gleanmill.scratch import materialize, release, create_scratch_folder
from gleanmill.sources import spread

# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_THRESHOLD = 0.3


def _is_in_fold(fold: int, n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingle sets have a Jaccard similarity of at least 0.85."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(documents, shingle_words=3, threshold=0.85)


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives with deduplicated payloads, and read the records back.

    The read fails if any record has an invalid length or digest.
    """
    warc_dir = output_dir or create_scratch_folder(spark, "warc")
    write_warc(read_corpus_table(spark, data_dir, "pages"), warc_dir)
    error_message = F.format_string("%s at byte %d: %s", "archive", "offset", "fault")
    is_valid = F.when(F.col("fault").isNull(), True).otherwise(
        F.raise_error(error_message)
    )
    return (
        read_warc(spark, warc_dir, with_payloads=False)
        .filter(is_valid)
        .withColumn("payload_digest", F.substring_index("payload_digest", ":", -1))
        .select(
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
        )
    )


def count_document_tokens(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = "piece_bpe_32k.model",
    limit: int = 4096,
    cache_dir: str | None = None,
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context length ``limit``."""
    documents = read_corpus_table(spark, data_dir, "documents")
    counts = count_tokens(documents, load_tokenizer(tokenizer), cache_dir)
    over_limit = (F.col("n_tokens") > limit).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def score_document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a trigram model trained on 80% of them; the rest are held out."""
    documents = spread(read_corpus_table(spark, data_dir, "documents"))
    scores = score_texts(documents, ~_is_in_fold(1, 5))
    metric_cols = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return scores.select(
        "doc_id", (~F.col("is_training")).alias("held_out"), *metric_cols
    )


def group_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with a cosine similarity of at least 0.9."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def render_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's visible text, preserving paragraph, list and table layout."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return render_pages(spread(pages)).select("page_id", "url", "text")


def plan_source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a reweighted, corpus-sized mixture.

    Each source is capped at three epochs.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    plan = plan_mixture(documents, SOURCE_WEIGHTS, share=1.0, max_epochs=3)
    return plan.drop("fingerprint")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all words of the documents into batches of similar-length sequences."""
    return pack_batches(
        read_corpus_table(spark, data_dir, "documents"), word_count(F.col("text"))
    )


def pack_token_batches(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = "piece_bpe_32k.model",
    pad_id: int = -1,
) -> DataFrame:
    """Encode all documents into padded batches of token ids for training.

    Each of a batch's ``rows`` has an entry in ``sequences`` that records the source of its tokens.
    """
    documents = spread(read_corpus_table(spark, data_dir, "documents"))
    encoded = materialize(encode_texts(documents, load_tokenizer(tokenizer)))
    return fill_batches(
        encoded, pack_batches(encoded, F.size("tokens")), F.col("tokens"), pad_id
    )


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity and list their flagged sentences.

    Labels for 25% of the documents are held out from training.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(2, 4)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    model = train_toxicity_model(documents, labels)
    scores = score_toxicity(spread(documents), model, TOXICITY_THRESHOLD)
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted, "sentences"
    )


def find_nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours (excluding self) of each ``vec_id`` divisible by 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 50 == 0), k=5
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 50 or more words, keeping each only in the first document with it.

    Returns each document's original and removed word counts, and a digest of the remaining text.
    """
    documents = spread(read_corpus_table(spark, data_dir, "documents"))
    deduplicated = remove_repeats(documents, find_repeats(documents, min_words=50))
    digest = F.sha2(normalize_whitespace(F.col("text")), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def search_for_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten BM25 matches for each benchmark item, to check for contamination."""
    index = materialize(
        index_texts(spread(read_corpus_table(spark, data_dir, "documents")))
    )
    items = read_corpus_table(spark, data_dir, "benchmark")
    matches = search_index(
        index, items, k=10, k1_tenths=8, b_percent=90, id_col="item_id"
    )
    release(index)
    return matches


def collapse_document_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's runs of repeating words and collapse each run to its first period."""
    documents = spread(read_corpus_table(spark, data_dir, "documents"))
    return collapse_runs(documents, min_words=12, min_repeats=2).select(
        "doc_id", "runs", "text"
    )


CORPUS_JOBS = (
    group_similar_documents,
    archive_pages,
    count_document_tokens,
    score_document_likelihood,
    group_similar_embeddings,
    render_page_text,
    plan_source_mixture,
    pack_documents,
    pack_token_batches,
    score_document_toxicity,
    find_nearest_embeddings,
    remove_repeated_passages,
    search_for_benchmark_items,
    collapse_document_loops,
)
