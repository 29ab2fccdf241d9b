"""Turn raw documents into training batches: filter toxic content, deduplicate, mix and pack.

Each stage takes a SparkSession, the previous stage's output, and the corpus table directory.
All stages except the last preserve their input columns, regardless of column names.
Every stage accepts full texts of any length and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanmill.llm.jobs import SOURCE_WEIGHTS, TOXICITY_THRESHOLD
from gleanmill.llm.minhash import drop_near_duplicates, find_near_duplicate_groups
from gleanmill.llm.mixing import apply_mixture, plan_mixture
from gleanmill.llm.packing import pack_batches
from gleanmill.llm.tables import read_corpus_table
from gleanmill.llm.toxicity import drop_toxic, train_toxicity_model
from gleanmill.llm.words import word_count
from gleanmill.scratch import materialize, release


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop all toxic documents.

    Rows with null or empty text are kept, as are duplicates of non-toxic rows.
    """
    model = train_toxicity_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return drop_toxic(docs, model, TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% or higher five-word shingle similarity, keeping each group's lowest id.

    Documents with no words or a null id are kept. Exact duplicate rows are reduced to one.
    """
    return drop_near_duplicates(
        docs, find_near_duplicate_groups(docs, shingle_words=5, threshold=0.8)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to exactly its weighted share of the word count.

    Upsampled documents keep their id. Each source's last copy may be truncated, and ``n_chars``
    is updated to match. Documents with no words are dropped, and null is treated as its own
    source. Duplicate input rows are counted separately.
    """
    mixed_df = apply_mixture(docs, plan_mixture(docs, SOURCE_WEIGHTS))
    if "n_chars" not in docs.columns:
        return mixed_df
    return mixed_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the words of every row, including duplicate rows, into padded batches.

    Rows whose text is null or has no words are returned without a batch assignment.
    """
    return pack_batches(docs, word_count(F.col("text")))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each stage's output as Parquet for the next."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_outputs = []
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        release(*previous_outputs)
        previous_outputs = [docs]
    return docs
