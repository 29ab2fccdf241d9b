"""Corpus tables, each stored as a file or directory at ``<data_dir>/<name>.parquet``.

- ``documents``: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``
- ``labels``, for a subset of the documents: ``doc_id``, ``toxic`` (0 or 1)
- ``benchmark``, evaluation items to exclude from training data: ``item_id``, ``text``
- ``pages``: ``page_id``, ``url``, ``html``
- ``embeddings``: ``vec_id``, ``embedding`` (an array of floats or doubles)
"""

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with all the columns in its Parquet files."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
