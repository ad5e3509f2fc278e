"""Corpus tables and their columns.

- ``documents``: ``doc_id``, ``text``, ``lang`` (null if unknown), ``source``, ``n_chars``.
- ``labels``: ``doc_id`` and ``quality`` (1 or 0), for a subset of the documents.
- ``pages``: ``page_id``, ``url``, ``html``.
- ``embeddings``: ``vec_id``, ``embedding``.
"""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table at ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")
