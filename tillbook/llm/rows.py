"""Helpers for joining per-document results back to input rows with arbitrary extra columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_TYPE = "struct<doc_id: bigint, digest: bigint>"


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to bigint."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def document_key() -> Column:
    """Build a join key that distinguishes documents even when ``doc_id`` is null or duplicated.

    Rows with the same id and the same text have the same key.
    """
    return (
        F.struct(doc_id(), F.xxhash64("text").alias("digest"))
        .cast(KEY_TYPE)
        .alias("key")
    )


def key_documents(documents: DataFrame) -> DataFrame:
    """Return each document's ``key``, with its columns nested in ``row`` to avoid name collisions."""
    return documents.select(document_key(), F.struct("*").alias("row"))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
