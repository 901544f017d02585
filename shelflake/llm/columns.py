"""Column helpers shared by all corpus operators for consistent null handling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty(col_name: str) -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(col_name), F.lit(""))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text_or_empty("text").alias("text"),
    )


def row_hash(documents: DataFrame) -> Column:
    """Hash `doc_id` and `text` to distinguish rows that have duplicate or null ids but different text."""
    return F.xxhash64(
        documents["doc_id"].cast("long"), F.coalesce(documents["text"], F.lit(""))
    )
