"""Helpers for reading and normalizing the document tables that operators take as input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, max_by, struct

from hireledger.functions.sql import quote_identifier


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def text_or_empty(text: Column | str) -> Column:
    """Cast the column to string, replacing nulls with an empty string."""
    return coalesce(text, lit("")).cast("string")


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, as required by operators that compare documents.

    Rows with a null id cannot be referenced and are dropped. For duplicate ids, the row with the
    lexicographically greatest text is kept. The duplicate check shuffles only the ids; text is
    shuffled only if duplicates exist.
    """
    valid_docs = documents.filter("doc_id IS NOT NULL")
    if valid_docs.groupBy("doc_id").count().filter("count > 1").count() == 0:
        return valid_docs
    row = struct(*map(quote_identifier, documents.columns))
    max_text_row = max_by(row, struct(col("text").isNotNull(), "text")).alias("row")
    return valid_docs.groupBy("doc_id").agg(max_text_row).select("row.*")


def texts_by_id(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` (empty if null), deduplicated with ``deduplicate_by_id``."""
    return deduplicate_by_id(
        documents.select(
            col("doc_id").cast("bigint"), text_or_empty("text").alias("text")
        )
    )
