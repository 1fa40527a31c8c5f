"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Every
stage except the last preserves its input columns, including any extra ones.

The first stage drops null, empty and very short texts, and the second drops texts with no letters.
From the third stage on, rows with a null ``doc_id`` are dropped and the rest are deduplicated by
``doc_id``. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from hireledger.llm.documents import read_table
from hireledger.llm.language import filter_known_languages, train_language_models
from hireledger.llm.near_duplicates import drop_near_duplicates
from hireledger.llm.packing import pack_documents
from hireledger.llm.plans import WORD_TOKENIZER
from hireledger.llm.quality import drop_low_quality
from hireledger.llm.repeats import drop_repeated_passages
from hireledger.llm.tokens import resolve_tokenizer_path
from hireledger.scaling.checkpoints import create_scratch_folder, scratch_scope


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or incompressible."""
    return drop_low_quality(docs)


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that match a language model trained on the ``lang`` labels. No-op if there are no labels."""
    models = train_language_models(docs)
    return filter_known_languages(docs, models) if models else docs


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest id."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of at least 100 bytes, drop documents left empty and recompute ``n_chars``."""
    deduped = drop_repeated_passages(docs)
    return (
        deduped.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduped
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a 2,048-token sequence."""
    return pack_documents(docs, resolve_tokenizer_path(WORD_TOKENIZER)).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("language_id", filter_by_language),
    ("minhash_near_dedup", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks.

    Each stage's output is checkpointed as Parquet under ``spark.checkpoint.dir``, so losing an executor
    only recomputes part of one stage. Each checkpoint is deleted once the next one has been written.
    """
    docs = read_table(spark, sf_dir)
    previous_folder = None
    for name, stage in STAGES:
        folder = create_scratch_folder(spark)
        with scratch_scope():
            result = stage(spark, docs, sf_dir)
            result.write.parquet(f"{folder.path}/{name}")
        if previous_folder is not None:
            previous_folder.remove()
        docs = spark.read.schema(result.schema).parquet(f"{folder.path}/{name}")
        previous_folder = folder
    return docs
