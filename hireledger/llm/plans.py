"""Predefined pipelines that run the operators on a directory's full ``documents`` or ``pages`` table.

Each returns one row per document, page or piece. Texts and token ids are returned as digests so that
runs are cheap to compare; call the operators directly for the full output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, sha2

from hireledger.llm.bpe import decode_tokens, encode_documents
from hireledger.llm.documents import read_table, texts_by_id
from hireledger.llm.fingerprints import (
    fingerprint,
    estimate_jaccard,
    cluster_similar_documents,
)
from hireledger.llm.html_text import extract_main_text
from hireledger.llm.language import identify_languages, train_language_models
from hireledger.llm.licenses import scan_licenses
from hireledger.llm.near_duplicates import cluster_near_duplicates
from hireledger.llm.neighbours import integer_sort_key, with_neighbours
from hireledger.llm.packing import pack_documents
from hireledger.llm.quality import evaluate_quality
from hireledger.llm.repeats import remove_repeats
from hireledger.llm.tokens import ID_TYPE, resolve_tokenizer_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    pieces_df = pack_documents(
        read_table(spark, data_dir), resolve_tokenizer_path(WORD_TOKENIZER)
    )
    return pieces_df.selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "sequence_id",
        "offset",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 85% Jaccard similarity of three-word shingles and flag the one kept per cluster."""
    return cluster_near_duplicates(
        read_table(spark, data_dir), shingle_words=3, threshold=0.85
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts, compression ratios and quality filter result."""
    return evaluate_quality(read_table(spark, data_dir))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses granted by each document."""
    return scan_licenses(read_table(spark, data_dir))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter are ``held_out`` from training so accuracy can be measured."""
    documents = read_table(spark, data_dir)
    holdout_condition = "crc32(CAST(doc_id AS string)) % 4 <=> 2"
    predictions_df = identify_languages(
        documents, train_language_models(documents.filter(f"NOT ({holdout_condition})"))
    )
    return predictions_df.selectExpr(
        "doc_id",
        f"{holdout_condition} AS held_out",
        "lang_pred",
        "score",
        "rejected",
        "cross_entropy",
    )


def fingerprints_under_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each document and estimate its similarity to an edited copy and to an unrelated text.

    The unrelated text is the next document in descending id order, wrapping around at the end. The
    edited copy replaces the last third of the document with the start of that text.
    """
    documents = texts_by_id(read_table(spark, data_dir)).withColumn(
        "key", integer_sort_key(col("doc_id"))
    )
    paired_df = with_neighbours(
        documents, documents.select("key"), col("text"), circular=True
    )
    edited_df = paired_df.selectExpr("*", "bigint(length(text)) AS n_chars").selectExpr(
        "*",
        "concat(left(text, int(n_chars - n_chars DIV 3)), left(before, int(n_chars DIV 3))) AS edited",
    )
    fingerprints_df = edited_df.select(
        "doc_id",
        "n_chars",
        sha2("edited", 256).alias("edited_sha256"),
        fingerprint("text").alias("fingerprint"),
        fingerprint("edited").alias("edited_fingerprint"),
        fingerprint("before").alias("next_fingerprint"),
    )
    return fingerprints_df.withColumns(
        {
            f"near_{variant}": estimate_jaccard("fingerprint", f"{variant}_fingerprint")
            for variant in ("edited", "next")
        }
    ).drop("next_fingerprint")


def fingerprint_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose fingerprints share an LSH band and whose verified similarity is at least 80%."""
    return cluster_similar_documents(read_table(spark, data_dir))


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level token count and digests of its token ids and decoded text."""
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER)
    return encode_documents(read_table(spark, data_dir), tokenizer_path).select(
        "doc_id",
        expr(f"octet_length(ids) DIV {ID_TYPE.itemsize}").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2(decode_tokens("ids", tokenizer_path), 256).alias("decoded_sha256"),
    )


def repeat_removal_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 100+ bytes and return per-document statistics and a digest of the retained bytes."""
    return remove_repeats(read_table(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
