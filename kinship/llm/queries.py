"""Corpus jobs as functions of (spark, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinship.llm import (collocations, exact_copies, host_rules, near_copies, packing, page_text, recurrent_model,
                         repeated_lines, token_counts, whitening, word_encoding)
from kinship.llm.vocabulary import tokenizer_file


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, "documents.parquet"))


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have the same text, and which of them stays."""
    return exact_copies.mark_copies(_documents(spark, folder))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than 512 tokens."""
    return token_counts.count_tokens(_documents(spark, folder), tokenizer_file("byte_bpe_50k.json"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of training sequences of at most 1024 tokens."""
    return packing.pack(_documents(spark, folder), tokenizer_file("byte_bpe_50k.json"))


def encoding_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    decoded = word_encoding.decode_documents(word_encoding.encode_documents(_documents(spark, folder), path), path)
    return decoded.select("doc_id", F.expr("cast(length(ids) / 4 as long)").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document, and whether it is kept."""
    return host_rules.document_verdicts(_documents(spark, folder))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract_text(spark.read.parquet(os.path.join(folder, "pages.parquet")))


def near_copy_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are nearly the same text."""
    return near_copies.near_copies(_documents(spark, folder))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is, by a model that has not seen a tenth of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return recurrent_model.score_documents(_documents(spark, folder), held_out)


def phrase_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(_documents(spark, folder))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the four strongest directions of all of them, at unit variance."""
    return whitening.whiten(spark.read.parquet(os.path.join(folder, "embeddings.parquet")))


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines of every document stand in others too, and a digest of what stays."""
    return repeated_lines.drop_shared_lines(_documents(spark, folder).select("doc_id", "text")).select(
        "row.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
