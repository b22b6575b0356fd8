"""The corpus operators bound to the tables of a folder: ``documents``, ``labels``, ``embeddings``.

Each function takes ``(spark, folder)`` and returns a DataFrame over all rows of its table.
Vocabulary files come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import (
    alignment, byte_bpe, lexical_search, line_dedup, ngram_join, packing, quality_ranking, quality_rules, sharding,
    token_counts, token_files, vector_join, vector_search,
)
from tidewater.llm.texts import vocabulary_file
from tidewater.sources.tables import read_table

CONTEXT_TOKENS = 4096
WINDOW_TOKENS = 2048
SHARDS = 24


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4,096 tokens."""
    model = vocabulary_file("piece_bpe_32k.model")
    return token_counts.count_tokens(read_table(spark, folder, "documents"), model, CONTEXT_TOKENS)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of every fit, by a checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labels of three quarters of them."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    scored = quality_ranking.score_documents(docs, quality_ranking.fit_quality(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in one of 24 equal shards, and its shard if one more joined."""
    placed = sharding.assign_shards(read_table(spark, folder, "documents"), [1.0] * SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_rule_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and the latest policy's verdict for every document."""
    ledger = quality_rules.apply_policy(quality_rules.rule_ledger(read_table(spark, folder, "documents")))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return ledger.select(*first, "n_lines", "n_shouts", "failures")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' ids as plane-shuffled files and describe what they hold."""
    docs = read_table(spark, folder, "documents")
    target = token_files.token_file_folder(spark)
    manifest = token_files.write_token_files(docs, vocabulary_file("word_bpe_49k.json"), end_id=2, folder=target)
    return token_files.read_token_files(manifest)


def document_byte_bpe(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level ids and of the text decoded from them."""
    return byte_bpe.round_trip_digests(read_table(spark, folder, "documents"), vocabulary_file("byte_bpe_50k.tiktoken"))


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training windows of 2,048 tokens."""
    docs = read_table(spark, folder, "documents")
    return packing.pack_documents(docs, vocabulary_file("word_bpe_49k.json"), end_id=1, capacity=WINDOW_TOKENS)


def vector_links(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among all embeddings: links, component, and whether the vector stays."""
    linked = vector_join.link_vectors(read_table(spark, folder, "embeddings"), cosine=0.9)
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share 90 % of their three-word shingles."""
    return ngram_join.link_documents(read_table(spark, folder, "documents"), words_each=3, percent=90)


def document_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without passages of 50 words or more that an earlier document holds."""
    cleaned = line_dedup.remove_repeats(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "text", "removed_lines", "first_ids")


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """For every 50th embedding, the five others with the highest inner product."""
    rows = read_table(spark, folder, "embeddings")
    return vector_search.highest_products(rows, rows.where(F.col("vec_id") % 50 == 0), k=5)


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a piece vocabulary cut every document, and how usual their links are."""
    docs = read_table(spark, folder, "documents")
    return alignment.alignment_statistics(docs, vocabulary_file("byte_bpe_50k.json"), vocabulary_file("piece_bpe_32k.model"))


def benchmark_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best by their words."""
    return lexical_search.rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), k=50)
