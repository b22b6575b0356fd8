"""From raw documents to packed training windows, in stages that each write their result.

Every stage takes ``(spark, docs, folder)`` and works on all documents that the stage before
it kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import line_dedup, ngram_join, packing, quality_ranking, quality_rules
from tidewater.llm.queries import WINDOW_TOKENS
from tidewater.llm.texts import free_name, vocabulary_file
from tidewater.plans.session import written
from tidewater.sources.tables import read_table


def keep_preferred(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality ranking, learned from all labels, rejects."""
    labels = read_table(spark, folder, "labels")
    return quality_ranking.keep_preferred(docs, quality_ranking.fit_quality(docs, labels))


def keep_by_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the latest rule policy rejects."""
    return quality_rules.keep_good_documents(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut repeated passages, and drop documents of which nothing is left."""
    cleaned = line_dedup.remove_repeats(docs)
    left = (F.col(free_name(docs, "removed_lines")) == 0) | (F.trim(F.translate("text", "\n\r\t", "   ")) != "")
    return cleaned.where(left).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return ngram_join.keep_first_of_each(docs, words_each=5, percent=80)


def pack_windows(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the remaining documents into training windows."""
    return packing.pack_documents(docs, vocabulary_file("word_bpe_49k.json"), end_id=1, capacity=WINDOW_TOKENS)


STAGES = [
    ("quality_ranking", keep_preferred),
    ("quality_rules", keep_by_rules),
    ("line_dedup", drop_repeated_passages),
    ("near_copies", drop_near_copies),
    ("packing", pack_windows),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; the result is the last stage's table, read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
