"""Jobs over text lines: tokenizing, word counts, word rankings and the split table function."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import topn, udfs, words
from tidewater.plans.session import fresh_dir, written
from tidewater.sources.tables import TEXT_LINES_SCHEMA, read_table, stream_table
from tidewater.streaming.sinks import landed


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "text_lines")


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per word occurrence with its position in the line."""
    return words.tokenize(_lines(spark, folder))


def batch_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Final word counts, written as a table."""
    return written(words.word_count(_lines(spark, folder)), "word_counts")


def running_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Running counts in arrival order: the stream of lines is landed, then counted."""
    lines = landed(stream_table(spark, folder, "text_lines"), fresh_dir(spark, "running_word_count"), TEXT_LINES_SCHEMA)
    return words.running_word_count(lines)


def word_window_top_n(spark: SparkSession, folder: str) -> DataFrame:
    """The three most frequent non-empty words per hour of arrival."""
    return topn.word_window_top_n(_lines(spark, folder))


def _split_sql(spark: SparkSession, folder: str, outer: bool) -> DataFrame:
    _lines(spark, folder).createOrReplaceTempView("text_lines_view")
    plain, with_empty = udfs.register_split_words(spark)
    fn = with_empty if outer else plain
    return spark.sql(
        f"SELECT t.line_id, w.pos, w.word, w.length FROM text_lines_view t, LATERAL {fn}(t.line) w"
    )


def udtf_split(spark: SparkSession, folder: str) -> DataFrame:
    """Words and UTF-16 lengths from the registered split table function, lateral join."""
    return _split_sql(spark, folder, outer=False)


def udtf_split_outer(spark: SparkSession, folder: str) -> DataFrame:
    """The same with lines that yield no word kept as one null row."""
    return _split_sql(spark, folder, outer=True)
