"""Word counting over text lines: tokenizing, final counts and running counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import split_words, utf16_length
from tidewater.operators.ordered import row_numbers


def tokenize(lines: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per word occurrence: ``keep`` columns, ``pos`` (0-based) and ``word``.

    Words are pieces between single spaces (see :func:`split_words`); null lines give none.
    """
    return lines.select(*keep, F.posexplode(split_words("line")).alias("pos", "word")).withColumn(
        "pos", F.col("pos").cast("int")
    )


def word_lengths(lines: DataFrame, outer: bool = False) -> DataFrame:
    """Words with their UTF-16 length; with ``outer`` a line without words keeps one null row."""
    explode = F.posexplode_outer if outer else F.posexplode
    out = lines.select("line_id", explode(split_words("line")).alias("pos", "word"))
    return out.select("line_id", F.col("pos").cast("int").alias("pos"), "word", utf16_length("word").alias("length"))


def word_count(lines: DataFrame) -> DataFrame:
    """Final count of each word, the empty word included: one partial and one final aggregate."""
    return tokenize(lines, ()).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def running_word_count(lines: DataFrame, rows_per_bucket: int | None = None) -> DataFrame:
    """Each word occurrence with the count of that word so far, in order of
    ``(received_at, line_id, pos)``. Frequent words are split over time buckets."""
    words = tokenize(lines, ("line_id", "received_at"))
    numbered = row_numbers(
        words.withColumn("_at", F.unix_micros("received_at")),
        ["word"],
        ["_at", "line_id", "pos"],
        rows_per_bucket=rows_per_bucket,
        name="running_count",
    )
    return numbered.select("line_id", "pos", "word", "running_count")
