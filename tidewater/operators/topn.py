"""Top-N: most frequent levels per sliding window, word rankings and overall top values.

Counting is a grouped aggregate (partial, then final) and ranking a ``row_number`` filter,
for which Spark keeps only the first ranks of each window before and after its shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.timefmt import MS_PATTERN, utc_text_from_ms
from tidewater.operators.windows import START, with_window


def rank_within(df: DataFrame, part: list[str], order: list[Column], n: int) -> DataFrame:
    w = Window.partitionBy(*part).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= F.lit(n))


def window_top_n(
    rows: DataFrame, size_ms: int = 10_000, slide_ms: int = 5_000, n: int = 2, time: str = "ts", value: str = "vc"
) -> DataFrame:
    """Most frequent values across all keys per sliding window: ``window_end`` (epoch ms),
    ``rank``, value and ``count``; ties go to the smaller value."""
    kept = rows.where(F.col(time).isNotNull() & F.col(value).isNotNull()).select(time, value)
    counts = with_window(kept, F.col(time), size_ms, slide_ms).groupBy(START, value).agg(F.count(F.lit(1)).alias("count"))
    ranked = rank_within(counts, [START], [F.desc("count"), F.asc(value)], n)
    return ranked.select((F.col(START) + F.lit(size_ms)).alias("window_end"), "rank", value, "count")


def window_top_n_report(rows: DataFrame, size_ms: int = 10_000, slide_ms: int = 5_000, n: int = 2) -> DataFrame:
    """The same ranking as one text report per window."""
    top = window_top_n(rows, size_ms, slide_ms, n)
    line = F.concat(
        F.lit("No."), F.col("rank").cast("string"), F.lit(" vc="), F.col("vc").cast("string"),
        F.lit(" count="), F.col("count").cast("string"),
    )
    per = top.groupBy("window_end").agg(F.array_sort(F.collect_list(F.struct("rank", line.alias("line")))).alias("_l"))
    head = F.concat(F.lit("window end: "), utc_text_from_ms(F.col("window_end"), MS_PATTERN))
    report = F.array_join(F.concat(F.array(head), F.transform("_l", lambda x: x["line"])), "\n")
    return per.select("window_end", report.alias("report"))


def word_window_top_n(lines: DataFrame, size_ms: int = 3_600_000, n: int = 3) -> DataFrame:
    """Most frequent non-empty words per tumbling window of arrival time."""
    from tidewater.operators.words import tokenize

    words = tokenize(lines, ("received_at",)).where(F.col("word") != F.lit(""))
    size = size_ms * 1000
    counts = (
        with_window(words, F.unix_micros("received_at"), size)
        .groupBy(START, "word")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    ranked = rank_within(counts, [START], [F.desc("count"), F.asc("word")], n)
    return ranked.select(F.timestamp_micros(START).alias("window_start"), "rank", "word", "count")


def table_agg_top2(scores: DataFrame, k: int = 2, value: str = "score") -> DataFrame:
    """The ``k`` largest positive values overall with their ranks; equal values may take
    several ranks. ``orderBy().limit()`` plans a per-task top-k and a k-row merge."""
    top = scores.where(F.col(value) > 0).select(F.col(value).alias("value")).orderBy(F.desc("value")).limit(k)
    return top.select("value", F.row_number().over(Window.orderBy(F.desc("value"))).cast("int").alias("rank"))
