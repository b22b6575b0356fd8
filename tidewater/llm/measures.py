"""Measurements of a text as SQL expressions, all within the row.

Words are runs of characters other than ASCII white space. Repeats are found by sorting
hashes inside the row's own arrays, so nothing is exploded or shuffled and a text of
100,000 words costs little more than its length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW = 5


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """The words of ``text``; none for null."""
    spaces = F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\x0c\r", "     ")
    return F.array_remove(F.split(spaces, " "), "")


def count_of(text: Column, pattern: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(pattern)), F.lit(0)).cast("bigint")


def word_windows(words: Column) -> Column:
    """A 64-bit hash of each run of five words, in order."""
    last = F.size(words) - WINDOW
    hashes = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))
    return F.when(last >= 0, hashes).otherwise(F.array().cast("array<bigint>"))


def words_in_repeats(windows: Column) -> Column:
    """Words covered by the windows that occur twice or more, the first occurrence included."""

    def covered(entries: Column) -> Column:
        repeated = F.filter(
            entries,
            lambda e, i: (e["hash"] == F.get(entries, i - 1)["hash"]) | (e["hash"] == F.get(entries, i + 1)["hash"]),
        )
        starts = F.sort_array(F.transform(repeated, lambda e: e["at"]))
        return let(starts, lambda s: F.aggregate(
            F.transform(s, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(s, i + 1) - at, F.lit(WINDOW)))),
            F.lit(0).cast("bigint"),
            lambda total, n: total + n,
        ))

    entries = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    distinct = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(distinct, F.lit(0).cast("bigint")).otherwise(let(entries, covered))


def lines_with_words(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike("[^ \t\n\x0b\x0c\r]"))
