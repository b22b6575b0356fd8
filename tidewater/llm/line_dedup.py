"""Removal of long passages of whole lines that an earlier document, or place, holds too.

A text is cut into chunks of lines by its content alone: from every line on, and back from every
line, to the boundary where the words reach the limit. What stands before a passage thus never
shifts its boundaries, and a longer repeated passage is made up of such chunks up to its first
and last line. Rolling hashes over the line hashes name the chunks; each comes from two running
sums, however long the chunk is. Chunks whose hash occurs at several places are then compared
byte by byte, and only equal ones are removed. Lines without words are passed over.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.texts import ROWS_AT_ONCE, free_name
from tidewater.plans.session import written

# Shortest repeated passage, in words, that is removed.
PASSAGE_WORDS = 50
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
PLACE = "line INT, last INT, next INT, hash BIGINT"


def line_hash(line: str) -> int:
    return xxhash.xxh3_64_intdigest(line.encode())


def shortest_passages(texts: list[str], passage_words: int, hash_line=line_hash) -> tuple[np.ndarray, ...]:
    """Text number, first line, last line, next line with words (or the end) and hash of each chunk."""
    owner, places, following, hashes, words, begins, ends = [], [], [], [], [0], [], []
    for number, text in enumerate(texts):
        begin = len(places)
        lines = text.split("\n")
        for i, line in enumerate(lines):
            if n := len(line.split()):
                places.append(i)
                hashes.append(hash_line(line))
                words.append(words[-1] + n)
        count = len(places) - begin
        following += [*places[begin + 1 :], len(lines)] if count else []
        owner += [number] * count
        begins += [begin] * count
        ends += [len(places)] * count
    size = len(places)
    owner, places, following, begins, ends, words = (np.array(x, "i8") for x in (owner, places, following, begins, ends, words))
    lines = np.arange(size)
    to = np.searchsorted(words, words[:-1] + passage_words) - 1
    back = np.searchsorted(words, words[1:] - passage_words, "right") - 1
    on, before = to < ends, back >= begins
    first, last = np.divmod(np.unique(np.concatenate([lines[on] * size + to[on], back[before] * size + lines[before]])), max(1, size))
    powers = np.cumprod(np.full(size + 1, BASE, "u8"))
    inverse = np.cumprod(np.full(size + 1, pow(BASE, -1, 2**64), "u8"))
    sums = np.concatenate([np.zeros(1, "u8"), np.cumsum(np.array(hashes, "u8") * powers[:size], dtype="u8")])
    rolled = (sums[last + 1] - sums[first]) * inverse[first]
    return owner[first], places[first], places[last], following[last], rolled.view("i8")


def passage_table(texts: DataFrame, passage_words: int, hash_line=line_hash) -> DataFrame:
    """The chunks of all texts; ``texts`` has ``id``, ``version`` and ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(start, ROWS_AT_ONCE)
                owner, *places, hashes = shortest_passages([t or "" for t in batch.column(2).to_pylist()], passage_words, hash_line)
                columns = [*(batch.column(i).take(pa.array(owner)) for i in (0, 1)), *(pa.array(p, pa.int32()) for p in places), pa.array(hashes)]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "version", "line", "last", "next", "hash"])

    return texts.mapInArrow(run, f"id BIGINT, version BIGINT, {PLACE}")


def unequal_passages(texts: DataFrame) -> DataFrame:
    """The hashes that stand for different lines; ``texts`` has ``text`` and its ``places``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch, hashes, held = whole.slice(start, ROWS_AT_ONCE), [], []
                for text, places in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                    lines = text.split("\n")
                    for place in places:
                        hashes.append(place["hash"])
                        held.append("\n".join(line for line in lines[place["line"] : place["last"] + 1] if line.split()))
                yield pa.RecordBatch.from_arrays([pa.array(hashes, pa.int64()), pa.array(held, pa.string())], names=["hash", "held"])

    held = texts.select("text", "places").mapInArrow(run, "hash BIGINT, held STRING")
    return held.groupBy("hash").agg(F.min("held").alias("least"), F.max("held").alias("most")).where("least != most").select("hash")


def within(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Whether each of the first ``size`` lines is in a range from a start to before its end."""
    return np.cumsum(np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)) > 0


def covered_lines(passages: DataFrame) -> DataFrame:
    """For each text: is a line covered by passages, or blank between two that are; how many are; ``first_ids``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            covered = []
            for places in batch.column(2):
                line, last, following = (c.to_numpy() for c in places.values.flatten())
                size = int(following.max()) + 1
                lines = within(line, last + 1, size)
                between = lines[following]
                lines |= within(last[between] + 1, following[between], size)
                covered.append(lines[: last.max() + 1])
            counts = [int(c.sum()) for c in covered]
            columns = [batch.column(0), batch.column(1), pa.array(covered, pa.list_(pa.bool_())), pa.array(counts, pa.int64()), batch.column(3)]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "version", "covered", "removed", "firsts"])

    of_each = passages.groupBy("id", "version").agg(
        F.collect_list(F.struct("line", "last", "next")).alias("places"), F.sort_array(F.collect_set("first")).alias("firsts")
    )
    return of_each.mapInArrow(run, "id BIGINT, version BIGINT, covered ARRAY<BOOLEAN>, removed BIGINT, firsts ARRAY<BIGINT>")


def _same_text(a: DataFrame, b: DataFrame) -> Column:
    return a["id"].eqNullSafe(b["id"]) & (a["version"] == b["version"])


def remove_repeats(
    docs: DataFrame, passage_words: int = PASSAGE_WORDS, id_col: str = "doc_id", text_col: str = "text", hash_line=line_hash
) -> DataFrame:
    """``docs`` without its repeated passages, and two columns more.

    A passage goes, with the blank lines in it, if one earlier place, by id and line, holds all
    of it in ``docs``. So every line stays where it stands first. ``removed_lines`` counts the
    lines taken out and ``first_ids`` lists the documents with the first copies; parts of those
    can in turn come from documents before them. Where ``docs`` has columns of these names, the
    new ones get an underscore more. Passages under ``passage_words`` words, such as licence or
    menu lines, stay everywhere, also several in a row that no earlier place has in a row.

    Null and empty texts stay as they are. Rows that share an id but not the text are separate
    documents, and repeated rows are one. Rows without an id come before all others.

    All texts are shuffled once, at every size, to meet the places found in them.
    """
    keyed = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(id_col).cast("bigint").alias("id"),
        F.xxhash64(text_col).alias("version"), F.col(text_col).alias("text"),
    )
    passages = written(passage_table(keyed.select("id", "version", "text"), passage_words, hash_line), "passages")
    first = passages.groupBy("hash").agg(
        F.min(F.struct("id", "version", "line", "last")).alias("first"), F.count(F.lit(1)).alias("copies")
    ).where(F.col("copies") > 1).select("hash", "first")
    # written, so that the join can split a passage with very many copies over tasks
    repeated = written(passages.join(written(first, "first-copies"), "hash"), "repeated-passages")

    places = repeated.groupBy("id", "version").agg(F.collect_set(F.struct("line", "last", "next", "hash")).alias("places"))
    marked = keyed.drop("text").join(places.hint("merge"), _same_text(keyed, places), "left")
    marked = written(marked.select("row", keyed["id"], keyed["version"], "places"), "marked-texts")
    found = marked.where(F.col("places").isNotNull())
    unequal = written(unequal_passages(found.select(F.col(f"row.`{text_col}`").alias("text"), "places")), "unequal-passages")

    other_place = ~F.col("id").eqNullSafe(F.col("first.id")) | (F.col("version") != F.col("first.version")) | (F.col("line") > F.col("first.last"))
    later = repeated.where(other_place).join(unequal, "hash", "left_anti")
    cuts = written(covered_lines(later.select("id", "version", "line", "last", "next", F.col("first.id").alias("first"))), "cuts")

    text = F.col(f"row.`{text_col}`")
    left = F.array_join(F.filter(F.split(text, "\n"), lambda line, i: ~F.coalesce(F.get("covered", i), F.lit(False))), "\n")
    new_text = F.when(F.col("covered").isNull(), text).otherwise(left)
    columns = [(new_text if c == text_col else F.col(f"row.`{c}`")).alias(c) for c in docs.columns]
    cut = found.join(cuts, _same_text(found, cuts), "left").select(
        *columns, F.coalesce("removed", F.lit(0)).alias(free_name(docs, "removed_lines")), F.col("firsts").alias(free_name(docs, "first_ids"))
    )
    whole = marked.where(F.col("places").isNull()).select("row.*", F.lit(0).cast("bigint"), F.lit(None).cast("array<bigint>"))
    return whole.union(cut).toDF(*cut.columns)
