"""Shared by the operators on texts: batch mapping in tasks and bounded memory of words."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_AT_ONCE = 1_000
LONGEST_KEPT = 64


class Remembered(dict):
    """Results of ``make`` by word, forgotten all at once beyond ``limit`` entries.

    Words over 64 characters are computed each time, so the memory stays bounded.
    """

    def __init__(self, make: Callable, limit: int = 700_000):
        super().__init__()
        self.make = make
        self.limit = limit

    def __missing__(self, word):
        value = self.make(word)
        if len(word) <= LONGEST_KEPT:
            if len(self) >= self.limit:
                self.clear()
            self[word] = value
        return value


def vocabulary_file(name: str, folder: str | None = None) -> bytes:
    """The bytes of a vocabulary file in ``folder`` (default: the folder TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``docs`` has it (letter case ignored)."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def keep_where(docs: DataFrame, condition: Column) -> DataFrame:
    """The rows of ``docs`` that meet a costly ``condition``.

    Catalyst copies a filter's inputs into it when it moves the filter down, once for each
    mention. The row id, never negative, keeps the filter where its inputs are computed once.
    """
    name = free_name(docs, "kept")
    return docs.withColumn(name, condition & (F.monotonically_increasing_id() >= 0)).where(name)


def map_texts(
    docs: DataFrame,
    columns: str,
    compute: Callable[[list[str]], list],
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``id_col`` and the ``columns`` that ``compute`` makes from each batch of texts.

    ``compute`` gets up to 1,000 texts (null as an empty text) and returns one sequence for
    each column. Other columns of ``docs`` are neither read nor returned.
    """
    schema = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, {columns}"
    names = [id_col, *(c.split()[0] for c in columns.split(","))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(start, ROWS_AT_ONCE)
                made = compute([text or "" for text in batch.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, made)], names=names)

    return docs.select(id_col, text_col).mapInArrow(run, schema)
