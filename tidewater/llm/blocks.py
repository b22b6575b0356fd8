"""Rows packed into large blocks, and a join of every query block with every block of data.

A search compares a stated set of queries with all data. Both are packed into blocks of bounded
size, so that one task holds one pair of blocks, whatever the size of either table.
"""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.plans.session import written

BLOCK = "number BIGINT, data BINARY"


def narrowed(numbers: np.ndarray) -> np.ndarray:
    """``numbers``, none negative, in the smallest type that holds them."""
    return numbers.astype(np.min_scalar_type(int(numbers.max(initial=0))))


def packed(**arrays: np.ndarray) -> bytes:
    out = io.BytesIO()
    np.savez(out, **arrays)
    return out.getvalue()


def unpacked(data: bytes) -> dict[str, np.ndarray]:
    with np.load(io.BytesIO(data)) as arrays:
        return dict(arrays)


def data_blocks(rows: DataFrame, pack: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]], name: str, others: str = "") -> DataFrame:
    """``rows`` as numbered blocks, made where the rows lie.

    ``pack`` makes the blocks of one partition: ``data`` and the columns ``others`` of each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for i, block in enumerate(pack(batches)):
            yield pa.RecordBatch.from_pydict({"number": [first + i]} | {column: [value] for column, value in block.items()})

    return written(rows.mapInArrow(run, BLOCK + others), name)


def query_blocks(queries: DataFrame, id_col: str, most: int, pack, name: str) -> tuple[DataFrame, int]:
    """``queries`` (unique ids) in blocks of about ``most`` rows, numbered from 0, and their count."""
    queries = written(queries, f"{name}-rows")
    count = max(1, math.ceil(queries.count() / most))
    blocks = data_blocks(queries.repartition(count, id_col), pack, name)
    return blocks.withColumn("number", F.shiftright("number", 32)), count


def search_blocks(data: DataFrame, queries: DataFrame, count: int, search: Callable[[bytes, int, bytes], pa.Table], schema: str) -> DataFrame:
    """The results of ``search(data block, number of the query block, query block)`` for all pairs."""
    pairs = data.select("number", "data").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(count - 1)).cast("array<bigint>")))
    queries = queries.select(F.col("number").alias("block"), F.col("data").alias("queries"))

    def run(pair: pa.Table) -> pa.Table:
        row = pair.slice(0, 1).to_pylist()[0]
        return search(row["data"], row["block"], row["queries"])

    return pairs.join(queries, "block").groupBy("number", "block").applyInArrow(run, schema)
