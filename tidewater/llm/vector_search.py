"""Exact search for the highest inner products, by branch and bound in ball trees.

All vectors are cut into shards, and each shard is a ball tree: every node has a centre and a
radius that cover its vectors. For a query q, no vector of a node scores more than
``q . centre + |q| * radius``. The search takes the node with the highest bound first and passes
over nodes whose bound is below the k-th best score so far. A task hands these k-th scores on
from shard to shard, so later shards are searched less.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.blocks import data_blocks, packed, query_blocks, search_blocks, unpacked

SHARD_ROWS = 16_384
QUERY_ROWS = 1_024
LEAF_ROWS = 256
# Sums of products below this are exact in doubles.
EXACT = 2.0**53
RESULT = "query_id BIGINT, vec_id BIGINT, score BIGINT"


def whole_numbers(vectors: pa.Array, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors are complete and finite, and ``floor(scale * x)`` of those, short ones with zeros."""
    rows = [None if v is None or any(x is None for x in v) else np.array(v, "f8") for v in vectors.to_pylist()]
    usable = np.array([row is not None and bool(np.isfinite(row).all()) for row in rows], bool)
    rows = [np.floor(scale * row) for row, ok in zip(rows, usable) if ok]
    numbers = np.zeros((len(rows), max(map(len, rows), default=0)), "i8")
    for i, row in enumerate(rows):
        numbers[i, : len(row)] = row
    return usable, numbers


def _stacked(parts: list[np.ndarray]) -> np.ndarray:
    width = max((part.shape[1] for part in parts), default=0)
    return np.concatenate([np.pad(part, ((0, 0), (0, width - part.shape[1]))) for part in parts]) if parts else np.zeros((0, 0), "i8")


def _small(numbers: np.ndarray) -> np.ndarray:
    """The same numbers in the smallest type that holds them."""
    most = max(-int(numbers.min(initial=0)), int(numbers.max(initial=0)))
    return numbers.astype(next(t for t in ("i1", "i2", "i4", "i8") if most <= np.iinfo(t).max))


def ball_tree(numbers: np.ndarray, leaf_rows: int = LEAF_ROWS) -> dict[str, np.ndarray]:
    """The order of the rows in the tree, and of each node: first row, end, first child (0: leaf), centre, radius."""
    order, nodes, centres = np.arange(len(numbers)), [], []
    todo = [(0, len(numbers))]
    rows = numbers.astype("f8")
    for start, end in todo:  # grows while it is read, so children follow their parents
        held = rows[order[start:end]]
        centre = held.mean(axis=0)
        distances = np.linalg.norm(held - centre, axis=1)
        child = 0
        if end - start > leaf_rows and distances.max() > 0:
            # part the rows between two far ends, half to each
            one = held[distances.argmax()]
            other = held[np.linalg.norm(held - one, axis=1).argmax()]
            middle = (end - start) // 2
            order[start:end] = order[start:end][np.argpartition(held @ (one - other), middle)]
            child = len(todo)
            todo += [(start, start + middle), (start + middle, end)]
        nodes.append((start, end, child, distances.max()))
        centres.append(centre)
    return {"order": order, "nodes": np.array(nodes, "f8"), "centres": np.array(centres)}


def _pack(scale: int, most: int, with_tree: bool):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        ids, parts, held = [], [], 0

        def block() -> dict:
            vec_ids, numbers = np.concatenate(ids), _stacked(parts)
            if not with_tree:
                return {"data": packed(ids=vec_ids, numbers=_small(numbers))}
            tree = ball_tree(numbers)
            order = tree.pop("order")
            return {"data": packed(ids=vec_ids[order], numbers=_small(numbers[order]), **tree)}

        for whole in batches:
            for start in range(0, whole.num_rows, LEAF_ROWS):
                batch = whole.slice(start, LEAF_ROWS)
                usable, numbers = whole_numbers(batch.column(1), scale)
                if len(numbers):
                    ids.append(batch.column(0).to_numpy()[usable])
                    parts.append(numbers)
                    held += len(numbers)
                if held >= most:
                    yield block()
                    ids, parts, held = [], [], 0
        if held:
            yield block()

    return pack


def _best(found: tuple[np.ndarray, ...], k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` best of each query among (query, score, id), equal scores by the smaller id."""
    query, score, vec_id = found
    order = np.lexsort((vec_id, -score, query))
    query = query[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    return tuple(column[order][place < k] for column in found)


def search_tree(tree: dict[str, np.ndarray], ids: np.ndarray, queries: np.ndarray, k: int, least: np.ndarray) -> tuple[np.ndarray, ...]:
    """(query, score, id) of the ``k`` highest inner products of each query, none below ``least``.

    ``least`` rises to each query's k-th best score. Rows with the query's own id don't count.
    """
    width = min(tree["numbers"].shape[1], queries.shape[1])
    queries, rows, centres = queries[:, :width], tree["numbers"][:, :width], tree["centres"][:, :width]
    sizes = np.linalg.norm(queries.astype("f8"), axis=1)
    limit = np.abs(rows.astype("f8")).max(initial=0) * np.abs(queries.astype("f8")).max(initial=0) * max(1, width)
    kind = "f8" if limit < EXACT else "i8"
    queries, rows = queries.astype(kind), rows.astype(kind)
    found = tuple(np.empty(0, "i8") for _ in range(3))

    def reach(node: int, active: np.ndarray) -> np.ndarray:
        bounds = queries[active] @ centres[node] + sizes[active] * tree["nodes"][node, 3]
        return bounds + 1e-9 * np.abs(bounds) + 1e-6 * (1 + sizes[active])

    everything = np.arange(len(queries))
    waiting = [(0.0, 0, everything, reach(0, everything))]
    while waiting:
        _, node, active, bounds = heapq.heappop(waiting)
        active = active[bounds >= least[active]]
        if not len(active):
            continue
        start, end, child = tree["nodes"][node, :3].astype("i8")
        if child:
            for part in (child, child + 1):
                bounds = reach(part, active)
                heapq.heappush(waiting, (-bounds.max(), int(part), active, bounds))
            continue
        scores = queries[active] @ rows[start:end].T
        hit, row = np.nonzero((scores >= least[active][:, None]) & (ids[active][:, None] != tree["ids"][start:end]))
        new = (active[hit], scores[hit, row].astype("i8"), tree["ids"][start:end][row])
        found = _best(tuple(map(np.concatenate, zip(found, new))), k)
        last = np.searchsorted(found[0], everything, "right") - 1
        full = np.bincount(found[0], minlength=len(queries)) >= k
        least[full] = np.maximum(least[full], found[1][last[full]])
    return found


def highest_products(rows: DataFrame, queries: DataFrame, k: int, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each row of ``queries``, the ``k`` rows with the highest inner products.

    Components count as ``floor(scale * x)``. Returns ``query_id``, ``rank`` from 1, the id and
    ``score``; equal scores go by the smaller id, and fewer than ``k`` rows all count. Rows with
    the query's own id are left out. Vectors that are null or hold null or non-finite components
    take no part, nor do rows without an id. Short vectors count as ending in zeros. A repeated
    row is found as often as it stands in ``rows``; queries that share an id are one query, by the
    smallest vector. Products must fit 64-bit integers.
    """
    def chosen(frame: DataFrame) -> DataFrame:
        return frame.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector")).where("id IS NOT NULL AND vector IS NOT NULL")

    shards = data_blocks(chosen(rows), _pack(scale, SHARD_ROWS, True), "vector-shards")
    asked = chosen(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    blocks, count = query_blocks(asked, "id", QUERY_ROWS, _pack(scale, 2**62, False), "vector-queries")
    known: dict[int, np.ndarray] = {}  # k-th scores by query block, kept while a task lasts

    def search(shard: bytes, number: int, block: bytes) -> pa.Table:
        tree, asked = unpacked(shard), unpacked(block)
        least = known.setdefault(number, np.full(len(asked["ids"]), -np.inf))
        query, score, vec_id = search_tree(tree, asked["ids"], asked["numbers"], k, least)
        return pa.table({"query_id": asked["ids"][query], "vec_id": vec_id, "score": score})

    found = search_blocks(shards, blocks, count, search, RESULT)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    best = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return best.select("query_id", "rank", F.col("vec_id").alias(id_col), "score")
