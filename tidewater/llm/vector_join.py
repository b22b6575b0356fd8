"""Exact join of all vectors within a cosine bound, by a metric partition around pivots.

Unit vectors with cosine c lie ``sqrt(2 - 2c)`` apart, so the bound is a distance r. Each
vector belongs to the cell of its nearest pivot. By the triangle inequality a vector can have
a partner in another cell only if its distance to that cell's pivot is at most r more than
the cell's radius, and at most 2r more than the distance to its own pivot. Large cells are cut
into blocks. Every pair of blocks that can hold partners is one independent join of bounded
size. Equal vectors are compared once, so many copies cost nothing extra.

Only such pairs are skipped as the geometry rules out. Vectors without any structure lie
about equally far from every pivot: then nearly all pairs of blocks are compared.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.plans.session import written

PIVOTS = 16
BLOCK_ROWS = 2_048
ROUNDING = 1e-9


def unit_rows(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype("f8")
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * rows @ pivots.T))


def _lowest_labels(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spread the smallest label along the links between two sets until nothing changes."""
    most = np.iinfo("i8").max
    while True:
        new_left = np.minimum(left, np.where(linked, right, most).min(axis=1, initial=most))
        new_right = np.minimum(right, np.where(linked.T, new_left, most).min(axis=1, initial=most))
        if (new_left == left).all() and (new_right == right).all():
            return left, right
        left, right = new_left, new_right


def join_blocks(a: pd.DataFrame, b: pd.DataFrame | None, cosine: float) -> pd.DataFrame:
    """Links between two blocks, or within one (``b`` is None).

    Returns the linked ids with ``links`` (copies of linked vectors) and ``lowest``, an id of
    the same component that all ids connected within these blocks share.
    """
    rows_a, other = unit_rows(a["vector"]), a if b is None else b
    linked = rows_a @ (rows_a if b is None else unit_rows(b["vector"])).T >= cosine
    if b is None:
        np.fill_diagonal(linked, False)
    in_a, in_b = linked.any(axis=1), linked.any(axis=0)
    a, other, linked = a[in_a], other[in_b], linked[np.ix_(in_a, in_b)]
    left, right = _lowest_labels(linked, a["id"].to_numpy("i8"), other["id"].to_numpy("i8"))
    found = [pd.DataFrame({"id": a["id"], "links": linked @ other["copies"].to_numpy("i8"), "lowest": left})]
    if b is not None:
        found.append(pd.DataFrame({"id": other["id"], "links": linked.T @ a["copies"].to_numpy("i8"), "lowest": right}))
    return pd.concat(found)


def _usable(vector: F.Column) -> F.Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def link_vectors(
    vectors: DataFrame, cosine: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding",
    pivots: int = PIVOTS, block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Per row: the id, ``n_links`` (other vectors with at least that cosine) and ``component_id``.

    ``component_id`` is the smallest id reachable by links. Vectors that are null, zero or hold
    null or non-finite components link with nothing. Ids are unique integers; usable vectors
    have one length. Cosines are computed in double precision.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector"))
    usable = rows.where(_usable(F.col("vector")))
    distinct = written(
        usable.groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), "vectors"
    )
    chosen = distinct.orderBy(F.xxhash64("id")).limit(pivots).toPandas()
    if chosen.empty:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"))
    centres = unit_rows(chosen["vector"])
    r = math.sqrt(2 - 2 * cosine) + ROUNDING

    def place(batches):
        for batch in batches:
            near = _distances(unit_rows(batch.column(0).to_pandas()), centres)
            cell = near.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(cell, pa.int32()), pa.array(near.min(axis=1)), pa.array(list(near))],
                names=[*batch.schema.names, "cell", "own", "near"],
            )

    kind = distinct.schema["vector"].dataType.simpleString()
    placed = written(
        distinct.mapInArrow(place, f"vector {kind}, id BIGINT, copies BIGINT, cell INT, own DOUBLE, near ARRAY<DOUBLE>"), "cells"
    )
    # one row for each pivot
    cells = placed.groupBy("cell").agg(F.max("own").alias("radius"), F.count(F.lit(1)).alias("n")).orderBy("cell").collect()
    first, blocks = 0, []
    for cell in cells:
        count = -(-cell.n // block_rows)
        blocks.append((cell.cell, cell.radius, first, count))
        first += count
    known = F.array(*[
        F.struct(F.lit(c).alias("cell"), F.lit(radius).alias("radius"), F.lit(start).alias("start"), F.lit(n).alias("n"))
        for c, radius, start, n in blocks
    ])
    reached = F.filter(known, lambda c: (F.get("near", c["cell"]) <= c["radius"] + r) & (F.get("near", c["cell"]) <= F.col("own") + 2 * r))
    own = F.filter(known, lambda c: c["cell"] == F.col("cell"))[0]
    home = own["start"] + F.pmod(F.xxhash64("id"), own["n"]).cast("int")
    visits = F.flatten(F.transform(reached, lambda c: F.sequence(c["start"], c["start"] + c["n"] - 1)))
    sent = placed.select("id", "copies", "vector", home.alias("home"), F.explode(visits).alias("visit"))
    sent = sent.select("*", F.least("home", "visit").alias("low"), F.greatest("home", "visit").alias("high"))

    def join(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        low, high = key
        if low == high:
            return join_blocks(group, None, cosine)
        a, b = group[group["home"] == low], group[group["home"] == high]
        return join_blocks(a, b, cosine) if len(a) and len(b) else pd.DataFrame({"id": [], "links": [], "lowest": []})

    found = written(sent.groupBy("low", "high").applyInPandas(join, "id BIGINT, links BIGINT, lowest BIGINT"), "found")
    components = connected_components(found.select(F.col("id").alias("a"), F.col("lowest").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    result = distinct.join(links, "id", "left").join(components, "id", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    alone = rows.where(~_usable(F.col("vector"))).select("id", F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"))
    linked = usable.join(written(result, "linked"), "vector").select("id", "n_links", "component_id")
    return linked.unionByName(alone).withColumnRenamed("id", id_col)
