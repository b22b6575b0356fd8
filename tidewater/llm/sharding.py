"""Shards by weighted rendezvous hashing of a stable record key.

Every record scores each shard by a hash of its key and the shard, and goes to the best. A
shard that joins takes records only into itself, and a removed one gives away only its own.
A shard of weight 2 gets twice the records of a shard of weight 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of a shard are numbered within this many parts, so that no task numbers a whole shard.
PARTS = 1024


def rendezvous_shard(key: Column, weights: list[float]) -> Column:
    """Index of the shard that wins ``key``; null keys count as one key of their own.

    A uniform number u in (0, 1) from a hash of key and shard gives the shard ``-ln(u) /
    weight``; the smallest wins, and the lower index where two are equal.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above 0")
    scores = []
    for shard, weight in enumerate(weights):
        hashed = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
        uniform = (hashed.cast("double") + 0.5) / float(1 << 53)
        scores.append(F.struct((-F.log(uniform) / float(weight)).alias("cost"), F.lit(shard).alias("shard")))
    return (F.least(*scores) if len(scores) > 1 else scores[0])["shard"]


def number_rows(rows: DataFrame, group: str, key: str, order: list[str], name: str) -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps, as column ``name``.

    The rows of a group are dealt into parts by a hash of ``key``. Each part is numbered by
    itself and starts behind the rows of the parts before it.
    """
    part, start = f"{name}_part", f"{name}_start"
    rows = rows.withColumn(part, F.pmod(F.xxhash64(F.lit("part"), F.col(key)), F.lit(PARTS)).cast("int"))
    before = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(group, part).agg(F.count(F.lit(1)).alias("n"))
    starts = counts.select(group, part, F.coalesce(F.sum("n").over(before), F.lit(0)).alias(start))
    within = F.row_number().over(Window.partitionBy(group, part).orderBy(*order)) - 1
    return rows.withColumn(name, within.cast("bigint")).join(starts, [group, part]).withColumn(
        name, F.col(name) + F.col(start)
    ).drop(part, start)


def assign_shards(
    docs: DataFrame,
    weights: list[float],
    added_weight: float = 1.0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Shard, position in the shard, and the shard after one more joins, for every row.

    Returns the id, ``size`` (UTF-8 bytes of the text and 8), ``text_crc32``, ``shard``,
    ``slot`` (from 0 without gaps in each shard) and ``grown_shard``. A null text has size 8
    and the checksum of an empty text. Repeated ids share a shard and get a slot each; other
    columns are ignored; an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    placed = docs.select(
        F.col(id_col),
        (F.octet_length(text) + 8).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        rendezvous_shard(F.col(id_col), weights).alias("shard"),
        rendezvous_shard(F.col(id_col), [*weights, added_weight]).alias("grown_shard"),
    )
    return number_rows(placed, "shard", id_col, [id_col, "text_crc32", "size"], "slot")
