"""Packing of tokenized documents into training windows, best fit first.

Documents longer than a window are cut into full windows and a rest. The rests, longest
first, go each into the open window with the least room that still takes it. A segment tree
over the remaining room finds that window. Pieces are dealt by a hash into groups of some
thousands, each packed by itself: a group leaves about one window unfilled, and no task
holds more than a group.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidewater.llm.texts import map_texts
from tidewater.llm.word_ids import WordIds
from tidewater.plans.session import written

PIECES_PER_GROUP = 4_096


class OpenWindows:
    """Open windows by remaining room, in a segment tree that counts them."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.counts[node] += change
            node >>= 1

    def put(self, room: int, window: int) -> None:
        if room:
            self.windows[room].append(window)
            self._count(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the window with the least room of at least ``length``."""
        node = length + self.leaves
        while not self.counts[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.counts[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return room, self.windows[room].pop()


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Window and offset of each piece; no piece is longer than ``capacity`` or empty."""
    window, offset = np.zeros(len(lengths), "i8"), np.zeros(len(lengths), "i8")
    rooms, opened = OpenWindows(capacity), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = rooms.take(length)
        if found is None:
            found, opened = (capacity, opened), opened + 1
        room, window[i] = found
        offset[i] = capacity - room
        rooms.put(room - length, int(window[i]))
    return window, offset


def cut_documents(
    docs: DataFrame, vocabulary: bytes, end_id: int, capacity: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The pieces of every document: full windows, then the rest.

    A document is its text's ids and ``end_id``; a null or empty text is that id alone.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(WordIds(vocabulary))
    end = end_id.to_bytes(4, "little")

    def compute(texts: list[str]) -> list:
        made = []
        for text in texts:
            ids = encoder.value.encode(text) + end
            made.append([zlib.crc32(ids[i : i + 4 * capacity]) for i in range(0, len(ids), 4 * capacity)])
            made[-1].append(len(ids) // 4)
        return [[pieces[-1] for pieces in made], [pieces[:-1] for pieces in made]]

    cut = map_texts(docs, "doc_tokens BIGINT, crcs ARRAY<BIGINT>", compute, id_col, text_col)
    pieces = cut.select(id_col, "doc_tokens", F.posexplode("crcs").alias("piece", "ids_crc32"))
    start = F.col("piece").cast("bigint") * capacity
    length = F.least(F.lit(capacity).cast("bigint"), F.col("doc_tokens") - start)
    return pieces.select(id_col, start.alias("start"), length.alias("length"), "ids_crc32", "doc_tokens")


def pack_pieces(pieces: DataFrame, capacity: int, id_col: str = "doc_id") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``start`` and ``length``.

    Offsets in a sequence run from 0 without gaps. Equal lengths keep the order of key and
    start. A sequence id is unique over all groups; ids have gaps.
    """
    groups = max(1, -(-pieces.count() // PIECES_PER_GROUP))
    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values([id_col, "start"], kind="stable")
        window, offset = best_fit_decreasing(group["length"].to_numpy(), capacity)
        return group.assign(sequence_id=window + group["pack_group"] * (1 << 32), offset=offset)[schema.names]

    group = F.pmod(F.xxhash64(id_col, "start"), F.lit(groups)).cast("bigint")
    return pieces.withColumn("pack_group", group).groupBy("pack_group").applyInPandas(pack, schema)


def pack_documents(
    docs: DataFrame, vocabulary: bytes, end_id: int, capacity: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` ids; one row for each piece.

    Every id of every document lies in exactly one piece. Repeated rows are packed each; an
    empty table gives an empty result; other columns are ignored. The pieces are written to
    shared storage once, so texts are not encoded again to size the groups.
    """
    pieces = written(cut_documents(docs, vocabulary, end_id, capacity, id_col, text_col), "pieces")
    return pack_pieces(pieces, capacity, id_col)
