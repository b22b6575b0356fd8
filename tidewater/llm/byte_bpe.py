"""Byte-level BPE with a rank queue in a hierarchical bitmap, and its decoding.

The parts of a pre-token form a linked list. Every adjacent pair that the vocabulary can
merge waits in the bucket of its rank. A two-level bitmap marks the buckets in use, so the
lowest rank is found by two find-first-set steps however long the pre-token is. A merge
leaves the entries of changed neighbours behind; they are skipped when they come up. One
merge costs a constant number of steps, so a pre-token of a million bytes takes seconds.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import re
import struct

from pyspark.sql import DataFrame

from tidewater.llm.texts import Remembered, map_texts
from tidewater.llm.word_ids import id_bytes

# The split pattern that belongs to the byte-level rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

WORD_BITS = 256
# A space before white space or at the end: the text can't be cut at every space.
LOOSE_SPACE = re.compile(r" (?:\s|$)")


class RankQueue:
    """Positions by merge rank; ``pop`` gives the lowest rank, and its leftmost position."""

    def __init__(self, ranks: int):
        self.words = [0] * (ranks // WORD_BITS + 1)
        self.used = 0
        self.buckets: dict[int, list[int]] = {}

    def push(self, rank: int, position: int) -> None:
        bucket = self.buckets.get(rank)
        if bucket is None:
            self.buckets[rank] = [position]
            self.words[rank // WORD_BITS] |= 1 << rank % WORD_BITS
            self.used |= 1 << rank // WORD_BITS
        else:
            heapq.heappush(bucket, position)

    def pop(self) -> tuple[int, int]:
        group = (self.used & -self.used).bit_length() - 1
        word = self.words[group]
        rank = group * WORD_BITS + (word & -word).bit_length() - 1
        bucket = self.buckets[rank]
        position = heapq.heappop(bucket)
        if not bucket:
            del self.buckets[rank]
            word &= word - 1
            self.words[group] = word
            if not word:
                self.used &= self.used - 1
        return rank, position


class ByteBpe:
    """Encodes and decodes by a rank file (base64 token and rank on each line)."""

    def __init__(self, rank_file: bytes, pattern: str = PATTERN):
        self.rank_file = rank_file
        self.pattern = pattern
        self._open()

    def __getstate__(self):
        return {"rank_file": self.rank_file, "pattern": self.pattern}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self._open()

    def _open(self):
        import regex

        pairs = (line.split() for line in self.rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.queue = RankQueue(max(self.ranks.values(), default=0) + 1)
        self.split = regex.compile(self.pattern)
        self.parts = Remembered(self._part)
        self.spaced_words = Remembered(lambda word: self._encode_whole(" " + word))

    def _part(self, part: str) -> bytes:
        piece = part.encode()
        rank = self.ranks.get(piece)
        return id_bytes(self.merge(piece) if rank is None else [rank])

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one pre-token: always the lowest-ranked pair merges next, leftmost first."""
        ranks, queue, n = self.ranks, self.queue, len(piece)
        after = list(range(1, n + 1))
        before = list(range(-1, n))
        waits = [-1] * n  # rank of the pair that starts here; -1: none, or merged away

        def offer(start: int) -> None:
            middle = after[start]
            rank = ranks.get(piece[start : after[middle]]) if middle < n else None
            if rank is None:
                waits[start] = -1
            else:
                waits[start] = rank
                queue.push(rank, start)

        for start in range(n - 1):
            rank = ranks.get(piece[start : start + 2])
            if rank is not None:
                waits[start] = rank
                queue.push(rank, start)
        while queue.used:
            rank, start = queue.pop()
            if waits[start] != rank:
                continue
            middle = after[start]
            end = after[start] = after[middle]
            waits[middle] = -1
            before[end] = start
            offer(start)
            if start:
                offer(before[start])
        ids, start = [], 0
        while start < n:
            ids.append(ranks[piece[start : after[start]]])
            start = after[start]
        return ids

    def _encode_whole(self, text: str) -> bytes:
        return b"".join(map(self.parts.__getitem__, self.split.findall(text)))

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers.

        A pre-token always starts at a space that a visible character follows, so texts are
        cut there and known words are looked up.
        """
        if self.pattern != PATTERN or LOOSE_SPACE.search(text):
            return self._encode_whole(text)
        first, *others = text.split(" ")
        return self._encode_whole(first) + b"".join(map(self.spaced_words.__getitem__, others))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, struct.unpack(f"<{len(ids) // 4}I", ids)))


def encode_and_decode(docs: DataFrame, rank_file: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: the id, the text's ``ids`` (little-endian 32-bit) and the ``decoded`` bytes.

    A null or empty text has no ids. Special strings inside texts are plain text. Repeated
    rows are encoded each; an empty table gives an empty result.
    """
    bpe = docs.sparkSession.sparkContext.broadcast(ByteBpe(rank_file))

    def compute(texts: list[str]) -> list:
        ids = [bpe.value.encode(text) for text in texts]
        return [ids, [bpe.value.decode(x) for x in ids]]

    return map_texts(docs, "ids BINARY, decoded BINARY", compute, id_col, text_col)


def round_trip_digests(docs: DataFrame, rank_file: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``n_tokens`` and SHA-256 digests of the ids and of the decoded bytes, for each row.

    The digests are made beside the encoding, so ids and bytes never leave the task.
    """
    bpe = docs.sparkSession.sparkContext.broadcast(ByteBpe(rank_file))

    def compute(texts: list[str]) -> list:
        ids = [bpe.value.encode(text) for text in texts]
        return [
            [len(x) // 4 for x in ids],
            [hashlib.sha256(x).hexdigest() for x in ids],
            [hashlib.sha256(bpe.value.decode(x)).hexdigest() for x in ids],
        ]

    columns = "n_tokens BIGINT, ids_sha256 STRING, decoded_sha256 STRING"
    return map_texts(docs, columns, compute, id_col, text_col)
