"""Alignment of two tokenizers: which tokens of the one cover the same bytes as tokens of the other.

Both tokenizers cut the same bytes, so a text falls apart where tokens of both end. These places
come from intersecting two sorted lists of end offsets: for each end in the shorter list the
search gallops through the longer one, in doubling steps and then by bisection. The common ends
cut both token lists into groups, and the ranks at the cuts tell which tokens lie in each.

No token of either vocabulary runs across the start of a word, so texts are aligned word by word
and repeated words are looked up. Other vocabularies and texts with doubled white space are
aligned whole.
"""

from __future__ import annotations

import hashlib
import json
import os
from array import array
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import accumulate, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.byte_bpe import LOOSE_SPACE
from tidewater.llm.texts import ROWS_AT_ONCE, map_texts
from tidewater.llm.token_counts import MARK, WordCounter
from tidewater.llm.word_ids import byte_letters
from tidewater.plans.session import written

REMEMBERED_WORDS = 300_000
TEXTS_AT_ONCE = 50
# Links up to which a group's tokens are paired one by one; larger groups count equal pairs first.
SMALL_GROUP = 256
ONE = array("q", [1])
# Most frequent id pairs that every task gets; all others are joined.
FREQUENT_PAIRS = 200_000
# The rules of byte-level vocabularies that cut texts before each word.
BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}


class Aligned(NamedTuple):
    """Tokens, groups and links of a text; ``pairs`` are id pairs (first id in the high half) and ``counts`` their links."""

    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    n_links: int = 0
    groups: str = ""
    pairs: bytes = b""
    counts: bytes = b""


def common_places(shorter: Sequence[int], longer: Sequence[int]) -> Iterator[tuple[int, int]]:
    """The places in both ascending lists of the values that they share."""
    at, size = 0, len(longer)
    for i, value in enumerate(shorter):
        step = 1
        while at + step < size and longer[at + step] < value:
            step *= 2
        at = bisect_left(longer, value, at + step // 2, min(size, at + step + 1))
        if at == size:
            return
        if longer[at] == value:
            yield i, at


class Aligner:
    """Aligns a byte-level vocabulary of the tokenizers library (A) with a sentencepiece model (B)."""

    def __init__(self, definition: bytes, model: bytes):
        self.definition, self.model = definition, model
        self._open()

    def __reduce__(self):
        return Aligner, (self.definition, self.model)

    def _open(self):
        from tokenizers import Tokenizer

        # a task has one core, where threads of the library only cost time
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.first = Tokenizer.from_str(self.definition.decode())
        self.first.encode_special_tokens = True
        values = {letter: byte for byte, letter in enumerate(byte_letters())}
        tokens = (self.first.id_to_token(i) or "" for i in range(self.first.get_vocab_size()))
        self.bytes_a = [bytes(map(values.__getitem__, token)) if set(token) <= set(values) else b"" for token in tokens]
        counter = WordCounter(self.model)
        self.second = counter.library
        self.bytes_b = [self._piece(i) for i in range(self.second.get_piece_size())]
        # every id as text, followed by each of the signs that can stand behind it
        self.written_ids = [f"{i}{sign}" for i in range(max(len(self.bytes_a), len(self.bytes_b))) for sign in ",|;"]
        self.written_sizes = np.array([len(one) for one in self.written_ids])
        self.sizes_a, self.sizes_b = (np.array([len(one) for one in held]) for held in (self.bytes_a, self.bytes_b))
        rules = json.loads(self.definition)
        self.by_word = counter.by_word and rules["normalizer"] is None and rules["pre_tokenizer"] == BYTE_LEVEL
        self.words: dict[str, tuple | None] = {}

    def _piece(self, i: int) -> bytes:
        piece = self.second.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if self.second.is_byte(i) else piece.replace(MARK, " ").encode()

    def aligned(self, text: str, a: list[int], b: list[int]) -> tuple | None:
        """The fields of ``Aligned`` for ``a``, ids of a space and ``text``, and ``b``; None if either changes bytes.

        Plain tuples of plain values are not traced by the garbage collector, however many are kept.
        """
        bytes_a, bytes_b = self.bytes_a, self.bytes_b
        held_a, held_b = [bytes_a[i] for i in a], [bytes_b[i] for i in b]
        if not b"".join(held_a) == b"".join(held_b) == b" " + text.encode():
            return None
        ends_a, ends_b = list(accumulate(map(len, held_a))), list(accumulate(map(len, held_b)))
        if len(a) <= len(b):
            cuts = common_places(ends_a, ends_b)
        else:
            cuts = ((i, j) for j, i in common_places(ends_b, ends_a))
        groups, pairs, repeats, from_a, from_b = [], [], {}, 0, 0
        for i, j in cuts:
            if i == from_a and j == from_b:
                x, y = a[i], b[j]
                groups.append(f"{x}|{y}")
                pairs.append(x << 32 | y)
            else:
                in_a, in_b = a[from_a : i + 1], b[from_b : j + 1]
                groups.append(",".join(map(str, in_a)) + "|" + ",".join(map(str, in_b)))
                if len(in_a) * len(in_b) <= SMALL_GROUP:
                    pairs += [x << 32 | y for x in in_a for y in in_b]
                else:
                    others = Counter(in_b).items()
                    for x, times in Counter(in_a).items():
                        for y, other_times in others:
                            repeats[len(pairs)] = times * other_times
                            pairs.append(x << 32 | y)
            from_a, from_b = i + 1, j + 1
        counts = ONE * len(pairs)
        for place, count in repeats.items():
            counts[place] = count
        links = sum(counts) if repeats else len(pairs)
        return len(a), len(b), len(groups), links, ";".join(groups), array("q", pairs).tobytes(), counts.tobytes()

    def _encoded(self, texts: list[str]) -> list[tuple | None]:
        a = self.first.encode_batch([" " + text for text in texts], add_special_tokens=False)
        b = self.second.encode(texts, num_threads=1)
        return self._aligned_together(texts, [x.ids for x in a], b)

    def _aligned_apart(self, odd: list[bool], texts: list[str], a: list[list[int]], b: list[list[int]]) -> list[tuple | None]:
        """``aligned`` for each ``odd`` text, the others together."""
        others = iter(self._aligned_together(*([x for x, alone in zip(side, odd) if not alone] for side in (texts, a, b))))
        return [self.aligned(*one) if alone else next(others) for alone, *one in zip(odd, texts, a, b, strict=True)]

    def _aligned_together(self, texts: list[str], a: list[list[int]], b: list[list[int]]) -> list[tuple | None]:
        """``aligned`` for many texts in one search for common ends, as if they were one text."""
        if not texts:
            return []
        wanted = [b" " + text.encode() for text in texts]
        last_a, last_b, last_byte = (np.cumsum(list(map(len, parts))) for parts in (a, b, wanted))
        ids_a, ids_b = (np.fromiter(chain.from_iterable(ids), "i8", last[-1]) for ids, last in ((a, last_a), (b, last_b)))
        ends_a, ends_b = np.cumsum(self.sizes_a[ids_a]), np.cumsum(self.sizes_b[ids_b])
        whole = b"".join(wanted)
        same = all(b"".join(map(held.__getitem__, chain.from_iterable(ids))) == whole for held, ids in ((self.bytes_a, a), (self.bytes_b, b)))
        if not (same and all(np.array_equal(ends[last - 1], last_byte) for ends, last in ((ends_a, last_a), (ends_b, last_b)))):
            held = zip(wanted, a, b, strict=True)
            odd = [not b"".join(map(self.bytes_a.__getitem__, x)) == b"".join(map(self.bytes_b.__getitem__, y)) == text for text, x, y in held]
            return self._aligned_apart(odd, texts, a, b)

        swapped = len(ids_a) > len(ids_b)
        places = common_places(*(ends.tolist() for ends in ((ends_b, ends_a) if swapped else (ends_a, ends_b))))
        cuts = np.fromiter(chain.from_iterable(places), "i8").reshape(-1, 2) + 1
        to_a, to_b = cuts.T[::-1] if swapped else cuts.T
        n_a, n_b = np.diff(to_a, prepend=0), np.diff(to_b, prepend=0)
        links, last_group = n_a * n_b, np.searchsorted(to_a, last_a, "right")
        if links.max() > SMALL_GROUP:
            odd = np.maximum.reduceat(links, np.append(0, last_group[:-1])) > SMALL_GROUP
            return self._aligned_apart(odd.tolist(), texts, a, b)

        group = np.repeat(np.arange(len(links)), links)
        at = np.arange(len(group)) - (np.cumsum(links) - links)[group]
        pairs = ids_a[(to_a - n_a)[group] + at // n_b[group]] << 32 | ids_b[(to_b - n_b)[group] + at % n_b[group]]
        # in the written groups all tokens of A stand before those of B
        signs_a, signs_b = np.zeros(len(ids_a), "i8"), np.zeros(len(ids_b), "i8")
        signs_a[to_a - 1], signs_b[to_b - 1] = 1, 2
        order = np.empty(len(ids_a) + len(ids_b), "i8")
        order[np.arange(len(ids_a)) + np.repeat(to_b - n_b, n_a)] = 3 * ids_a + signs_a
        order[np.arange(len(ids_b)) + np.repeat(to_a, n_b)] = 3 * ids_b + signs_b
        groups, pairs, ones = "".join(map(self.written_ids.__getitem__, order.tolist())), pairs.tobytes(), ONE.tobytes()
        last_letter = np.cumsum(self.written_sizes[order])[last_a + last_b - 1]
        last_link = np.cumsum(links)[last_group - 1]
        numbers = [np.diff(last, prepend=0).tolist() for last in (last_a, last_b, last_group, last_link)]
        spans = ([0, *last.tolist()] for last in (last_letter, 8 * last_link))
        letters, links_at = (list(zip(ends, ends[1:])) for ends in spans)
        return list(zip(
            *numbers, [groups[i : j - 1] for i, j in letters], [pairs[i:j] for i, j in links_at], [ones * n for n in numbers[3]], strict=True
        ))

    def _learn(self, words: set[str]) -> None:
        """Align all of ``words`` that are not known yet, in one call of each library."""
        new = [word for word in words if word not in self.words]
        if len(self.words) + len(new) > REMEMBERED_WORDS:
            self.words.clear()
            new = list(words)
        self.words.update(zip(new, self._encoded(new), strict=True))

    def _joined(self, words: list[str]) -> Aligned:
        parts = [self.words[word] for word in words]
        if None in parts:
            return Aligned()
        n_a, n_b, n_groups, n_links, groups, pairs, counts = zip(*parts)
        return Aligned(sum(n_a), sum(n_b), sum(n_groups), sum(n_links), ";".join(groups), b"".join(pairs), b"".join(counts))

    def align(self, texts: list[str]) -> Iterator[Aligned]:
        """The alignments of whole texts; empty if there are no tokens, or they don't give back the bytes."""
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            some = texts[start : start + TEXTS_AT_ONCE]
            split = [None if self._is_loose(text) else text.split(" ") for text in some]
            self._learn({word for words in split if words for word in words})
            for text, words in zip(some, split, strict=True):
                if not text:
                    yield Aligned()
                else:
                    yield self._joined(words) if words else Aligned(*(self._encoded([text])[0] or ()))

    def _is_loose(self, text: str) -> bool:
        """Whether a text can't be aligned word by word."""
        return not self.by_word or not text or text[0] == " " or MARK in text or LOOSE_SPACE.search(text) is not None


def align_texts(docs: DataFrame, definition: bytes, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row the id and ``groups``: ids of A and B that cover the same bytes, as ``a1,a2|b1;a3|b2``.

    A gets the text behind a space, as B adds one itself. Null and empty texts, and those whose
    tokens don't give back their bytes, have no groups.
    """
    aligner = docs.sparkSession.sparkContext.broadcast(Aligner(definition, model))
    return map_texts(docs, "groups STRING", lambda texts: [[one.groups for one in aligner.value.align(texts)]], id_col, text_col)


def _alignments(docs: DataFrame, definition: bytes, model: bytes) -> DataFrame:
    aligner = docs.sparkSession.sparkContext.broadcast(Aligner(definition, model))

    def compute(texts: list[str]) -> list:
        numbers, digests, a, b, counts = [], [], [], [], []
        for one in aligner.value.align(texts):
            numbers.append(one[:4])
            digests.append(hashlib.sha256(one.groups.encode()).hexdigest() if one.groups else "")
            pairs, place = np.unique(np.frombuffer(one.pairs, "i8"), return_inverse=True)
            a.append((pairs >> 32).astype("i4"))
            b.append(pairs.astype("i4"))
            counts.append(np.bincount(place, np.frombuffer(one.counts, "i8"), len(pairs)).astype("i8"))
        return [*zip(*numbers, strict=True), digests, a, b, counts]

    # ids of each side in a column of its own: their few distinct values are stored in about two bytes each
    columns = "n_a BIGINT, n_b BIGINT, n_groups BIGINT, n_links BIGINT, groups_sha256 STRING, a ARRAY<INT>, b ARRAY<INT>, counts ARRAY<BIGINT>"
    return map_texts(docs, columns, compute, "id").withColumn("row", F.monotonically_increasing_id())


def _rated_pairs(aligned: DataFrame) -> DataFrame:
    """Each id pair with the number of texts that link it, and whether no pair of its A id has more."""
    links = aligned.select(F.explode(F.arrays_zip("a", "b")).alias("link")).select("link.a", "link.b")
    counted = written(links.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")), "pair-counts")
    most = counted.groupBy("a").agg(F.max("n").alias("most"))
    return written(counted.join(most, "a").select("a", "b", "n", (F.col("n") == F.col("most")).alias("best")), "rated-pairs")


def _keys(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a.astype("i8") << 32 | b


def _known_sums(aligned: DataFrame, rated: DataFrame) -> DataFrame:
    """Sums over the links of frequent pairs, and the ``a``, ``b`` and ``counts`` that are left."""
    known = rated.orderBy(F.desc("n"), "a", "b").limit(FREQUENT_PAIRS).toPandas().sort_values(["a", "b"])
    known = [_keys(known["a"].to_numpy("i4"), known["b"].to_numpy("i4")), known["n"].to_numpy("i8"), known["best"].to_numpy(bool)]
    shared = aligned.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, totals, best = shared.value
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(start, ROWS_AT_ONCE)
                a, b, counts = (batch.column(i).flatten().to_numpy() for i in (1, 2, 3))
                pairs = _keys(a, b)
                ends = np.append(0, np.cumsum(batch.column(1).value_lengths().to_numpy()))
                at = np.searchsorted(keys, pairs).clip(0, max(0, len(keys) - 1))
                found = keys[at] == pairs
                sums = [np.diff(np.append(0, np.cumsum(counts * found * rating[at]))[ends]) for rating in (best, totals)]
                left = pa.array(np.append(0, np.cumsum(~found))[ends], pa.int32())
                rest = [pa.ListArray.from_arrays(left, pa.array(values[~found])) for values in (a, b, counts)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, sums), *rest], names=["row", "n_best", "count_sum", "a", "b", "counts"])

    schema = "row BIGINT, n_best BIGINT, count_sum BIGINT, a ARRAY<INT>, b ARRAY<INT>, counts ARRAY<BIGINT>"
    return aligned.select("row", "a", "b", "counts").mapInArrow(run, schema)


def alignment_statistics(docs: DataFrame, definition: bytes, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: the id, tokens by A and B, groups, links, and how usual the links are.

    A link is a token of A and one of B in the same group. The count of an id pair is the number
    of rows that link it. ``count_sum`` adds the counts of a row's links, and ``n_best`` says how
    many of its links have the highest count of their A id. ``groups_sha256`` is the digest of the
    groups that ``align_texts`` gives, and empty without tokens. Repeated rows count each.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    aligned = written(_alignments(texts, definition, model), "alignments")
    rated = _rated_pairs(aligned)
    sums = written(_known_sums(aligned, rated), "frequent-links")
    rest = sums.select("row", F.explode(F.arrays_zip("a", "b", "counts")).alias("link")).select("row", "link.*")
    rest = rest.join(rated, ["a", "b"]).groupBy("row").agg(
        F.sum(F.col("counts") * F.col("best").cast("bigint")).alias("rest_best"), F.sum(F.col("counts") * F.col("n")).alias("rest_sum")
    )
    both = aligned.join(sums.select("row", "n_best", "count_sum"), "row").join(rest, "row", "left")
    total = lambda known, others: (F.col(known) + F.coalesce(others, F.lit(0))).alias(known)
    return both.select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", total("n_best", "rest_best"), total("count_sum", "rest_sum"), "groups_sha256"
    )
