"""Exact Jaccard join of documents on word shingles, with adaptive multi-match prefixes.

All shingles have one order, rarest first. If two sets are similar enough, their beginnings
in that order share shingles: with prefixes of ``n - needed + m`` shingles they share at least
``m``. A document whose prefix holds frequent shingles would meet many others, so it gets a
larger ``m``: a longer prefix, but partners must share that many before they are verified.

The order needs frequencies only as a rule of thumb, and any order gives the same links. A
first pass counts frequent words, and frequent shingles within large batches; both lists are
bounded. The shingles that many copies of a passage share are thus late in the order.

Copies and near copies come in large groups. Documents with equal sets are joined first. Then
each document is verified against one leader, the least changed holder of its prefix
shingles, which ties most groups together. Only documents that are still in different
groups form further pairs, so no group is expanded into all its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.texts import ROWS_AT_ONCE, Remembered
from tidewater.plans.session import written

# Bounds of the two lists of frequencies that every task gets.
FREQUENT_SHINGLES = 100_000
FREQUENT_WORDS = 50_000
# Shingles that a task gathers before it reports the frequent ones among them.
BATCH_SHINGLES = 1_000_000
REMEMBERED_WORDS = 200_000
REPORTED_COUNT = 3
RARE_WORD = 20  # level of words that are not in the list: up to 1 in 2**20
MOST_MATCHES = 8
# Chance partners grow with the set, and so do the matches asked for.
SHINGLES_PER_MATCH = 32
LEVEL_BITS = 6
ODD = np.uint64(0x9E3779B97F4A7C15)


def word_hash(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word)


class Shingler:
    """Distinct shingles of texts as 64-bit hashes, and their order from rare to frequent.

    Words are runs of characters other than ASCII white space, with A-Z in lower case. A text
    with fewer words than a shingle has one shingle of all its words; without words, none.
    """

    def __init__(self, words_each: int, total_words: int = 1, words: dict[int, int] | None = None,
                 shingles: np.ndarray | None = None, counts: np.ndarray | None = None):
        self.words_each = words_each
        self.total_level = math.log2(max(1, total_words))
        self.levels = words or {}
        self.shingles = np.empty(0, "u8") if shingles is None else shingles
        self.counts = np.empty(0, "f8") if counts is None else counts
        self._open()

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "known"}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self._open()

    def _open(self):
        self.known = Remembered(self._word, REMEMBERED_WORDS)

    def _word(self, word: bytes) -> int:
        """The word's hash, with its level (-log2 of its share of all words) in the low bits."""
        hashed = word_hash(word) >> LEVEL_BITS << LEVEL_BITS
        return hashed | self.levels.get(hashed, RARE_WORD)

    def words(self, text: str) -> np.ndarray:
        split = text.encode().lower().split()
        return np.fromiter(map(self.known.__getitem__, split), "u8", len(split))

    def shingle(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct shingle hashes in ascending order, and the sum of word levels of each."""
        if not len(words):
            return words, words
        size = min(self.words_each, len(words))
        n = len(words) - size + 1
        hashes, levels = np.full(n, size, "u8"), np.zeros(n, "u8")
        low = np.uint64((1 << LEVEL_BITS) - 1)
        for k in range(size):
            part = words[k : k + n]
            hashes = (hashes ^ (part & ~low)) * ODD
            hashes ^= hashes >> np.uint64(29)
            levels += part & low
        distinct, first = np.unique(hashes, return_index=True)
        return distinct, levels[first]

    def ordered(self, words: np.ndarray) -> np.ndarray:
        """The distinct shingles in the common order: log2 of the expected count, then the hash."""
        distinct, levels = self.shingle(words)
        if not len(distinct):
            return distinct
        level = np.maximum(0, self.total_level - levels.astype("f8"))
        if len(self.shingles):
            at = np.searchsorted(self.shingles, distinct).clip(0, len(self.shingles) - 1)
            level = np.maximum(level, np.where(self.shingles[at] == distinct, self.counts[at], 0))
        level = np.minimum(level, 31).astype("u8")
        return np.sort((level << np.uint64(58)) | (distinct >> np.uint64(6)))


def needed(n: int, percent: int) -> int:
    """Least number of shared shingles for a set of ``n`` in any similar pair."""
    return -(-percent * n // 100)


def prefix_matches(ordered: np.ndarray, percent: int) -> int:
    """How many prefix shingles partners must share, by the expected number of chance partners."""
    n = len(ordered)
    first = ordered[: n - needed(n, percent) + 1]
    cost = float(np.exp2((first >> np.uint64(58)).astype("f8")).sum()) - len(first)
    asked = 1 + n // SHINGLES_PER_MATCH + int(math.log2(1 + cost / 64))
    return max(1, min(MOST_MATCHES, needed(n, percent), asked))


def _signed(values: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(values).view("i8")


def _frequent(values: list[np.ndarray], least: int) -> tuple[np.ndarray, np.ndarray]:
    """The values found at least ``least`` times, and their counts. Empties the list, to save memory."""
    joined = np.concatenate(values)
    values.clear()
    joined.sort()
    starts = np.flatnonzero(np.concatenate([[True], joined[1:] != joined[:-1]])) if len(joined) else np.empty(0, "i8")
    counts = np.diff(starts, append=len(joined))
    return joined[starts[counts >= least]], counts[counts >= least]


def _survey(docs: DataFrame, shingler: Shingler) -> DataFrame:
    """Rows of three kinds: documents with size and signature, frequent words, frequent shingles."""
    shared = docs.sparkSession.sparkContext.broadcast(shingler)

    def rows(kind: int, ids, keys, counts) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(ids), kind, "i4")), pa.array(ids, pa.int64()), pa.array(keys, pa.int64()), pa.array(counts, pa.int64())],
            names=["kind", "id", "key", "n"],
        )

    def report(words: list[np.ndarray], sets: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        for kind, values, least in ((1, words, max(2, sum(map(len, words)) >> 15)), (2, sets, REPORTED_COUNT)):
            keys, counts = _frequent(values, least)
            yield rows(kind, np.zeros(len(keys), "i8"), _signed(keys), counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, sets, gathered = [], [], 0
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch, signatures, sizes = whole.slice(start, ROWS_AT_ONCE), [], []
                for text in batch.column(1).to_pylist():
                    words.append(shared.value.words(text or ""))
                    sets.append(shared.value.shingle(words[-1])[0])
                    sizes.append(len(sets[-1]))
                    signatures.append(xxhash.xxh3_64_intdigest(sets[-1].tobytes()))
                    gathered += sizes[-1]
                yield rows(0, batch.column(0).to_numpy(), _signed(np.array(signatures, "u8")), sizes)
                if gathered >= BATCH_SHINGLES:
                    yield from report(words, sets)
                    words, sets, gathered = [], [], 0
        if words:
            yield from report(words, sets)

    return docs.mapInArrow(run, "kind INT, id BIGINT, key BIGINT, n BIGINT")


def _with_frequencies(facts: DataFrame, words_each: int) -> Shingler:
    """A shingler that knows the most frequent words and shingles, a bounded number of each."""

    def top(kind: int, most: int):
        counts = facts.where(F.col("kind") == kind).groupBy("key").agg(F.sum("n").alias("n"))
        return counts.orderBy(F.desc("n"), "key").limit(most).toPandas()

    words, shingles = top(1, FREQUENT_WORDS), top(2, FREQUENT_SHINGLES).sort_values("key")
    total = max(1, int(words["n"].sum()))
    low = (1 << LEVEL_BITS) - 1
    levels = {
        int(key) & ~low: min(RARE_WORD, round(math.log2(total / n)))
        for key, n in zip(words["key"].to_numpy("i8").view("u8"), words["n"], strict=True)
    }
    keys = shingles["key"].to_numpy("i8").view("u8")
    order = np.argsort(keys)
    return Shingler(words_each, total, levels, keys[order], np.log2(shingles["n"].to_numpy("f8"))[order])


def _prefixes(docs: DataFrame, shingler: Shingler, percent: int) -> DataFrame:
    """Per document: set size, matches asked for, and the prefix in order."""
    shared = docs.sparkSession.sparkContext.broadcast(shingler)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch, made = whole.slice(start, ROWS_AT_ONCE), []
                for text in batch.column(1).to_pylist():
                    ordered = shared.value.ordered(shared.value.words(text or ""))
                    matches = prefix_matches(ordered, percent) if len(ordered) else 0
                    made.append((len(ordered), matches, _signed(ordered[: len(ordered) - needed(len(ordered), percent) + matches])))
                sizes, matches, prefixes = zip(*made, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(sizes, pa.int32()), pa.array(matches, pa.int32()), pa.array(prefixes, pa.list_(pa.int64()))],
                    names=["id", "n", "matches", "prefix"],
                )

    return docs.mapInArrow(run, "id BIGINT, n INT, matches INT, prefix ARRAY<BIGINT>")


def _sets(docs: DataFrame, words_each: int) -> DataFrame:
    """The distinct shingles of each document."""
    shared = docs.sparkSession.sparkContext.broadcast(Shingler(words_each))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(start, ROWS_AT_ONCE)
                sets = [_signed(shared.value.shingle(shared.value.words(t or ""))[0]) for t in batch.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], names=["id", "shingles"])

    return docs.mapInArrow(run, "id BIGINT, shingles ARRAY<BIGINT>")


def _can_match(percent: int, at: Column, other_at: Column) -> Column:
    """Whether two sets can be similar enough whose first shared shingles are at these places.

    Of both sets together, ``percent / (100 + percent)`` must be shared, so only so many
    shingles of either set may come before the first shared one.
    """
    shared = _least_common(percent, F.col("n"), F.col("other_n"))
    return (at <= F.col("n") - shared) & (other_at <= F.col("other_n") - shared)


def _least_common(percent: int, n: Column, other_n: Column) -> Column:
    """How many shingles two similar sets of these sizes share at least."""
    return F.ceil((n + other_n) * percent / (100.0 + percent) - 1e-9)


def _most_common(in_prefixes: Column) -> Column:
    """How many shingles the sets ``a`` and ``b`` can share, by the number that their prefixes share.

    Both prefixes hold all shingles of their sets up to the place in the order where the first
    of them ends. What the sets share beyond it lies in the rest of that set.
    """
    a_ends_first = F.element_at("of_a", -1) <= F.element_at("of_b", -1)
    rest = F.when(a_ends_first, F.col("n_a") - F.size("of_a")).otherwise(F.col("n_b") - F.size("of_b"))
    return in_prefixes + rest


def _largest_partner(percent: int) -> Column:
    """The size of the largest set that can be similar enough if the first shared shingle is at ``at``."""
    share = percent / (100.0 + percent)
    return F.floor((F.col("n") - F.col("at")) / share - F.col("n") + 1e-6)


def _other(rows: DataFrame) -> DataFrame:
    return rows.select("token", *[F.col(c).alias(f"other_{c}") for c in rows.columns if c != "token"])


def _verified(pairs: DataFrame, docs: DataFrame, words_each: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose whole sets are similar enough.

    Only the texts of documents in pairs are read into sets. Their ids are a table of known
    size, so Spark broadcasts them where they are few and shuffles otherwise.
    """
    pairs = written(pairs, "pairs")
    ids = written(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "paired-ids")
    sets = written(_sets(docs.join(ids, "id", "left_semi"), words_each), "paired-sets")
    a = sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
    b = sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    return pairs.join(a, "a").join(b, "b").withColumn("common", common).where(
        100 * F.col("common") >= percent * (F.size("of_a") + F.size("of_b") - F.col("common"))
    ).select("a", "b")


def _leader_pairs(shared: DataFrame, percent: int) -> DataFrame:
    """Each document with the leader of most of its prefix shingles, if it shares half of them.

    A shingle's leader is the holder where it comes first: the one with the fewest rare
    shingles before it, as changed copies have.
    """
    leaders = shared.groupBy("token").agg(F.min(F.struct("at", "id", "n", "matches")).alias("l")).select(
        "token", F.col("l.id").alias("other_id"), F.col("l.at").alias("other_at"),
        F.col("l.n").alias("other_n"), F.col("l.matches").alias("other_matches"),
    )
    led = shared.join(leaders, "token").where(F.col("id") != F.col("other_id"))
    led = led.groupBy("id", "other_id", "n", "other_n", "matches").agg(
        F.count(F.lit(1)).alias("common"), F.min("at").alias("at"), F.min("other_at").alias("other_at")
    )
    prefix = F.col("n") - F.ceil(F.col("n") * percent / 100.0 - 1e-9) + F.col("matches")
    return led.where((2 * F.col("common") >= prefix) & _can_match(percent, F.col("at"), F.col("other_at"))).groupBy(F.col("id").alias("a")).agg(
        F.max(F.struct("common", "other_id"))["other_id"].alias("b")
    )


def _pairs_between_groups(shared: DataFrame, prefixes: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """All pairs in different groups that share as many prefix shingles as asked for.

    Groups that meet at a shingle are found first, from one row for each group, so a shingle
    whose holders are all in one group makes no pairs. Only the first shingle that a pair shares
    has to bring it together, and the later it stands in a set, the smaller partners must be. So
    late places, where frequent shingles stand, bring few groups together.
    """
    tokens = shared.withColumn("reach", _largest_partner(percent)).where(100 * F.col("reach") >= percent * F.col("n"))
    tokens = tokens.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    ends = tokens.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    tokens = written(tokens.join(ends.where(F.col("low") != F.col("high")).select("token"), "token"), "open-shingles")
    held = tokens.groupBy("token", "component").agg(F.min("n").alias("least"), F.max("reach").alias("reach"))
    meets = held.join(_other(held), "token").where(
        (F.col("component") < F.col("other_component"))
        & (F.col("reach") >= F.col("other_least")) & (F.col("other_reach") >= F.col("least"))
    ).select("token", "component", "other_component")
    pairs = tokens.join(meets, ["token", "component"]).join(_other(tokens), ["token", "other_component"])
    pairs = pairs.where(_can_match(percent, F.col("at"), F.col("other_at"))).select(
        F.col("id").alias("a"), F.col("other_id").alias("b")
    ).distinct()
    a, b = (
        prefixes.select(
            F.col("id").alias(side), F.col("n").alias(f"n_{side}"), F.col("matches").alias(f"asked_{side}"), F.col("prefix").alias(f"of_{side}")
        ) for side in "ab"
    )
    common = F.size(F.array_intersect("of_a", "of_b"))
    enough = (common >= F.least("asked_a", "asked_b")) & (_most_common(common) >= _least_common(percent, F.col("n_a"), F.col("n_b")))
    return pairs.join(a, "a").join(b, "b").where(enough).select("a", "b")


def link_documents(
    docs: DataFrame, words_each: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per row: the id, ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    Two documents link when their shared shingles are at least ``percent`` of all shingles of
    both. Documents without words, null texts included, link with nothing. Sets are compared by
    64-bit hashes. Rows with one id count as linked. Rows without an id link with nothing, and
    both their columns are null.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    unnamed = docs.where(F.col("id").isNull()).select("id", F.lit(None).cast("bigint"), F.lit(None).cast("bigint"))
    docs = docs.where(F.col("id").isNotNull())
    facts = written(_survey(docs, Shingler(words_each)), "shingle-survey")
    rows = facts.where(F.col("kind") == 0).select("id", "key", "n")
    equal = written(rows.where(F.col("n") > 0).groupBy("key", "n").agg(F.min("id").alias("id")), "distinct-sets")

    prefixes = _prefixes(docs, _with_frequencies(facts, words_each), percent).where(F.col("n") > 0)
    prefixes = written(prefixes.join(equal.select("id"), "id"), "prefixes")
    tokens = prefixes.select("id", "n", "matches", F.posexplode("prefix").alias("at", "token"))
    several = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("holders")).where(F.col("holders") > 1)
    shared = written(tokens.join(several.select("token"), "token"), "shared-shingles")
    links = written(_verified(_leader_pairs(shared, percent), docs, words_each, percent), "leader-links")
    pairs = _pairs_between_groups(shared, prefixes, connected_components(links), percent)
    links = links.unionByName(_verified(pairs, docs, words_each, percent))
    components = connected_components(links).withColumnRenamed("id", "first")

    result = equal.withColumnRenamed("id", "first")
    result = result.join(components, "first", "left").withColumn("component", F.coalesce("component", "first"))
    result = written(result.select("key", "n", "component"), "set-components")
    linked = rows.join(result, ["key", "n"], "left").select("id", "n", F.coalesce("component", "id"))
    return linked.union(unnamed).toDF(id_col, "n_shingles", "component_id")


def keep_first_of_each(docs: DataFrame, words_each: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of its component, with their columns."""
    linked = link_documents(docs, words_each, percent, id_col, text_col)
    copies = written(linked.where(F.col(id_col) != F.col("component_id")).select(id_col), "near-copies")
    return docs.join(copies, id_col, "left_anti").select(docs.columns)
