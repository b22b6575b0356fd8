"""Ranked search for words, skipping documents by joint bounds of term pairs (MaxScore).

The documents lie in shards, each with the places of all its terms. Before a shard is searched,
the terms of every item are paired, and for each pair the documents that hold both give the
highest score the two terms can add together. That is less than the sum of their own highest
scores where those come from different documents. Pairs are then set aside, lowest bound first,
as long as their bounds together stay below the k-th best score so far: no document that holds
only such terms can enter the ranking. The others are scored, and dropped once what is left to
add can't lift them any more. A task hands the k-th scores on from shard to shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.blocks import data_blocks, narrowed, packed, query_blocks, search_blocks, unpacked
from tidewater.llm.texts import Remembered, map_texts
from tidewater.plans.session import written

SHARD_PLACES = 1_000_000
ITEMS_EACH = 1_024
REMEMBERED_TERMS = 200_000
ROWS_AT_ONCE = 1_000
# Terms are runs of ASCII letters, digits and all characters beyond ASCII, with A-Z in lower case.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
RESULT = "item_id BIGINT, doc_id BIGINT, score BIGINT"


class Terms:
    """The terms of texts as signed 64-bit hashes."""

    def __init__(self):
        self.known = Remembered(xxhash.xxh3_64_intdigest, REMEMBERED_TERMS)

    def __reduce__(self):
        return Terms, ()

    def of(self, text: str) -> np.ndarray:
        found = text.encode().translate(TERM_BYTES).split()
        return np.fromiter(map(self.known.__getitem__, found), "u8", len(found)).view("i8")


def _pack_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    terms = Terms()
    ids, sizes, found, counts = [], [], [], []

    def shard() -> dict:
        all_terms = np.concatenate(found)
        order = np.argsort(all_terms, kind="stable")
        all_terms = all_terms[order]
        starts = np.append(0, np.flatnonzero(all_terms[1:] != all_terms[:-1]) + 1)
        distinct, starts = all_terms[starts], np.append(starts, len(order))
        docs = np.repeat(narrowed(np.arange(len(ids))), list(map(len, found)))
        data = packed(
            ids=np.array(ids), sizes=np.array(sizes), terms=distinct, starts=narrowed(starts),
            docs=docs[order], counts=narrowed(np.concatenate(counts)[order]),
        )
        return {"data": data, "documents": len(ids), "words": int(sum(sizes)), "terms": distinct, "holders": np.diff(starts)}

    for whole in batches:
        for start in range(0, whole.num_rows, ROWS_AT_ONCE):
            batch = whole.slice(start, ROWS_AT_ONCE)
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words = terms.of(text)
                if len(words):
                    distinct, count = np.unique(words, return_counts=True)
                    ids.append(doc_id)
                    sizes.append(len(words))
                    found.append(distinct)
                    counts.append(narrowed(count))
            if sum(map(len, found)) >= SHARD_PLACES:
                yield shard()
                ids, sizes, found, counts = [], [], [], []
    if ids:
        yield shard()


def _pack_items(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    table = pa.Table.from_batches(batches, pa.schema([("id", pa.int64()), ("terms", pa.list_(pa.int64())), ("weights", pa.list_(pa.int64()))]))
    if table.num_rows:
        terms = table["terms"].combine_chunks()
        yield {"data": packed(
            ids=table["id"].to_numpy(), starts=np.append(0, np.cumsum(terms.value_lengths().to_numpy())),
            terms=terms.flatten().to_numpy(), weights=table["weights"].combine_chunks().flatten().to_numpy(),
        )}


class Shard:
    """One shard of documents, with what each weighted term adds to their scores."""

    def __init__(self, data: dict[str, np.ndarray], documents: int, words: int):
        self.data = data
        self.length = 50 + 50 * data["sizes"] * documents // max(1, words)
        self.impacts = Remembered(self._impact)
        self.pairs = Remembered(self._pair)

    def _impact(self, term: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
        """The documents with a (term, weight), and its part of their scores."""
        at = np.searchsorted(self.data["terms"], term[0])
        if at == len(self.data["terms"]) or self.data["terms"][at] != term[0]:
            return np.empty(0, "i8"), np.empty(0, "i8")
        span = slice(*self.data["starts"][at : at + 2])
        docs, count = self.data["docs"][span].astype("i8"), self.data["counts"][span].astype("i8")
        return docs, term[1] * (1_000_000_000 * count // (1_000 * count + 20 * self.length[docs]))

    def _pair(self, pair: tuple) -> int:
        """The most that the terms of a pair add to one document together."""
        (docs, scores), *other = (self.impacts[term] for term in pair)
        most = int(scores.max(initial=0))
        if other:
            (other_docs, other_scores), = other
            _, a, b = np.intersect1d(docs, other_docs, assume_unique=True, return_indices=True)
            most = max(most, int(other_scores.max(initial=0)), int((scores[a] + other_scores[b]).max(initial=0)))
        return most

    def search(self, terms: list[tuple[int, int]], k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best documents, none below ``least``, which is at least 1."""
        terms = sorted(term for term in terms if len(self.impacts[term][0]))
        pairs = [tuple(terms[i : i + 2]) for i in range(0, len(terms), 2)]
        pairs = sorted((self.pairs[pair], pair) for pair in pairs)
        bounds = np.cumsum([bound for bound, _ in pairs])
        aside = int(np.searchsorted(bounds, least))  # these pairs alone stay below the least score
        scores = np.zeros(len(self.length), "i8")
        for _, pair in pairs[aside:]:
            for term in pair:
                docs, added = self.impacts[term]
                scores[docs] += added
        docs = np.flatnonzero(scores)
        for i in reversed(range(aside)):
            docs = docs[scores[docs] + bounds[i] >= least]
            if not len(docs):
                break
            for term in pairs[i][1]:
                holders, added = self.impacts[term]
                at = np.searchsorted(holders, docs).clip(0, len(holders) - 1)
                scores[docs] += np.where(holders[at] == docs, added[at], 0)
        docs = docs[scores[docs] >= least]
        if len(docs) > k:
            docs = docs[scores[docs] >= np.partition(scores[docs], -k)[-k]]
        ids = self.data["ids"][docs]
        best = np.lexsort((ids, -scores[docs]))[:k]
        return ids[best], scores[docs][best]


def rank_documents(
    docs: DataFrame, items: DataFrame, k: int, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """For each item its ``k`` best documents: item id, ``rank`` from 1, document id and ``score``.

    Of N documents with terms, a term in ``df`` weighs ``w = floor(1000 ln((2N + 2) / (2 df + 1)))``.
    Each of an item's terms, counted once, adds ``w * (10**9 tf // (1000 tf + 20 m))``, where ``tf``
    is its count in the document and ``m = 50 + 50 n N // L`` compares the document's n terms with
    all L. Equal scores go by the smaller id; documents without any of the terms don't rank.

    Null and empty texts have no terms. Rows of one item id are one item. Repeated documents rank
    each; rows without an id are left out. Terms are compared by 64-bit hashes.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL AND text IS NOT NULL")
    index = data_blocks(docs, _pack_documents, "lexical-shards", ", documents BIGINT, words BIGINT, terms ARRAY<BIGINT>, holders ARRAY<BIGINT>")
    documents, words = (n or 0 for n in index.agg(F.sum("documents"), F.sum("words")).first())

    split = Terms()
    asked = items.select(F.col(item_col).cast("bigint").alias("id"), F.col(item_text_col).alias("text")).where("id IS NOT NULL")
    asked = map_texts(asked, "terms ARRAY<BIGINT>", lambda texts: [[np.unique(split.of(text)) for text in texts]], "id")
    asked = written(asked.select("id", F.explode("terms").alias("term")).distinct(), "lexical-terms")
    holders = index.select(F.explode(F.arrays_zip("terms", "holders")).alias("t")).select(F.col("t.terms").alias("term"), F.col("t.holders").alias("n"))
    holders = holders.join(asked.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("n").alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(documents) + 2) / (2 * F.col("df") + 1))).cast("bigint")
    weighted = asked.join(holders, "term").groupBy("id").agg(F.collect_list(F.struct("term", weight.alias("weight"))).alias("t"))
    weighted = weighted.select("id", F.col("t.term").alias("terms"), F.col("t.weight").alias("weights"))
    blocks, count = query_blocks(weighted, "id", ITEMS_EACH, _pack_items, "lexical-items")
    known: dict[int, np.ndarray] = {}  # k-th scores by item block, kept while a task lasts

    def search(data: bytes, number: int, block: bytes) -> pa.Table:
        shard, asked = Shard(unpacked(data), documents, words), unpacked(block)
        least = known.setdefault(number, np.ones(len(asked["ids"]), "i8"))
        terms = list(zip(asked["terms"].tolist(), asked["weights"].tolist()))
        found = []
        for i, item in enumerate(asked["ids"]):
            ids, scores = shard.search(terms[asked["starts"][i] : asked["starts"][i + 1]], k, int(least[i]))
            if len(ids) == k:
                least[i] = max(least[i], scores[-1])
            found.append((np.full(len(ids), item), ids, scores))
        item_ids, ids, scores = map(np.concatenate, zip(*found))
        return pa.table({"item_id": item_ids, "doc_id": ids, "score": scores})

    found = search_blocks(index, blocks, count, search, RESULT)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    best = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return best.select(F.col("item_id").alias(item_col), "rank", F.col("doc_id").alias(id_col), "score")
