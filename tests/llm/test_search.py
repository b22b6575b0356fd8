"""Searches against brute force. All vectors and texts are made up for the test."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from tidewater.llm import lexical_search, vector_search
from tidewater.llm.blocks import unpacked


def test_highest_products_equal_brute_force(spark, monkeypatch):
    draw = np.random.default_rng(6)
    vectors = np.round(draw.normal(size=(300, 6)), 1)
    vectors[250:] = vectors[:50]  # equal vectors, so that scores tie
    odd = [None, [float("nan")] * 6, [None] * 6, [float("inf")] * 6, []]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(300 + i, v, "x") for i, v in enumerate(odd)] + [(None, [1.0] * 6, "x")]
    table = spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>, score STRING").repartition(3)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 20)
    numbers = np.floor(256 * vectors).astype("i8")
    numbers = np.vstack([numbers, np.zeros((5, 6), "i8")])
    ids = [*range(300), 304]
    want = []
    for q in ids[::5] + [304]:
        best = sorted((-int(numbers[q] @ numbers[i]), i) for i in ids if i != q)[:5]
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    got = vector_search.highest_products(table, table.where("vec_id % 5 = 0 OR vec_id = 304"), 5)
    assert sorted(map(tuple, got.collect())) == sorted(set(want))
    assert vector_search.highest_products(table.limit(0), table, 5).isEmpty()
    assert vector_search.highest_products(table, table.limit(0), 5).isEmpty()


def test_tree_search_is_exact_for_any_leaf_size_and_large_numbers():
    draw = np.random.default_rng(7)
    for scale, leaf in ((50, 4), (2**28, 16), (1, 1_000)):
        rows = draw.integers(-scale, scale, (200, 4))
        tree = vector_search.ball_tree(rows, leaf)
        order = tree["order"]
        tree |= {"ids": order, "numbers": rows[order]}
        query, score, vec_id = vector_search.search_tree(tree, np.arange(200), rows, 3, np.full(200, -np.inf))
        products = rows @ rows.T
        for q in range(0, 200, 17):
            want = sorted((-int(products[q, i]), i) for i in range(200) if i != q)[:3]
            assert list(zip((-score[query == q]).tolist(), vec_id[query == q].tolist())) == want


def ranking_by_definition(docs, items, k):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    lower = lambda text: re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    held = {i: Counter(term.findall(lower(text))) for i, text in docs}
    held = {i: c for i, c in held.items() if c}
    documents, words = len(held), sum(sum(c.values()) for c in held.values())
    df = Counter(t for c in held.values() for t in c)
    rows = []
    for item, text in items:
        scores = []
        for i, counts in held.items():
            m = 50 + 50 * sum(counts.values()) * documents // words
            score = sum(
                math.floor(1000 * math.log((2 * documents + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 20 * m))
                for t in set(term.findall(lower(text))) if t in counts
            )
            scores += [(-score, i)] if score else []
        rows += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return rows


def test_ranking_equals_brute_force(spark, monkeypatch):
    draw = random.Random(8)
    words = [f"w{i}" for i in range(60)] + ["É", "日本", "Don't", "A-b", "K"]
    chances = [1 / (i + 1) for i in range(len(words))]
    text = lambda n: " ".join(draw.choices(words, chances, k=n))
    docs = list(enumerate([None, "", "?!", "w1", "W1", *(text(draw.randint(1, 60)) for _ in range(400))]))
    items = list(enumerate([None, "", "nowhere", "w1 w1 W1", *(text(draw.randint(1, 12)) for _ in range(40))]))
    monkeypatch.setattr(lexical_search, "ITEMS_EACH", 10)
    monkeypatch.setattr(lexical_search, "SHARD_PLACES", 500)
    monkeypatch.setattr(lexical_search, "ROWS_AT_ONCE", 50)
    table = spark.createDataFrame([(*row, "x") for row in docs], "doc_id BIGINT, text STRING, score STRING").repartition(2)
    asked = spark.createDataFrame(items, "item_id BIGINT, text STRING")
    got = sorted(map(tuple, lexical_search.rank_documents(table, asked, 7).collect()))
    assert got == ranking_by_definition(docs, items, 7)
    assert lexical_search.rank_documents(table.limit(0), asked, 7).isEmpty()
    assert lexical_search.rank_documents(table, asked.limit(0), 7).isEmpty()


def test_bounds_skip_nothing_that_ranks():
    """Searching with the k-th score known beforehand gives the same ranking."""
    draw = random.Random(9)
    texts = [" ".join(draw.choices("abcdefghij", range(1, 11), k=draw.randint(1, 9))) for _ in range(300)]
    block, = lexical_search._pack_documents([pa.RecordBatch.from_pydict({"id": list(range(300)), "text": texts})])
    shard = lexical_search.Shard(lexical_search.unpacked(block["data"]), 300, block["words"])
    for _ in range(50):
        terms = [(int(t), draw.randint(0, 3000)) for t in np.unique(lexical_search.Terms().of(" ".join(draw.sample("abcdefghijk", 5))))]
        ids, scores = shard.search(terms, 10, 1)
        again = shard.search(terms, 10, int(scores[-1]))
        assert (again[0] == ids).all() and (again[1] == scores).all()


def test_lexical_shards_hold_places_in_small_numbers():
    batch = pa.RecordBatch.from_pydict({"id": list(range(300)), "text": ["b b a"] * 300})
    shard, = lexical_search._pack_documents(iter([batch]))
    data = unpacked(shard["data"])
    assert (data["docs"].dtype, data["counts"].dtype) == ("u2", "u1")
    assert data["docs"].tolist() == [*range(300)] * 2 and sorted(data["counts"].tolist()) == [1] * 300 + [2] * 300
