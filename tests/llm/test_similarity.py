"""Similarity joins, line dedup and the ranking on small inputs. All texts are made up for the test."""

import random

import numpy as np
import pytest

from pyspark.sql import functions as F

from tidewater.llm import line_dedup, ngram_join, quality_ranking, vector_join


def components(links, ids):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_near_copies_equal_brute_force(spark):
    draw = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [None, "", "one", "One", "two words"]
    for _ in range(12):
        original = draw.choices(vocabulary, k=draw.randint(5, 150))
        for _ in range(6):
            changed = list(original)
            for _ in range(draw.randint(0, 3)):
                changed[draw.randrange(len(changed))] = draw.choice(vocabulary)
            texts.append(" ".join(changed))
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    links = [
        (a, b) for a in range(len(sets)) for b in range(a)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b])
    ]
    want = components(links, range(len(texts)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.link_documents(docs, 3, 90).collect()}
    assert got == {i: (len(sets[i]), want[i]) for i in want}


def test_near_copies_of_odd_rows(spark):
    """Missing and repeated ids, a very long text, clashing column names, and no rows at all."""
    long = " ".join(f"w{i}" for i in range(30_000))
    rows = [(None, "a b c d"), (1, "a b c d"), (2, "a b c d"), (2, "e f g h"), (3, "e f g h"), (4, long), (5, long + " more"), (6, None)]
    docs = spark.createDataFrame([(*row, 7, 8) for row in rows], "doc_id BIGINT, text STRING, id INT, component_id INT")
    got = sorted(((r.doc_id, r.component_id) for r in ngram_join.link_documents(docs, 3, 90).collect()), key=repr)
    assert got == sorted([(None, None), (1, 1), (2, 1), (2, 1), (3, 1), (4, 4), (5, 4), (6, 6)], key=repr)
    assert {r.doc_id for r in ngram_join.keep_first_of_each(docs).collect()} == {None, 1, 4, 6}
    assert ngram_join.link_documents(docs.limit(0)).isEmpty()


def test_vector_links_equal_brute_force(spark):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(6, 8))
    vectors = [*(centres[draw.integers(6, size=60)] + 0.3 * draw.normal(size=(60, 8))), centres[0], centres[0], 2 * centres[0]]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 8, [float("nan")] * 8, [None] * 8]
    units = np.stack(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = units @ units.T >= 0.9
    want = components([(a, b) for a, b in np.argwhere(linked).tolist()], range(len(rows)))
    frame = spark.createDataFrame([*rows, *((100 + i, v) for i, v in enumerate(odd))], "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_join.link_vectors(frame, 0.9, pivots=4, block_rows=16).collect()}
    assert got == {i: (int(linked[i].sum()) - 1, want[i]) for i in want} | {100 + i: (0, 100 + i) for i in range(len(odd))}


def test_long_repeated_passages_go(spark):
    passage = "\n".join(" ".join(f"p{line}x{i}" for i in range(30)) for line in range(3))
    rows = [(1, f"first text\n{passage}\nits end"), (2, f"other words\nhere\n{passage}\nlast line"), (3, "its end\nAll rights reserved."),
            (4, "All rights reserved."), (5, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    got = {r.doc_id: (r.text, r.removed_lines, r.first_ids) for r in line_dedup.remove_repeats(docs).collect()}
    want = {i: (text, 0, None) for i, text in rows} | {2: ("other words\nhere\nlast line", 3, [1])}
    assert got == want


def words(name, n):
    return " ".join(f"{name}{i}" for i in range(n))


def left_words(spark, texts):
    """The words that stay of each text, line by line, without blank lines."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")
    rows = line_dedup.remove_repeats(docs).orderBy("doc_id").collect()
    return [[line for line in r.text.split("\n") if line.strip()] for r in rows]


def test_blank_lines_do_not_part_a_repeated_passage(spark):
    paragraphs = [words(name, 40) for name in "abc"]
    passage = "\n\n".join(paragraphs)
    got = left_words(spark, [f"first text\n\n{passage}\n\nits end", f"other words\n\n{passage}\n\nlast line"])
    assert got == [["first text", *paragraphs, "its end"], ["other words", "last line"]]


def test_repeated_passages_of_short_lines_go_whole(spark):
    passage = [words(f"verse{i}x", 10) for i in range(6)]
    texts = [[*(words(f"{name}{i}x", 6) for i in range(4)), *passage, *(words(f"{name}{i}y", 6) for i in range(4))] for name in "abcdef"]
    got = left_words(spark, ["\n".join(text) for text in texts])
    assert got == [texts[0], *(text[:4] + text[10:] for text in texts[1:])]


def test_frequent_lines_side_by_side_stay(spark):
    lines = [words(name, 20) for name in ("licence", "menu", "notice")]
    texts = [["one text", lines[0]], ["two texts", lines[1]], ["three texts", lines[2]], ["own words", *lines, "the end"]]
    assert left_words(spark, ["\n".join(text) for text in texts]) == texts


def removed_by_definition(texts, passage_words):
    """Lines in any range with enough words that an earlier place, not overlapping it, holds."""
    texts = [text.split("\n") for text in texts]
    full = [[i for i, line in enumerate(text) if line.strip()] for text in texts]
    seen, removed = {}, [set() for _ in texts]
    for doc, (text, places) in enumerate(zip(texts, full)):
        for a in range(len(places)):
            for b in range(a, len(places)):
                held = tuple(text[i] for i in places[a : b + 1])
                if sum(len(line.split()) for line in held) >= passage_words:
                    first = seen.setdefault(held, (doc, b))
                    if first[0] < doc or first[1] < a:
                        removed[doc] |= set(range(places[a], places[b] + 1))
        for a, b in zip(places, places[1:]):
            if {a, b} <= removed[doc]:
                removed[doc] |= set(range(a, b))
    return ["\n".join(line for i, line in enumerate(text) if i not in gone) for text, gone in zip(texts, removed)]


def test_removed_passages_equal_brute_force(spark):
    draw = random.Random(5)
    lines = ["", " ", *(words(f"l{i}x", n) for i, n in enumerate((3, 8, 12, 20, 20, 24, 30, 49, 50, 70)))]
    texts = ["\n".join(draw.choices(lines, k=draw.randint(1, 14))) for _ in range(150)]
    texts.append("\n".join([lines[4]] * 12))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")
    got = [r.text for r in line_dedup.remove_repeats(docs).orderBy("doc_id").collect()]
    assert got == removed_by_definition(texts, 50)


@pytest.mark.parametrize("labelled", [True, False])
def test_ranking_parts_held_out_documents(spark, labelled):
    draw = random.Random(2)
    word = lambda: "".join(draw.choices("abcdefgh", k=5))
    rows = [(i, " ".join(word() + ("###" if i % 2 else "") for _ in range(40)), (i + 1) % 2) for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, quality INT")
    model = quality_ranking.fit_quality(docs, docs.where("doc_id < 40" if labelled else "false"))
    scored = quality_ranking.score_documents(docs, model).join(docs, "doc_id").where("doc_id >= 40").collect()
    assert all(r.predicted == (r.quality if labelled else 1) for r in scored)


def test_ranking_learns_from_every_labelled_document(spark):
    ids = spark.range(12_000).withColumnRenamed("id", "doc_id")
    text = F.when(F.col("doc_id") % 2 == 0, "plain words here").otherwise("plain ### here")
    docs = ids.select("doc_id", text.alias("text"), ((F.col("doc_id") + 1) % 2).cast("int").alias("quality"))
    measured = []
    written = quality_ranking.written

    def counted(df, name):
        table = written(df, name)
        measured.append(table.count())
        return table

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(quality_ranking, "written", counted)
        model = quality_ranking.fit_quality(docs, docs)
    assert measured == [12_000]
    scored = quality_ranking.score_documents(docs, model).join(docs, "doc_id")
    assert scored.where("predicted != quality").isEmpty()


def test_ranking_weighs_every_pair_of_good_and_poor(spark):
    """At the fitted weights the loss over all 60 x 90 pairs, listed one by one, has no slope."""
    draw = random.Random(6)
    rows = []
    for i in range(150):
        good = i % 5 < 2
        signs = draw.choices(["word", "Word", "###", "12", "hey!"], [9, 2, 1 if good else 2, 1, 1 if good else 2], k=30)
        rows.append((i, " ".join(signs), int(good)))
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, quality INT")
    weights = np.array(quality_ranking.fit_quality(docs, docs).weights)
    measured = quality_ranking.with_features(docs, "x", "text").collect()
    good, poor = (np.array([r.x for r in measured if r.quality == k]) for k in (1, 0))
    ahead = (good[:, None] - poor[None]).reshape(-1, good.shape[1])
    assert len(ahead) == 60 * 90
    squares = (ahead**2).mean(axis=0)
    slope = quality_ranking.PENALTY * squares * weights - (ahead / (1 + np.exp(ahead @ weights))[:, None]).mean(axis=0)
    assert np.all(np.abs(slope) <= 2e-3 * np.sqrt(squares))


def test_only_equal_bytes_are_removed(spark):
    """With a line hash that tells only lengths apart, passages must still differ by their bytes."""
    texts = [words("a", 60), words("b", 60), words("c", 60), "short"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")
    rows = line_dedup.remove_repeats(docs, hash_line=len).orderBy("doc_id").collect()
    assert [r.text for r in rows] == texts


def test_line_dedup_of_odd_rows(spark):
    """Clashing names, repeated ids and rows, and a missing id."""
    passage = words("a", 60)
    texts = [(None, f"x\n{passage}"), (1, f"y\n{passage}"), (1, "own text"), (1, "own text"), (2, None), (2, f"{passage}\nz")]
    docs = spark.createDataFrame([(*row, 7, "kept") for row in texts], "doc_id BIGINT, text STRING, removed_lines INT, places STRING")
    rows = line_dedup.remove_repeats(docs).collect()
    want = [(None, f"x\n{passage}", 0), (1, "own text", 0), (1, "own text", 0), (1, "y", 1), (2, None, 0), (2, "z", 1)]
    assert sorted(((r.doc_id, r.text, r.removed_lines_) for r in rows), key=repr) == sorted(want, key=repr)
    assert all((r.removed_lines, r.places) == (7, "kept") for r in rows)
    assert line_dedup.remove_repeats(docs.limit(0)).isEmpty()
