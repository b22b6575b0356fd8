"""Operators on texts against the libraries and plain Python. All texts are made up, odd ones on purpose."""

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tidewater.llm import byte_bpe, packing, quality_rules, sharding, token_counts, token_files
from tidewater.llm.texts import vocabulary_file
from tidewater.llm.word_ids import WordIds, id_bytes

ODD = [
    None, "", " ", "\n\n", "a  b ", " lead", "one two three one two three one two three", "▁a ▁▁b", "<|endoftext|>x <s>",
    "don't we'll I'M", "日本 語 😀", "é é ẞ İ", "a b c\x1cd", "x" * 5_000, "word " * 3_000,
    "| a | b | c\n| a | b | c", "same line\nsame line\n\nsame line",
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd and random texts, one of them twice, with columns named like the operators' own."""
    draw = random.Random(5)
    texts = ODD + ["".join(draw.choices("ab cdE'sé\n\t 1.,|#▁́日", k=draw.randint(1, 80))) for _ in range(150)]
    rows = [(i, text, "x", 1) for i, text in enumerate([*texts, texts[6]])]
    return spark.createDataFrame(rows, "doc_id BIGINT, text STRING, shard STRING, n_tokens INT").repartition(3)


def texts_of(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_token_counts_equal_the_library(docs):
    model = vocabulary_file("piece_bpe_32k.model")
    library = token_counts.WordCounter(model).library
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.count_tokens(docs, model, 100).collect()}
    want = {i: (len(t.encode()), n := len(library.encode(t)), n > 100) for i, t in texts_of(docs).items()}
    assert got == want


def test_word_ids_equal_the_library(docs):
    ids = WordIds(vocabulary_file("word_bpe_49k.json"))
    for text in texts_of(docs).values():
        assert ids.encode(text) == id_bytes(ids.library.encode(text, add_special_tokens=False).ids)


def test_byte_bpe_equals_tiktoken_and_decodes(docs):
    tiktoken = pytest.importorskip("tiktoken")
    file = vocabulary_file("byte_bpe_50k.tiktoken")
    ranks = byte_bpe.ByteBpe(file).ranks
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in byte_bpe.round_trip_digests(docs, file).join(docs.select("doc_id", "text"), "doc_id").collect():
        text = row.text or ""
        ids = library.encode_ordinary(text)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(id_bytes(ids)).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("unit", ["byte", "bit"])
def test_planes_round_trip(unit):
    ids = np.random.default_rng(1).integers(0, 2**32, 1_001, dtype="u4")
    assert (token_files.from_planes(token_files.to_planes(ids, unit), len(ids)) == ids).all()


def test_token_files_hold_every_id(spark, docs):
    file = vocabulary_file("word_bpe_49k.json")
    encoder, start, want = WordIds(file), 0, []
    for doc_id, text in sorted(texts_of(docs).items()):
        ids = encoder.encode(text) + id_bytes([2])
        want.append((doc_id, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    manifest = token_files.write_token_files(docs, file, 2, token_files.token_file_folder(spark), unit="bit")
    assert sorted(tuple(r) for r in token_files.read_token_files(manifest).collect()) == want


def test_packing_places_every_piece_once(docs):
    rows = packing.pack_documents(docs, vocabulary_file("word_bpe_49k.json"), 1, 64).toPandas()
    for _, pieces in rows.groupby("doc_id"):
        pieces = pieces.sort_values("start")
        assert (pieces["start"] == pieces["length"].cumsum() - pieces["length"]).all()
        assert pieces["length"].sum() == pieces["doc_tokens"].iloc[0]
    for _, window in rows.groupby("sequence_id"):
        window = window.sort_values("offset")
        assert (window["offset"] == window["length"].cumsum() - window["length"]).all() and window["length"].sum() <= 64


def test_rule_measurements_equal_plain_python(docs):
    for r in quality_rules.apply_policy(quality_rules.rule_ledger(docs)).join(docs.select("doc_id", "text"), "doc_id").collect():
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        counts = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
        assert not (r.base_failed and r.kept)


def test_shards_change_only_towards_the_new_one(docs):
    rows = sharding.assign_shards(docs, [1.0, 1.0, 2.0]).toPandas()
    assert ((rows["shard"] == rows["grown_shard"]) | (rows["grown_shard"] == 3)).all()
    for _, shard in rows.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))


def test_empty_tables(docs):
    none = docs.limit(0)
    file = vocabulary_file("word_bpe_49k.json")
    assert packing.pack_documents(none, file, 1).isEmpty()
    assert sharding.assign_shards(none, [1.0]).isEmpty()
    assert quality_rules.rule_ledger(none).isEmpty()
