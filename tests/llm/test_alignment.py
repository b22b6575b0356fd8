"""Alignment of two tokenizers against the libraries. All texts are made up for the test."""

import hashlib
import random
from collections import Counter, defaultdict

from tidewater.llm import alignment
from tidewater.llm.texts import vocabulary_file
from tidewater.llm.word_ids import byte_letters


def groups_by_definition(definition, model, text):
    """Groups of both id lists, cut at the byte offsets where tokens of both end."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_str(definition.decode()), SentencePieceProcessor(model_proto=model)
    first.encode_special_tokens = True
    letters = {letter: bytes([b]) for b, letter in enumerate(byte_letters())}
    if not text:
        return []
    a, b = first.encode(" " + text, add_special_tokens=False), second.encode(text)
    held_a = [b"".join(letters[c] for c in token) for token in a.tokens]
    pieces = map(second.id_to_piece, b)
    held_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
    if not b"".join(held_a) == b"".join(held_b) == b" " + text.encode():
        return []
    ends = [[sum(map(len, held[: i + 1])) for i in range(len(held))] for held in (held_a, held_b)]
    groups, last = [], 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        groups.append(tuple([i for i, e in zip(ids, of) if last < e <= end] for ids, of in zip((a.ids, b), ends)))
        last = end
    return groups


def test_statistics_equal_brute_force(spark, monkeypatch):
    draw = random.Random(10)
    odd = [None, "", " ", " lead", "a  b", "end ", "x\ny z", "▁mark", "<|endoftext|> and <s> text", "日本語 😀 naïve", "z" * 3_000, "don't we'll", "a b c\x00d"]
    words = ["the", "tokenizer", "unbelievable", "x1y2z3", "É", "co-operate", "zzzzzz", "1234567", "foo\nbar"]
    texts = odd + [" ".join(draw.choices(words, k=draw.randint(1, 30))) for _ in range(60)]
    definition, model = vocabulary_file("byte_bpe_50k.json"), vocabulary_file("piece_bpe_32k.model")
    groups = [groups_by_definition(definition, model, text) for text in texts]
    links = [Counter((x, y) for a, b in one for x in a for y in b) for one in groups]
    held, most = Counter(pair for one in links for pair in one), defaultdict(int)
    for (x, _), n in held.items():
        most[x] = max(most[x], n)
    want = []
    for i, (one, linked) in enumerate(zip(groups, links)):
        text = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in one)
        best = sum(n for pair, n in linked.items() if held[pair] == most[pair[0]])
        want.append((i, sum(len(a) for a, _ in one), sum(len(b) for _, b in one), len(one), sum(linked.values()), best,
                     sum(n * held[pair] for pair, n in linked.items()), hashlib.sha256(text.encode()).hexdigest() if text else ""))
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id BIGINT, text STRING, row INT").repartition(3)
    for frequent in (10, 200_000):  # most pairs are joined in the first case
        monkeypatch.setattr(alignment, "FREQUENT_PAIRS", frequent)
        assert sorted(map(tuple, alignment.alignment_statistics(docs, definition, model).collect())) == want
    assert alignment.alignment_statistics(docs.limit(0), definition, model).isEmpty()


def test_galloping_finds_every_common_place():
    draw = random.Random(11)
    for _ in range(300):
        short, long = (sorted(draw.sample(range(300), draw.randint(0, n))) for n in (20, 250))
        assert list(alignment.common_places(short, long)) == [(i, long.index(x)) for i, x in enumerate(short) if x in long]


def test_words_are_aligned_together_as_one_by_one(monkeypatch):
    aligner = alignment.Aligner(vocabulary_file("byte_bpe_50k.json"), vocabulary_file("piece_bpe_32k.model"))
    searches = []
    search = alignment.common_places
    monkeypatch.setattr(alignment, "common_places", lambda *ends: searches.append(1) or search(*ends))
    draw = random.Random(12)
    plain = ["".join(draw.choices("abcdefgh", k=draw.randint(1, 12))) for _ in range(500)]
    odd = ["½", "z" * 900, "日本", "ﬁne", "e\u0301", "", *("".join(draw.choices("ab é½\n日😀▁<s>1", k=20)) for _ in range(200))]
    together = aligner._encoded(plain)
    assert len(searches) == 1
    together += aligner._encoded(odd)
    assert together == [one for text in plain + odd for one in aligner._encoded([text])]
    apart = [aligner.aligned(text, aligner.first.encode(" " + text).ids, aligner.second.encode(text)) for text in plain + odd]
    assert together == apart
