"""Token counts of whole texts for a sentencepiece vocabulary, mostly without merging.

A byte-pair vocabulary whose pieces hold a word mark (the escaped space) only in front never
merges across the start of a word, so a text's count is the sum over its words. Before the
job starts, every vocabulary string that the library encodes alone as one token is
collected. A word found there counts 1; only other words are merged.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.texts import Remembered, map_texts

MARK = "▁"
SPACED = re.compile(" +[^ ]*")
# Unusual spaces, a ligature and control characters: a vocabulary that rewrites them is not
# counted word by word.
PROBE = "a b　c d\teﬁ\u0000  f "


class WordCounter:
    """Counts the tokens of texts as ``SentencePieceProcessor.encode`` gives them."""

    def __init__(self, model: bytes):
        self.model = model
        self._open()
        self.by_word = self._words_are_separate()
        self.whole = self._whole_words() if self.by_word else frozenset()

    def __getstate__(self):
        return {"model": self.model, "by_word": self.by_word, "whole": self.whole}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self._open()

    def _open(self):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        self.counts = Remembered(self._count_word)

    def _pieces(self):
        skip = (self.library.is_control, self.library.is_byte, self.library.is_unknown, self.library.is_unused)
        for i in range(self.library.get_piece_size()):
            if not any(test(i) for test in skip):
                yield i, self.library.id_to_piece(i)

    def _words_are_separate(self) -> bool:
        inner = any(MARK in piece[1:] and piece.strip(MARK) for _, piece in self._pieces())
        known = not self.library.is_unknown(self.library.piece_to_id(MARK))
        prefixed = self.library.encode("a", out_type=str)[0].startswith(MARK)
        return not inner and known and prefixed and self.library.decode(self.library.encode(PROBE)) == PROBE

    def _whole_words(self) -> frozenset[str]:
        words = [(i, piece[1:]) for i, piece in self._pieces() if piece[0] == MARK and len(piece) > 1]
        encoded = self.library.encode([word for _, word in words], num_threads=1)
        return frozenset(word for (i, word), ids in zip(words, encoded, strict=True) if ids == [i])

    def _count_word(self, word: str) -> int:
        """Tokens of the word mark and ``word``; an empty word is a mark alone."""
        return 1 if not word or word in self.whole else len(self.library.encode(word))

    def count(self, text: str) -> int:
        if not text:
            return 0
        if not self.by_word:
            return len(self.library.encode(text))
        text = text.replace(MARK, " ")
        if "  " in text or text[0] == " " or text[-1] == " ":
            words = [run[1:] for run in SPACED.findall(" " + text)]
        else:
            words = text.split(" ")
        return sum(map(self.counts.__getitem__, words))


def count_tokens(docs: DataFrame, model: bytes, limit: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: the id, ``n_bytes``, ``n_tokens`` and ``over_limit``.

    No begin, end or other added token counts, and special strings inside a text count as
    plain text, as by the library's default. A null or empty text has no bytes and no tokens.
    Repeated rows are counted each. An empty table gives an empty result.
    """
    counter = docs.sparkSession.sparkContext.broadcast(WordCounter(model))

    def compute(texts: list[str]) -> list:
        return [[len(t.encode()) for t in texts], [counter.value.count(t) for t in texts]]

    counted = map_texts(docs, "n_bytes BIGINT, n_tokens BIGINT", compute, id_col, text_col)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
