"""Token ids of whole texts for a vocabulary file of the tokenizers library, word by word.

Where the file's rules drop white space and work on each word by itself, a text's ids are
the joined ids of its words. Words are looked up in a memory first. New words of printable
ASCII and Latin-1 letters are split here and merged by the library's model; all other words,
and all texts of files with other rules, go through the whole library.
"""

from __future__ import annotations

import json
import re
import sys
from array import array

from tidewater.llm.texts import Remembered

# The rules of the supported word vocabularies, as their files state them.
NORMALIZERS = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "}, {"type": "Lowercase"}]
SPLIT = "'s|'t|'re|'ve|'m|'ll|'d|[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+"

PLAIN = re.compile("[!-~À-ÖØ-öø-ÿ]+")
PLAIN_PARTS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabulary files.

    Printable bytes stand for themselves; the others take the letters from U+0100 on.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(others)) for b in range(256)]


def id_bytes(ids: list[int]) -> bytes:
    """``ids`` as little-endian unsigned 32-bit integers."""
    packed = array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


class WordIds:
    """Encodes texts as ``Tokenizer.encode(text, add_special_tokens=False)`` does."""

    def __init__(self, definition: bytes):
        self.definition = definition
        self._open()

    def __getstate__(self):
        return {"definition": self.definition}

    def __setstate__(self, state):
        self.definition = state["definition"]
        self._open()

    def _open(self):
        from tokenizers import Tokenizer

        rules = json.loads(self.definition)
        self.library = Tokenizer.from_str(self.definition.decode())
        self.library.no_padding()
        self.library.no_truncation()
        split = ((rules.get("pre_tokenizer") or {}).get("pretokenizers") or [{}])[0]
        self.by_word = (
            (rules.get("normalizer") or {}).get("normalizers") == NORMALIZERS
            and split.get("pattern") == {"Regex": SPLIT}
            and not any(re.search(r"\s", t["content"]) or t["lstrip"] or t["rstrip"] or t["content"].isalpha() for t in rules["added_tokens"])
        )
        self.special = re.compile("|".join(re.escape(t["content"]) for t in rules["added_tokens"]) or r"(?!)")
        self.letters = byte_letters()
        self.words = Remembered(self._word)
        self.parts = Remembered(self._part)

    def _library_ids(self, text: str) -> bytes:
        return id_bytes(self.library.encode(text, add_special_tokens=False).ids)

    def _part(self, part: str) -> bytes:
        """Ids of one lower-case part that the vocabulary's split pattern leaves whole."""
        if not part.isascii():
            part = "".join(map(self.letters.__getitem__, part.encode()))
        return id_bytes([token.id for token in self.library.model.tokenize(part)])

    def _word(self, word: str) -> bytes:
        if not word:
            return b""
        if word.isascii() and word.isalpha():
            return self.parts[word.lower()]
        if not PLAIN.fullmatch(word) or self.special.search(word):
            return self._library_ids(word)
        return b"".join(map(self.parts.__getitem__, PLAIN_PARTS.findall(word.lower())))

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if not self.by_word:
            return self._library_ids(text)
        words = text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")
        return b"".join(map(self.words.__getitem__, words))
