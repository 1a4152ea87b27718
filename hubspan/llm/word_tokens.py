"""Encode whole texts with a ``tokenizers`` file, word by word where that is exact.

A tokenizer that lower-cases, drops white space and splits words from
punctuation gives each white-space-separated word ids that do not depend on its
neighbours. ``TextEncoder`` encodes such words once and remembers them, which is
several times faster than encoding running text. Any other tokenizer file is
applied to whole texts.
"""

from __future__ import annotations

import json
import os
import re
import sys
from array import array
from functools import lru_cache

#: The split rule of tokenizers whose words can be encoded one at a time.
WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Words of these characters are split and lower-cased here; others go through the tokenizer's own rules.
PLAIN_WORD = re.compile("[!-~À-ÖØ-öø-ÿ]+")
PLAIN_SPLIT = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zà-öø-ÿß]+|[0-9]|[^a-zà-öø-ÿß0-9]+")
#: Remembered words and word parts per Python worker (about 200 bytes each); beyond it the memory starts afresh.
#: Longer ones, such as whole sentences in scripts without spaces, hardly come again and are not remembered.
MAX_WORDS, MAX_WORD_BYTES = 800_000, 48


def _byte_letters() -> dict[int, str]:
    """Byte-level BPE writes each byte as one letter: itself if printable, else the next free code from 256."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {b: chr(b) for b in printable}
    letters.update({b: chr(256 + n) for n, b in enumerate(x for x in range(256) if x not in letters)})
    return letters


def _packed(ids: list[int]) -> bytes:
    packed = array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


class _Words(dict):
    """word (UTF-8 bytes) -> its ids as little-endian unsigned 32-bit bytes, filled on first use."""

    def __init__(self, encode_word):
        super().__init__()
        self.encode_word = encode_word

    def __missing__(self, word):
        if len(word) > MAX_WORD_BYTES:
            return self.encode_word(word)
        if len(self) >= MAX_WORDS:
            self.clear()
        self[word] = ids = self.encode_word(word)
        return ids


class TextEncoder:
    """Whole texts to token ids, without special tokens added."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t["content"] for t in spec.get("added_tokens") or []]
        self.wordwise = self._is_wordwise(spec)
        self.letters = _byte_letters()
        self.tokenize = self.tokenizer.model.tokenize
        self.parts = _Words(self._encode_part)
        self.words = _Words(self._encode_word)

    def _is_wordwise(self, spec: dict) -> bool:
        steps = [s.get("type") for s in (spec.get("normalizer") or {}).get("normalizers", [])]
        splits = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])
        plain_tokens = all(
            not (t["lstrip"] or t["rstrip"] or t["single_word"]) and not re.search(r"\s", t["content"])
            for t in spec.get("added_tokens") or []
        )
        return (
            steps == ["NFC", "Replace", "Lowercase"]
            and len(splits) == 2
            and splits[0].get("pattern") == {"Regex": WORD_SPLIT}
            and splits[1].get("type") == "ByteLevel"
            and plain_tokens
        )

    def _encode_part(self, part: bytes) -> bytes:
        """One word or punctuation run, already lower-case."""
        text = part.decode() if part.isascii() else "".join(map(self.letters.__getitem__, part))
        return _packed([t.id for t in self.tokenize(text)])

    def _encode_word(self, word: bytes) -> bytes:
        letters = word.rstrip(b".,;:!?")
        if letters.isalpha():  # ASCII letters, then at most one run of punctuation
            ids = self.parts[letters.lower()]
            return ids + self.parts[word[len(letters) :]] if len(letters) < len(word) else ids
        text = word.decode("utf-8", "replace")
        if PLAIN_WORD.fullmatch(text) and not any(s in text for s in self.special):
            return b"".join([self.parts[p.encode()] for p in PLAIN_SPLIT.findall(text.lower())])
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def encode(self, text: bytes) -> bytes:
        """Ids of a UTF-8 text as little-endian unsigned 32-bit bytes."""
        if self.wordwise:
            return b"".join(map(self.words.__getitem__, text.split()))  # bytes split at ASCII white space only
        return _packed(self.tokenizer.encode(text.decode("utf-8", "replace"), add_special_tokens=False).ids)


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, kept for all tasks of this Python worker."""
    return TextEncoder(path)
