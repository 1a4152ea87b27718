"""SentencePiece encoding and decoding with a unigram model over a double-array trie.

A text is cut into vocabulary pieces so that the sum of their log scores is
highest (Viterbi). Spaces are written as the marker U+2581, one is put before the
text, and characters without a piece are spelled in byte pieces. No piece crosses
from a letter to a following space, so words are cut apart from each other and
remembered by each Python worker. Decoding joins the pieces and turns markers back.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubspan.llm.frames import text_bytes

MARKER = "▁".encode()
#: Kinds of pieces in model files.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM = 1
#: How much less than the lowest score a character without a piece scores.
UNKNOWN_PENALTY = 10.0
#: Remembered words per Python worker.
MAX_WORDS = 800_000
#: Longer words hardly come again and are not remembered.
MAX_WORD_BYTES = 48
WORD_WITH_SPACES = re.compile(rb" *[^ ]+| +")


def proto_fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(field number, value) of a protocol buffer message; messages and strings as bytes."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = varint()
        if key & 7 == 0:
            yield key >> 3, varint()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or varint()
            yield key >> 3, data[at : at + size]
            at += size


@dataclass
class DoubleArrayTrie:
    """From node ``n``, byte ``b`` leads to ``base[n] + b`` if ``check`` there is ``n``; ``value`` is a key's id or -1."""

    base: list[int]
    check: list[int]
    value: list[int]

    @staticmethod
    def build(keys: dict[bytes, int]) -> DoubleArrayTrie:
        tree: dict = {}
        for key, number in keys.items():
            node = tree
            for byte in key:
                node = node.setdefault(byte, {})
            node[-1] = number
        size = sum(map(len, keys)) + 1024
        base, check, value = [0] * size, [-1] * size, [-1] * size
        check[0], hole, top, waiting = 0, 1, 1, [(0, tree)]
        for at, node in waiting:
            value[at] = node.get(-1, -1)
            steps = sorted(b for b in node if b >= 0)
            if not steps:
                continue
            if len(steps) == 1:  # fills the holes that wider nodes leave
                while hole < 256 or check[hole] >= 0:
                    hole += 1
                start = hole - steps[0]
            else:
                while any(check[top + b] >= 0 for b in steps):
                    top += 1
                start = top
            base[at] = start
            for b in steps:
                check[start + b] = at
                waiting.append((start + b, node[b]))
            if max(top, hole) + 600 > len(check):
                base += [0] * size
                check += [-1] * size
                value += [-1] * size
        return DoubleArrayTrie(base, check, value)


@dataclass
class PieceModel:
    """A vocabulary with log scores, ready to encode and decode."""

    pieces: list[bytes]
    scores: list[float]
    kinds: list[int]
    trie: DoubleArrayTrie = field(init=False)

    def __post_init__(self):
        usable = {p: i for i, (p, k) in enumerate(zip(self.pieces, self.kinds)) if k in (NORMAL, USER_DEFINED)}
        if any(re.search(b"[^ ] ", p.replace(MARKER, b" ")) for p in usable):
            raise ValueError("pieces that run on after a word's end are not supported")
        self.trie = DoubleArrayTrie.build(usable)
        self.bytes = {int(p[3:5], 16): i for i, (p, k) in enumerate(zip(self.pieces, self.kinds)) if k == BYTE}
        self.unknown = next((i for i, k in enumerate(self.kinds) if k == UNKNOWN), 0)
        self.unknown_score = min(self.scores[i] for i in usable.values()) - UNKNOWN_PENALTY
        self.words: dict[bytes, bytes] = {}
        self.plain = [self._written(i) for i in range(len(self.pieces))]

    def _written(self, i: int) -> bytes:
        kind = self.kinds[i]
        if kind == BYTE:
            return bytes([int(self.pieces[i][3:5], 16)])
        return {UNKNOWN: " ⁇ ".encode(), CONTROL: b""}.get(kind, self.pieces[i].replace(MARKER, b" "))

    def __getstate__(self):
        return self.__dict__ | {"words": {}}

    def best_pieces(self, text: bytes) -> list[int]:
        """The piece ids of highest total score; spaces already written as markers."""
        base, check, value, scores = self.trie.base, self.trie.check, self.trie.value, self.scores
        end = len(text)
        best, back = [-math.inf] * (end + 1), [(0, 0)] * (end + 1)
        best[0], start = 0.0, 0
        while start < end:
            so_far, node, lead = best[start], 0, text[start]
            char = start + (1 if lead < 0xC0 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4)
            covered = False
            for at in range(start, end):
                step = base[node] + text[at]
                if check[step] != node or not step:
                    break
                node = step
                piece = value[node]
                if piece >= 0:
                    covered |= at + 1 == char
                    if so_far + scores[piece] > best[at + 1]:
                        best[at + 1], back[at + 1] = so_far + scores[piece], (start, piece)
            if not covered and so_far + self.unknown_score > best[char]:
                best[char], back[char] = so_far + self.unknown_score, (start, -1)
            start = char
        found: list[int] = []
        while end:
            start, piece = back[end]
            if piece >= 0:
                found.append(piece)
            elif self.bytes:
                found.extend(self.bytes[b] for b in reversed(text[start:end]))
            else:
                found.append(self.unknown)
            end = start
        return found[::-1]

    def _word(self, word: bytes) -> bytes:
        ids = array("i", self.best_pieces(word.replace(b" ", MARKER))).tobytes()
        if len(word) <= MAX_WORD_BYTES:
            if len(self.words) >= MAX_WORDS:
                self.words.clear()
            self.words[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        """Piece ids of a UTF-8 text as packed ints; none for an empty text."""
        if not text:
            return b""
        words = WORD_WITH_SPACES.findall(b" " + text.replace(MARKER, b" "))
        known = self.words
        return b"".join([known[w] if w in known else self._word(w) for w in words])

    def decode(self, ids: list[int]) -> str:
        """The text of piece ids; bytes that are no UTF-8 become U+FFFD."""
        text = b"".join(map(self.plain.__getitem__, ids))
        return (text[1:] if text[:1] == b" " else text).decode("utf-8", "replace")


def read_piece_model(data: bytes) -> PieceModel:
    """Read a ``.model`` file's content.

    Unigram models bring log scores. Other vocabularies bring ranks, most frequent
    piece first; the log score then follows Zipf's law: minus the log of the rank.
    """
    pieces, scores, kinds, model_kind = [], [], [], UNIGRAM
    for number, value in proto_fields(data):
        if number == 1:
            piece = dict(proto_fields(value))
            pieces.append(piece.get(1, b""))
            scores.append(float(np.frombuffer(piece.get(2, bytes(4)), "<f4")[0]))
            kinds.append(piece.get(3, NORMAL))
        elif number == 2:
            model_kind = dict(proto_fields(value)).get(3, UNIGRAM)
    if model_kind != UNIGRAM:
        ranks = [1 - s for s in scores]
        total = math.log(sum(1 / r for r, k in zip(ranks, kinds) if k == NORMAL))
        scores = [-math.log(r) - total for r in ranks]
    return PieceModel(pieces, scores, kinds)


def encode_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """``doc_id`` and the piece ``ids`` of every whole text; none for null and empty texts.

    Rows are returned as often as given; other columns are ignored.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)  # as large as its vocabulary

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [known.value.encode(t.as_py()) for t in batch.column(1)]
            ends = np.cumsum([0, *(len(i) // 4 for i in ids)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), text_bytes()).mapInArrow(each, "doc_id long, ids array<int>")


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """``encoded`` (doc_id, ids) with the ``text`` that the ids stand for; null ids give an empty text."""
    known = encoded.sparkSession.sparkContext.broadcast(model)

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [known.value.decode(ids.as_py() or []) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(each, "doc_id long, ids array<int>, text string")
