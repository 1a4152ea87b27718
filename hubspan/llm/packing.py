"""Pack tokenised documents into training sequences by bounded-space best fit.

Texts are tokenised where they are read. Their ids, cut into pieces, are dealt to
as many packing tasks as their amount asks for. Each task keeps a fixed number of
open sequences in a bitset keyed by free space: a piece goes to the open sequence
it fills best; when a new sequence is needed and all places are taken, the fullest
one is closed.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubspan.llm.word_tokens import text_encoder

PIECES = "doc_id long, piece int, start long, length long, ids array<int>"
PACKED = "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>, sequence_id long, offset long"
#: Pieces are handed on as soon as they hold so many ids together.
BATCH_IDS = 1 << 18


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Cut each document's ids, ``end_id`` appended, into pieces of at most ``capacity``.

    Reads ``doc_id`` and ``text``; a null text counts as empty and gives the one
    piece ``[end_id]``. Each row of a repeated ``doc_id`` is a document of its own.
    """
    end = int(end_id).to_bytes(4, "little")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_file)
        for batch in batches:
            rows, texts, size = [], [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                texts.append(encoder.encode(text.as_py() or b"") + end)
                count = len(texts[-1]) // 4
                rows.extend((doc_id, n, at, min(capacity, count - at)) for n, at in enumerate(range(0, count, capacity)))
                size += count
                if size >= BATCH_IDS:
                    yield _pieces(rows, texts)
                    rows, texts, size = [], [], 0
            if rows:
                yield _pieces(rows, texts)
        pa.default_memory_pool().release_unused()  # the worker process goes on to other tasks

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(cut, PIECES)


def _pieces(rows: list[tuple], texts: list[bytes]) -> pa.RecordBatch:
    """A batch of (doc_id, piece, start, length) rows with their ids, which follow each other in ``texts``."""
    doc_id, piece, start, length = zip(*rows)
    ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
    ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(texts), "<u4").astype(np.int32)))
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_id, pa.int64()), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
         pa.array(length, pa.int64()), ids], ["doc_id", "piece", "start", "length", "ids"])


def _runs(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """The rows of all batches, ``size`` at a time."""
    held, missing = [], size
    for batch in batches:
        while batch.num_rows:
            held.append(batch.slice(0, missing))
            missing -= held[-1].num_rows
            batch = batch.slice(held[-1].num_rows)
            if not missing:
                yield pa.Table.from_batches(held)
                held, missing = [], size
    if held:
        yield pa.Table.from_batches(held)


class OpenSequences:
    """At most ``places`` open sequences, found by free space through a bitset."""

    def __init__(self, capacity: int, places: int):
        self.capacity, self.places = capacity, places
        self.free_bits = 0  # bit f is set while some open sequence has f free tokens
        self.by_free: dict[int, list[int]] = {}
        self.open = self.started = 0

    def _take(self, free: int) -> int:
        group = self.by_free[free]
        sequence = group.pop()
        if not group:
            self.free_bits ^= 1 << free
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """(sequence number, offset) for a piece of ``length`` tokens, 1 to capacity."""
        fitting = self.free_bits >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.capacity, self.started
            self.started += 1
            if self.open == self.places and length < self.capacity:
                self._take((self.free_bits & -self.free_bits).bit_length() - 1)  # the fullest closes
        left = free - length
        if left:
            self.by_free.setdefault(left, []).append(sequence)
            self.free_bits |= 1 << left
            self.open += 1
        return sequence, self.capacity - free


def pack_pieces(pieces: DataFrame, capacity: int = 4096, open_sequences: int = 4096) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there, gapless from 0.

    Takes the rows of :func:`token_pieces`. Tasks pack apart from each other, so
    each leaves a few sequences part empty; adaptive execution merges small
    tasks. Within each run of ``open_sequences`` pieces, in a fixed mixed order,
    longer pieces go first: a task run again packs alike, and short pieces are
    at hand to fill what the long ones leave.
    ``ids_crc32`` is the CRC-32 of the packed ids as little-endian unsigned 32-bit numbers.
    """

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 40
        bins = OpenSequences(capacity, open_sequences)
        for run in _runs(batches, open_sequences):
            run = run.take(np.argsort(-run["length"].to_numpy(), kind="stable")).combine_chunks()
            length = run["length"].to_numpy()
            ids = np.concatenate([c.flatten().to_numpy() for c in run["ids"].chunks]).astype("<i4", copy=False)
            ends = np.cumsum(length).tolist()
            digests = [zlib.crc32(ids[a:b]) for a, b in zip([0, *ends], ends)]
            sequence, offset = zip(*map(bins.place, length.tolist()))
            columns = [*(run[c] for c in ("doc_id", "piece", "start", "length")), pa.array(digests, pa.int64()), run["ids"],
                       pa.array(np.array(sequence, np.int64) + task), pa.array(offset, pa.int64())]
            yield from pa.table(columns, names=["doc_id", "piece", "start", "length", "ids_crc32", "ids",
                                                "sequence_id", "offset"]).to_batches(max_chunksize=512)
        pa.default_memory_pool().release_unused()

    mixed = F.xxhash64("doc_id", "piece")
    dealt = pieces.repartition("doc_id", "piece").sortWithinPartitions(mixed, "doc_id", "piece", "ids")
    return dealt.mapInArrow(pack, PACKED)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1,
                   open_sequences: int = 4096, keep_ids: bool = False) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and pack them: one row per piece.

    With ``keep_ids`` each piece has its ``ids``, else only their ``ids_crc32``. An
    empty table gives an empty result; see :func:`token_pieces` for null texts and
    repeated ids. Columns other than doc_id and text are ignored.
    """
    packed = pack_pieces(token_pieces(docs, tokenizer_file, capacity, end_id), capacity, open_sequences)
    return packed if keep_ids else packed.drop("ids")


def sequence_ids(packed: DataFrame) -> DataFrame:
    """The training rows: ``sequence_id`` and its ``ids`` (needs pieces packed with ``keep_ids``)."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))  # at most ``capacity`` ids a sequence
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))
