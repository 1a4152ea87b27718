"""Remove passages that an earlier document already has, by super-k-mer partitioning.

A window is a run of 50 words. Its minimiser is the smallest hash among its
8-word grams, so neighbouring windows mostly share one. Consecutive windows with
the same minimiser travel as one packed string (a super-k-mer) to the
minimiser's bucket, where sorting brings equal windows together and shows which
document has each first. Equal windows always meet: they have equal minimisers.

Two things keep the traffic in bounds, and neither changes the result:

* Only super-k-mers whose minimiser occurs in several documents travel. A bit
  filter of fixed size tells; its false positives cost traffic only.
* A minimiser with very many documents (a phrase in a third of all texts, say)
  would make one huge bucket. Its windows travel alone instead, as 128-bit
  digests to buckets of their own, and each task first settles among its own
  documents all but the earliest holder of a window.

Windows are compared by 128-bit digests of their exact words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubspan.llm.frames import stored, text_bytes

GRAM_WORDS = 8
#: Bits of the filter of shared minimisers (16 MB).
FILTER_BITS = 1 << 27
#: A minimiser in more than so many documents is crowded.
CROWDED_DOCUMENTS = 1000
#: Windows that a task settles among its own documents at once.
WINDOWS_AT_ONCE = 1_000_000
#: Windows of whole buckets that are compared at once, which bounds the memory of a task with their words.
JUDGED_AT_ONCE = 200_000

ODD = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93)  # odd multipliers of the rolling hashes
TRAVELLERS = "bucket long, doc_id long, version long, start int, windows int, packed binary, digest long"
RUNS = "doc_id long, version long, start int, words int"


def word_codes(words: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), "<u8")


@lru_cache(maxsize=64)
def _powers(odd: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(odd, -1, 1 << 64)
    return tuple(np.cumprod(np.full(size, x, np.uint64)) for x in (odd, inverse))


def rolling_hash(codes: np.ndarray, width: int, odd: int) -> np.ndarray:
    """64-bit hash of every run of ``width`` codes, equal for equal runs."""
    if len(codes) < width:
        return np.empty(0, np.uint64)
    power, inverse = _powers(odd, 1 << len(codes).bit_length())
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * power[: len(codes)])])
    mixed = (sums[width:] - sums[:-width]) * inverse[: len(codes) - width + 1]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(odd)
    return mixed ^ (mixed >> np.uint64(29))


def minimisers(codes: np.ndarray, window: int) -> np.ndarray:
    """The minimiser of each window of ``window`` words."""
    gram = min(GRAM_WORDS, window)
    low, span, grams = rolling_hash(codes, gram, ODD[0]), 1, window - gram + 1
    if len(codes) < window:
        return np.empty(0, np.uint64)
    while 2 * span <= grams:
        low, span = np.minimum(low[:-span], low[span:]), 2 * span
    rest = grams - span
    return np.minimum(low[: len(low) - rest], low[rest:]) if rest else low


def _table(schema: str, *columns) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    size = len(columns[1])
    full = [pa.nulls(size, kinds[k]) if c is None else
            pa.array(c.view(np.int64) if getattr(c, "dtype", None) == np.uint64 else c).cast(kinds[k])
            for c, (_, k) in zip(columns, fields)]
    return pa.RecordBatch.from_arrays(full, [n for n, _ in fields])


def shared_minimisers(texts: DataFrame, window: int) -> DataFrame:
    """``minimiser`` and its number of ``documents`` for minimisers that several documents have."""

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, ids = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(2)):
                if doc_id is not None:
                    found.append(np.unique(minimisers(word_codes(text.as_py().split()), window)))
                    ids.append(np.full(len(found[-1]), doc_id, np.int64))
            yield _table("minimiser long, doc_id long", np.concatenate(found), np.concatenate(ids))

    found = texts.mapInArrow(each, "minimiser long, doc_id long").groupBy("minimiser").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count(F.lit(1)).alias("documents")
    )
    return stored(found.where("low < high").select("minimiser", "documents"), "shared-minimisers")


def bit_filter(shared: DataFrame) -> np.ndarray:
    """Bit ``minimiser mod FILTER_BITS`` is set for every shared minimiser; of fixed size, as 64-bit words."""
    bit = F.col("minimiser").bitwiseAND(F.lit(FILTER_BITS - 1))
    words = shared.groupBy(F.shiftright(bit, 6).cast("int").alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(F.lit(63)).cast("int"))).alias("bits")
    ).toArrow()
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bits.view(np.uint64)


def in_filter(bits: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Whether the bit of each code is set."""
    slot = codes & np.uint64(FILTER_BITS - 1)
    return (bits[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) != 0


def _runs(change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of the runs that begin where ``change`` is true (its first value is)."""
    start = np.flatnonzero(change)
    return start, np.diff(np.append(start, len(change)))


def _removed_runs(doc_id, version, at, removed, window: int) -> pa.RecordBatch:
    """Removed windows, in order within each text, as runs of covered words."""
    doc_id, version, at = doc_id[removed], version[removed], at[removed]
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) != 1) | (np.diff(doc_id) != 0) | (version[1:] != version[:-1])
    start, length = _runs(new) if len(at) else (np.empty(0, np.int64),) * 2
    return _table(RUNS, doc_id[start], version[start], at[start], length + window - 1)


def first_holders(high: np.ndarray, low: np.ndarray, doc_id: np.ndarray) -> np.ndarray:
    """For each window (a 128-bit digest), the smallest ``doc_id`` among equal windows."""
    order = np.argsort(high, kind="stable")
    new = np.ones(len(order), bool)
    new[1:] = high[order][1:] != high[order][:-1]
    if (~new[1:] & (low[order][1:] != low[order][:-1])).any():  # digests that differ in the second half only
        order = np.lexsort((low, high))
        new[1:] = (high[order][1:] != high[order][:-1]) | (low[order][1:] != low[order][:-1])
    start, length = _runs(new)
    first = np.empty_like(doc_id)
    first[order] = np.repeat(np.minimum.reduceat(doc_id[order], start), length)
    return first


def travellers(texts: DataFrame, window: int, shared: DataFrame) -> DataFrame:
    """What goes to the buckets: packed super-k-mers, single windows of crowded minimisers, and settled runs."""
    crowded = bit_filter(shared.where(F.col("documents") > CROWDED_DOCUMENTS))
    known = texts.sparkSession.sparkContext.broadcast((bit_filter(shared), crowded))

    def settle(singles: list[tuple]) -> Iterator[pa.RecordBatch]:
        high, low, doc_id, version, at = map(np.concatenate, zip(*singles))
        later = doc_id > first_holders(high, low, doc_id)
        runs = _removed_runs(doc_id, version, at, later, window)
        yield _table(TRAVELLERS, runs.column(0).to_numpy(), *(c.to_numpy() for c in runs.columns), None, None)
        own = ~later
        yield _table(TRAVELLERS, high[own], doc_id[own], version[own], at[own], np.ones(own.sum(), np.int64), None,
                     low[own])

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, hot = known.value
        singles, waiting = [], 0
        for batch in batches:
            rows = []
            for doc_id, version, text in zip(*(c.to_pylist() for c in batch.columns[:2]), batch.column(2)):
                words = text.as_py().split()
                if doc_id is None or len(words) < window:
                    continue
                codes = word_codes(words)
                low = minimisers(codes, window)
                passes = in_filter(bits, low)
                if not passes.any():
                    continue
                alone = passes & in_filter(hot, low)
                if alone.any():
                    at = np.flatnonzero(alone)
                    singles.append((rolling_hash(codes, window, ODD[1])[at], rolling_hash(codes, window, ODD[2])[at],
                                    np.full(len(at), doc_id), np.full(len(at), version), at))
                    waiting += len(at)
                change = np.ones(len(low), bool)
                change[1:] = low[1:] != low[:-1]
                for start, length in zip(*(x.tolist() for x in _runs(change))):
                    if passes[start] and not alone[start]:
                        packed = b" ".join(words[start : start + length + window - 1])
                        rows.append((low[start], doc_id, version, start, length, packed))
            if rows:
                low, *rest = zip(*rows)
                yield _table(TRAVELLERS, np.array(low, np.uint64), *rest, None)
            if waiting > WINDOWS_AT_ONCE:
                yield from settle(singles)
                singles, waiting = [], 0
        if singles:
            yield from settle(singles)

    return texts.mapInArrow(each, TRAVELLERS)


def repeated_runs(travelling: DataFrame, window: int) -> DataFrame:
    """Runs of words covered by windows that a smaller ``doc_id`` has too: ``RUNS`` rows, which may overlap."""

    def judge(rows: pa.Table) -> pa.RecordBatch:
        column = lambda name: rows[name].to_numpy()
        windows, packed, bucket = column("windows").astype(np.int64), rows["packed"].is_valid().to_numpy(), column("bucket")
        codes = word_codes(b" ".join(rows["packed"].drop_null().to_pylist()).split())
        long_rows, single = np.flatnonzero(packed), np.flatnonzero(~packed)
        size = windows[long_rows]
        base = np.cumsum(size + window - 1) - (size + window - 1)  # where each row's words begin
        row = np.repeat(np.arange(len(size)), size)
        step = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
        places = base[row] + step
        high, low = (rolling_hash(codes, window, odd)[places] for odd in ODD[1:])
        of = np.concatenate([long_rows[row], single])
        high = np.concatenate([high, bucket[single].view(np.uint64)])
        low = np.concatenate([low, rows["digest"].take(pa.array(single)).to_numpy().astype(np.int64).view(np.uint64)])
        at = column("start")[of].astype(np.int64) + np.concatenate([step, np.zeros(len(single), np.int64)])
        doc_id = column("doc_id")[of]
        return _removed_runs(doc_id, column("version")[of], at, doc_id > first_holders(high, low, doc_id), window)

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting = [], 0
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            open_ = pc.or_(rows["packed"].is_valid(), rows["digest"].is_valid())
            yield from rows.filter(pc.invert(open_)).select(["doc_id", "version", "start", "windows"]) \
                .rename_columns(["doc_id", "version", "start", "words"]).to_batches()
            rows = rows.filter(open_)
            if not len(rows):
                continue
            if waiting > JUDGED_AT_ONCE:  # up to the end of the last bucket
                new = rows["bucket"].to_numpy() != held[-1]["bucket"][-1].as_py()
                cut = int(new.argmax()) if new.any() else len(rows)
                held.append(rows.slice(0, cut))
                rows = rows.slice(cut)
                if len(rows):
                    yield judge(pa.concat_tables(held))
                    held, waiting = [], 0
            if len(rows):
                held.append(rows)
                waiting += pc.sum(rows["windows"]).as_py()
        if held:
            yield judge(pa.concat_tables(held))

    return travelling.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(each, RUNS)


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """``docs`` with what is left of each text: ``kept_text``, ``n_words`` and ``n_removed`` follow its columns.

    Words are runs of anything but ASCII white space, compared as they are. A word
    goes if it lies in a window of ``window`` words that also starts in a document
    with a smaller ``doc_id``; all windows are judged on the texts as given.
    ``kept_text`` joins the kept words by one space. Texts that are null, empty or
    shorter than a window lose nothing, nor do rows without ``doc_id``; rows that
    repeat a ``doc_id`` are not earlier than each other. Columns that have one of
    the new names are replaced.
    """
    version = F.xxhash64("text").alias("version")
    texts = docs.select(F.col("doc_id").cast("long"), version, text_bytes())
    runs = repeated_runs(travellers(texts, window, shared_minimisers(texts, window)), window)
    # at most a few runs for each window of one text
    spans = stored(runs.groupBy("doc_id", "version").agg(F.collect_set(F.struct("start", "words")).alias("spans")), "spans")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, n_words, n_removed = [], [], []
            for text, spans in zip(batch["text"], batch["_spans"]):
                words = (text.as_py() or "").encode().split()
                n_words.append(len(words))
                keep = np.ones(len(words), bool)
                for span in spans.as_py() or ():
                    keep[span["start"] : span["start"] + span["words"]] = False
                n_removed.append(len(words) - int(keep.sum()))
                kept.append(b" ".join(words if n_removed[-1] == 0 else [words[i] for i in np.flatnonzero(keep)]))
            columns = [c for n, c in zip(batch.schema.names, batch.columns) if n != "_spans"]
            names = [n for n in batch.schema.names if n != "_spans"]
            new = [pa.array(kept).cast(pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns + new, [*names, "kept_text", "n_words", "n_removed"])

    rows = docs.drop("kept_text", "n_words", "n_removed", "_spans")
    schema = rows.limit(0).selectExpr("*", "'' kept_text", "0L n_words", "0L n_removed").schema
    found = spans.select(F.col("doc_id").alias("_id"), F.col("version").alias("_version"), F.col("spans").alias("_spans"))
    same = (rows["doc_id"].cast("long") == F.col("_id")) & (F.xxhash64(rows["text"]) == F.col("_version"))
    return rows.join(found, same, "left").drop("_id", "_version").mapInArrow(cut, schema)
