"""Rank documents for a set of queries by weighted terms, with a trie of document vectors.

Each document is reduced to the terms that some query asks for. Ordered from the
rarest term to the most frequent, these vectors form a trie: documents that
agree in their most telling terms share a path. A subtree knows the highest
count of each of its terms and the smallest length norm ``m`` of its documents,
which together bound the score that any document in it can reach. Each query
walks the trie depth first, best bound first, and leaves out subtrees that
cannot reach its best documents so far.

A term's weight is ``floor(1000 ln((2N+2) / (2df+1)))``; a document scores the sum
of ``weight * (10^9 tf div (1000 tf + 8m))`` over the query's terms, in 64-bit
integers, with ``m = 10 + (90 n N) div L``. Here N is the number of documents with a
term, L their terms in all, n the document's, df the documents that hold the
term and tf its count in the document.

Every task builds tries over its own documents and reports the best of each
query; only those rows are shuffled. Queries are taken in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hubspan.llm.frames import stored, text_bytes

#: Term characters are ASCII letters and digits and all others beyond ASCII; A-Z count as a-z.
TERM_BYTES = bytes(b if chr(b).isalnum() or b >= 128 else 32 for b in range(256)).lower()
#: Queries worked on in one pass over the documents, and the characters they may have together.
BLOCK_ITEMS, BLOCK_BYTES = 4000, 8_000_000
#: Entries (a term of a document) of one trie, about 40 bytes each.
TRIE_ENTRIES = 1_000_000
#: A subtree of at most this many documents is scored whole.
LEAF_DOCUMENTS = 64

VECTORS = "doc_id long, n long, terms array<int>, counts array<int>"


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text, in order."""
    return text.translate(TERM_BYTES).split()


def query_blocks(items: DataFrame, item_id: str) -> Iterator[list[tuple[object, list[bytes]]]]:
    """(item, its distinct terms), in blocks that fit BLOCK_ITEMS and BLOCK_BYTES (a longer item stands alone)."""
    block, size = [], 0
    rows = items.select(item_id, text_bytes()).where(F.col(item_id).isNotNull()).orderBy(item_id)
    merged: tuple[object, set] | None = None
    for key, text in rows.toLocalIterator():
        if merged and merged[0] == key:
            merged[1].update(terms_of(text))
            continue
        if block and (len(block) == BLOCK_ITEMS or size + len(text) > BLOCK_BYTES):
            yield [(k, sorted(t)) for k, t in block]
            block, size = [], 0
        merged = (key, set(terms_of(text)))
        block.append(merged)
        size += len(text)
    if block:
        yield [(k, sorted(t)) for k, t in block]


def restricted_vectors(docs: DataFrame, terms: list[bytes]) -> DataFrame:
    """Per document with a term: ``n``, its number of terms, and the counts of those among ``terms``."""
    places = docs.sparkSession.sparkContext.broadcast({t: i for i, t in enumerate(terms)})

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = places.value
        for batch in batches:
            ids, sizes, found, counts, ends = [], [], [], [], [0]
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = terms_of(text.as_py())
                if not words:
                    continue
                held = Counter(filter(place.__contains__, words))
                ids.append(doc_id)
                sizes.append(len(words))
                found += map(place.__getitem__, held)
                counts += held.values()
                ends.append(len(found))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (found, counts)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "terms", "counts"])

    return docs.where("doc_id is not null").select("doc_id", text_bytes()).mapInArrow(each, VECTORS)


def gain(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What a term's weight is multiplied with: rises with ``tf``, falls with ``m``."""
    return 1_000_000_000 * tf // (1000 * tf + 8 * m)


class Trie:
    """Documents as sorted term paths. A subtree is a run of documents and the length of the path they share."""

    def __init__(self, doc_id: np.ndarray, m: np.ndarray, starts: np.ndarray, terms: np.ndarray, counts: np.ndarray):
        """``terms`` are ranks, rarest first, ascending within a document; ``starts`` has one more entry than documents."""
        paths = [terms[a:b].astype(">u4").tobytes() for a, b in zip(starts[:-1].tolist(), starts[1:].tolist())]
        order = np.array(sorted(range(len(paths)), key=paths.__getitem__), np.int64)
        sizes = np.diff(starts)[order]
        self.starts = np.concatenate([[0], np.cumsum(sizes)])
        entries = np.repeat(starts[order] - self.starts[:-1], sizes) + np.arange(self.starts[-1])
        self.doc_id, self.m = doc_id[order], m[order]
        self.terms, self.counts = terms[entries], counts[entries]
        self.gains = gain(self.counts, np.repeat(self.m, sizes))
        self.parts: dict[tuple[int, int], tuple] = {}

    def shared(self, low: int, high: int) -> int:
        """How many terms the paths of a run of documents have in common: those of its first and last."""
        first, last = (self.terms[self.starts[d] : self.starts[d + 1]] for d in (low, high - 1))
        size = min(len(first), len(last))
        differ = np.flatnonzero(first[:size] != last[:size])
        return int(differ[0]) if len(differ) else size

    def part(self, low: int, high: int) -> tuple:
        """The subtrees below the path that documents ``low`` to ``high`` share.

        Returns the first document of each and, by term, the subtrees that hold it
        with the gain that no document there exceeds: the one of the subtree's
        highest count at its smallest ``m``.
        """
        found = self.parts.get((low, high))
        if found is None:
            at = self.starts[low:high] + self.shared(low, high)
            ended = at >= self.starts[low + 1 : high + 1]
            own = np.where(ended, -1, self.terms[np.minimum(at, len(self.terms) - 1)])
            firsts = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
            child = np.repeat(np.arange(len(firsts)), np.diff(np.append(firsts, high - low)))
            least = np.minimum.reduceat(self.m[low:high], firsts)
            a, b = self.starts[low], self.starts[high]
            key = self.terms[a:b] << 32 | np.repeat(child, np.diff(self.starts[low : high + 1]))
            order = np.argsort(key, kind="stable")
            new = np.flatnonzero(np.append(True, np.diff(key[order]) != 0))
            most = np.maximum.reduceat(self.counts[a:b][order], new)
            key = key[order][new]
            owner = key & 0xFFFFFFFF
            found = self.parts[low, high] = low + firsts, key >> 32, owner, gain(most, least[owner])
        return found

    def bounds(self, part: tuple, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """For each subtree of a part, a score that no document in it exceeds."""
        firsts, held, owner, most = part
        low, high = np.searchsorted(held, terms), np.searchsorted(held, terms, "right")
        sizes = high - low
        at = np.repeat(low - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return np.bincount(owner[at], np.repeat(weights, sizes) * most[at], len(firsts))  # below 2**53: exact

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int, best: list[tuple[int, int]]) -> list[tuple[int, int]]:
        """The ``k`` best of ``best`` and this trie's documents for a query, as sorted (-score, doc_id)."""
        if not len(self.terms) or not len(terms):
            return best
        weight = np.zeros(max(int(self.terms.max()), int(terms.max())) + 1, np.int64)
        weight[terms] = weights
        least = -best[-1][0] if len(best) == k else 1
        waiting = [(math.inf, 0, len(self.doc_id))]
        while waiting:  # depth first; of the subtrees of one node the one with the best bound
            bound, low, high = waiting.pop()
            if bound < least:
                continue
            if high - low > LEAF_DOCUMENTS:
                part = self.part(low, high)
                if len(part[0]) > 1:
                    bounds = self.bounds(part, terms, weights)
                    good = np.flatnonzero(bounds >= least)
                    good = good[np.argsort(bounds[good], kind="stable")]
                    ends = np.append(part[0][1:], high)
                    waiting += zip(bounds[good].tolist(), part[0][good].tolist(), ends[good].tolist())
                    continue
            at = self.starts[low : high + 1]
            entries = slice(at[0], at[-1])
            sums = np.concatenate([[0], np.cumsum(weight[self.terms[entries]] * self.gains[entries])])
            total = np.diff(sums[at - at[0]])
            good = np.flatnonzero(total >= least)
            if len(good):
                best = sorted(best + list(zip((-total[good]).tolist(), self.doc_id[low:high][good].tolist())))[:k]
                least = -best[-1][0] if len(best) == k else 1
        return best


def _best_of_block(docs: DataFrame, block: list[tuple[object, list[bytes]]], k: int) -> DataFrame:
    """``item`` (its place in the block), ``doc_id`` and ``score`` of each task's best documents."""
    spark = docs.sparkSession
    terms = sorted({t for _, own in block for t in own})
    vectors = stored(restricted_vectors(docs, terms), "query-term-vectors")
    documents, length = vectors.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = dict(vectors.select(F.explode("terms").alias("t")).groupBy("t").count().collect())  # a row per query term at most
    df = np.array([held.get(i, 0) for i in range(len(terms))], np.int64)
    rank = np.empty(len(terms), np.int64)
    rank[np.lexsort((np.arange(len(terms)), df))] = np.arange(len(terms))
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * x + 1))) for x in df.tolist()], np.int64)
    place = {t: i for i, t in enumerate(terms)}
    queries = []
    for _, own in block:
        at = np.array([place[t] for t in own], np.int64)
        queries.append((rank[at], weight[at]))
    shared = spark.sparkContext.broadcast((rank, queries))

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank, queries = shared.value
        best: list[list[tuple[int, int]]] = [[] for _ in queries]

        def search(waiting: list[pa.RecordBatch]) -> None:
            whole = pa.Table.from_batches(waiting).combine_chunks()
            lists = whole["terms"].combine_chunks(), whole["counts"].combine_chunks()
            found, counts = (x.flatten().to_numpy(zero_copy_only=False).astype(np.int64) for x in lists)
            starts = np.concatenate([[0], np.cumsum(lists[0].value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
            ranks = rank[found]
            order = np.lexsort((ranks, np.repeat(np.arange(len(whole)), np.diff(starts))))
            m = np.array([10 + 90 * n * documents // length for n in whole["n"].to_pylist()], np.int64)
            trie = Trie(whole["doc_id"].to_numpy(), m, starts, ranks[order], counts[order])
            for i, (own, weights) in enumerate(queries):
                best[i] = trie.search(own, weights, k, best[i])

        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += len(batch.column(2).flatten())
            if size >= TRIE_ENTRIES:
                search(waiting)
                waiting, size = [], 0
        if size:
            search(waiting)
        rows = [(i, doc_id, -score) for i, own in enumerate(best) for score, doc_id in own]
        columns = zip(*rows) if rows else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item", "doc_id", "score"])

    return vectors.mapInArrow(each, "item long, doc_id long, score long")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10, item_id: str = "item_id") -> DataFrame:
    """The ``k`` documents of highest score above 0 for each item, equal scores by ascending ``doc_id``.

    Reads ``doc_id`` and ``text`` of ``docs`` and ``item_id`` and ``text`` of ``items``;
    other columns are ignored. Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and
    ``score``. Texts that are null or have no term match nothing, and rows without a
    ``doc_id`` do not count. A repeated document row counts, and may be ranked, each time; rows that repeat an item are one item
    with the terms of all. Items without an id are left out. An empty table on
    either side gives no rows.
    """
    spark = docs.sparkSession
    schema = f"item long, {item_id} {items.schema[item_id].dataType.simpleString()}"
    parts = []
    for block in query_blocks(items, item_id):
        names = spark.createDataFrame([(i, key) for i, (key, _) in enumerate(block)], schema)
        parts.append(_best_of_block(docs, block, k).join(F.broadcast(names), "item"))  # at most BLOCK_ITEMS rows
    if not parts:
        return spark.createDataFrame([], f"{schema.split(', ')[1]}, rank int, doc_id long, score long")
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    place = F.row_number().over(Window.partitionBy(item_id).orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select(item_id, "rank", "doc_id", "score")
