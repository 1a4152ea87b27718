"""Group near-duplicate documents by SimHash fingerprints, searched around anchor points.

Two fingerprints are linked if they differ in few bits. To find all links without
comparing all pairs, a covering code spreads anchor points over the fingerprint
space: the 64 bits are cut into blocks, and the anchors are the words whose blocks
are all zeros or all ones. A fingerprint's home is the anchor it is nearest to.
Each fingerprint is also copied to every anchor that is home to some fingerprint
within the maximum distance, all of which lie within covering radius plus maximum
distance. So at each anchor, comparing those at home with all present finds every
link. Anchors return a spanning forest of the links, not the links, and components
are joined up by :mod:`hubspan.llm.components`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubspan.llm.components import component_roots
from hubspan.llm.frames import id_and_text, stored, text_bytes

SEED = 42
#: Fingerprint pairs compared at once.
PAIRS_AT_ONCE = 4_000_000


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of the word shingles of a text, as an unsigned number; 0 without words.

    A-Z are lower-cased; words are separated by ASCII white space. A bit is set if
    it is set in over half the shingles' hashes. A text of fewer words is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    digests = b"".join([xxhash.xxh64_digest(b" ".join(s), SEED) for s in shingles])
    bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(bits)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and its ``fingerprint`` as a signed long; a null text counts as empty."""

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle_words) for _, t in id_and_text([batch])], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), text_bytes()).mapInArrow(each, "doc_id long, fingerprint long")


def block_edges(blocks: int) -> list[int]:
    return [64 * i // blocks for i in range(blocks + 1)]


def near_anchors(prints: np.ndarray, blocks: int, distance: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row of ``prints``, anchor number, is home) for each anchor a fingerprint must be compared at.

    Bit j of an anchor number is the value of block j. These are the homes of all
    fingerprints that differ in at most ``distance`` bits.
    """
    edges = block_edges(blocks)
    home = np.zeros(len(prints), np.int64)
    flips = np.empty((len(prints), blocks), np.int64)  # bit flips until another value wins the block
    for j, (low, high) in enumerate(zip(edges, edges[1:])):
        ones = np.bitwise_count(prints & np.uint64((1 << high) - (1 << low))).astype(np.int64)
        half = (high - low) // 2
        home |= (ones > half).astype(np.int64) << j
        flips[:, j] = np.where(ones > half, ones - half, half + 1 - ones)
    row, anchor, left = np.arange(len(prints)), home, np.full(len(prints), distance)
    for j in range(blocks):
        turned = np.flatnonzero(left >= flips[row, j])
        left = np.concatenate([left, left[turned] - flips[row[turned], j]])
        anchor = np.concatenate([anchor, anchor[turned] ^ (1 << j)])
        row = np.concatenate([row, row[turned]])
    return row, anchor, np.arange(len(row)) < len(prints)


def near_pairs(homes: np.ndarray, present: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (in ``homes``, in sorted ``present``) of pairs within ``distance`` bits, in bounded pieces.

    Compares all pairs, or looks up all near fingerprints where that is less work,
    so a crowded anchor costs a bounded amount per fingerprint.
    """
    masks = [sum(1 << b for b in bits) for d in range(1, distance + 1) for bits in combinations(range(64), d)]
    if len(present) > 40 * len(masks):
        for mask in masks:
            sought = homes ^ np.uint64(mask)
            at = np.minimum(np.searchsorted(present, sought), len(present) - 1)
            hit = np.flatnonzero(present[at] == sought)
            yield hit, at[hit]
        return
    step = max(1, PAIRS_AT_ONCE // max(1, len(present)))
    for i in range(0, len(homes), step):
        near = np.bitwise_count(homes[i : i + step, None] ^ present[None, :]) <= distance
        a, b = np.nonzero(near)
        yield a + i, b


def spanning_links(homes: np.ndarray, present: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join up everything that near pairs join, at most one for each fingerprint present."""
    label = np.arange(len(present))
    own = np.searchsorted(present, homes)
    for a, b in near_pairs(homes, present, distance):
        a = own[a]
        while len(a):
            low = np.minimum(label[a], label[b])
            np.minimum.at(label, label[a], low)
            np.minimum.at(label, label[b], low)
            while (label[label] != label).any():
                label = label[label]
            apart = label[a] != label[b]
            a, b = a[apart], b[apart]
    moved = np.flatnonzero(label != np.arange(len(present)))
    return present[moved], present[label[moved]]


def anchor_links(prints: DataFrame, distance: int, blocks: int) -> DataFrame:
    """``a``, ``b``: fingerprint links that connect all fingerprints within ``distance`` bits of each other."""

    def spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 20_000):
                own = batch.column(0).slice(start, 20_000).to_numpy(zero_copy_only=False).view(np.uint64)
                row, anchor, home = near_anchors(own, blocks, distance)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor), pa.array(own[row].view(np.int64)), pa.array(home)],
                    ["anchor", "fingerprint", "home"],
                )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        present = group["fingerprint"].to_numpy().view(np.uint64)
        a, b = spanning_links(present[group["home"].to_numpy()], np.sort(present), distance)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    copies = prints.select("fingerprint").mapInArrow(spread, "anchor long, fingerprint long, home boolean")
    return copies.groupBy("anchor").applyInPandas(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Documents are linked if their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest ``doc_id`` that links lead to, itself included.
    Null and empty texts have fingerprint 0 and are linked like others. Copies
    share one fingerprint, so only distinct fingerprints are compared. Repeated
    rows are returned as often as given; other columns are ignored.
    """
    members = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(members.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    # about 256 fingerprints at home with each anchor, however many there are
    blocks = min(24, max(1, distinct.count().bit_length() - 8))
    roots = component_roots(anchor_links(distinct, distance, blocks))
    rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    rooted = stored(rooted, "rooted-fingerprints")
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = stored(rooted.join(smallest, "root").select("fingerprint", "component_id"), "components")
    # a stored right side lets adaptive execution split the rows of a much-repeated fingerprint
    return members.join(components, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
