"""NumPy kernel that counts the members shared by the sets of two blocks.

This module imports nothing from the package, so it can be shipped to Python workers by value.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Pairs of places written out at a time (32 MB), and for one member at most.
CHUNK_PAIRS, MEMBER_PAIRS = 4_000_000, 2000
#: Rows of counts ranked at a time.
RANKED_ROWS = 256


def _lists(column) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Values of a list column, and where each list starts and how long it is."""
    length = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64), np.cumsum(length) - length, length


def add_shared(counts: np.ndarray, x, y) -> None:
    """Add 1 to ``counts`` at each place of a member's list in ``x`` and each in its list in ``y``."""
    (xs, x_start, x_len), (ys, y_start, y_len) = _lists(x), _lists(y)
    pairs = x_len * y_len
    for r in np.flatnonzero(pairs > MEMBER_PAIRS):
        counts[np.ix_(xs[x_start[r]:x_start[r] + x_len[r]], ys[y_start[r]:y_start[r] + y_len[r]])] += 1
    few = np.flatnonzero(pairs <= MEMBER_PAIRS)
    for rows in np.split(few, np.flatnonzero(np.diff(np.cumsum(pairs[few]) // CHUNK_PAIRS)) + 1):
        size, own = pairs[rows], np.repeat(rows, pairs[rows])
        nth = np.arange(len(own)) - np.repeat(np.cumsum(size) - size, size)
        left, right = np.divmod(nth, y_len[own])
        at = xs[x_start[own] + left] * counts.shape[1] + ys[y_start[own] + right]
        counts += np.bincount(at, minlength=counts.size).reshape(counts.shape)


def best_partners(counts: np.ndarray, own: np.ndarray, other: np.ndarray, h: int):
    """For each row, its ``h`` most similar columns, ties to the first: (row, column, shared, similarity)."""
    for start in range(0, len(counts), RANKED_ROWS):
        shared = counts[start:start + RANKED_ROWS]
        either = own[start:start + RANKED_ROWS, None] + other[None, :] - shared
        like = np.divide(shared, either, out=np.zeros(shared.shape), where=shared > 0)
        least = np.partition(like, -h, axis=1)[:, -h] if h < like.shape[1] else np.zeros(len(like))
        row, column = np.nonzero((like >= least[:, None]) & (shared > 0))
        order = np.lexsort((column, -like[row, column], row))
        row, column = row[order], column[order]
        kept = np.arange(len(row)) - np.searchsorted(row, row) < h
        row, column = row[kept], column[kept]
        yield row + start, column, shared[row, column], like[row, column]


def best_of_blocks(blocks: int, places: int, h: int):
    """applyInArrow body: the best partners that the sets of blocks ``i`` and ``j`` have in each other.

    Place p of block i is the set numbered p * blocks + i. One row holds the sizes of the
    sets (``sizes``); each other row holds the places of one member's sets.
    """

    def run(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        i, j = (k.as_py() for k in key)
        counts = np.zeros((places, places), dtype=np.int64)
        own, other = np.zeros(places, dtype=np.int64), np.zeros(places, dtype=np.int64)
        for batch in batches:
            told = batch.column("sizes")
            for row in batch.filter(told).to_pylist():
                own[:len(row["x"])], other[:len(row["y"])] = row["x"], row["y"]
            batch = batch.filter(pc.invert(told))
            add_shared(counts, batch.column("x"), batch.column("y"))
        sides = [(i, j, counts, own, other)]
        if i == j:
            np.fill_diagonal(counts, 0)
        else:
            sides.append((j, i, counts.T, other, own))
        for a, b, shared, a_size, b_size in sides:
            for row, column, n, like in best_partners(shared, a_size, b_size, h):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v) for v in (row * blocks + a, column * blocks + b, n, like)], ["a", "b", "shared", "similarity"])

    return run
