"""NumPy kernels that run inside Spark tasks on bounded groups.

This module imports nothing from the package, so its functions can be shipped to
Python workers by value: a cluster needs only NumPy and pandas on its executors.

* :func:`coreset_group` -- farthest-first traversal of one shard, with weights;
* :func:`pack_blocks`, :func:`next_farthest`, :func:`nearer_centers` -- the same traversal over many tasks;
* :func:`nearest_pivot`, :func:`point_bounds`, :func:`weight_within` -- ball
  weights from sums per cell, exact where a ball's edge may cross a cell;
* :func:`pair_sums` -- the weight within a radius of every point of two groups;
* :func:`solve_group` -- radius doubling and greedy covers over a bounded
  weighted point set (round 2 of the two-round solver).

Distances sum squared coordinate differences in coordinate order, like the
Spark column expressions, so both give bit-identical values.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa

MAX_GUESSES = 200


def sq_dist(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between rows of a (n x d) and rows of b (p x d), coordinates in order."""
    out = np.zeros((a.shape[0], b.shape[0]))
    for j in range(a.shape[1]):
        t = a[:, j][:, None] - b[:, j][None, :]
        out += t * t
    return out


def farthest_first_local(vecs: np.ndarray, weights: np.ndarray, size: int):
    """Farthest-first over rows sorted by id: (chosen row indices, weight per chosen point).

    Starts at row 0; each next point has the largest squared distance to its
    nearest chosen point (first such row on ties); stops at ``size`` points or
    when that distance is 0. Each row's weight goes to its nearest chosen point,
    equal squared distance to the lower rank.
    """
    n = len(vecs)
    if n == 0:
        return [], []
    chosen = [0]
    best = sq_dist(vecs, vecs[0:1])[:, 0]
    owner = np.zeros(n, dtype=np.int64)
    while len(chosen) < size:
        j = int(np.argmax(best))
        if best[j] == 0.0:
            break
        rank = len(chosen)
        chosen.append(j)
        d = sq_dist(vecs, vecs[j : j + 1])[:, 0]
        closer = d < best
        owner[closer] = rank
        best = np.where(closer, d, best)
    w = np.zeros(len(chosen), dtype=np.int64)
    np.add.at(w, owner, weights.astype(np.int64))
    return chosen, w


# Points that a task gathers before it packs them into blocks, one per group.
BLOCK_POINTS = 500_000
# A block holds its points as plain bytes: one row then moves very many points at once.
BLOCK_SCHEMA = ("_n int, ids binary, vecs binary, weights binary, d2 binary, owner binary, "
                "far_ids binary, far_vecs binary, far_d2 binary, more boolean")


def farthest_rows(d2: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` rows of largest ``d2``, ties to the smallest ids; the last row is the least of them."""
    rows = np.arange(len(d2))
    if count < len(d2):
        cut = np.partition(d2, len(d2) - count)[len(d2) - count]
        above, level = np.flatnonzero(d2 > cut), np.flatnonzero(d2 == cut)
        rows = np.concatenate([above, level[np.argsort(ids[level])][: count - len(above)]])
    return rows[np.lexsort((ids[rows], -d2[rows]))]


def _block(n: int, ids, vecs, weights, d2, owner, count: int) -> pa.RecordBatch:
    far = farthest_rows(d2, ids, count)
    arrays = (ids, vecs, weights, d2, owner, ids[far], vecs[far], d2[far])
    columns = [pa.array([a.tobytes()], pa.binary()) for a in arrays]
    return pa.RecordBatch.from_arrays(
        [pa.array([n], pa.int32()), *columns, pa.array([len(far) < len(ids)])],
        ["_n", "ids", "vecs", "weights", "d2", "owner", "far_ids", "far_vecs", "far_d2", "more"])


def pack_blocks(count: int):
    """mapInArrow body: pack points (_n, point_id, vec, weight) into blocks that name their ``count`` smallest ids."""

    def packed(parts):
        group, ids, vecs, weights = (np.concatenate(column) for column in zip(*parts))
        order = np.argsort(group, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
            yield _block(int(group[rows[0]]), ids[rows], vecs[rows], weights[rows], np.full(len(rows), np.inf),
                         np.full(len(rows), -1, np.int32), count)

    def run(batches):
        parts, size = [], 0
        for batch in batches:
            if len(batch):
                plain = [batch.column(name).to_numpy(zero_copy_only=False) for name in ("_n", "point_id", "weight")]
                parts.append((plain[0], plain[1], _vectors(batch), plain[2]))
                size += len(batch)
            if size >= BLOCK_POINTS:
                yield from packed(parts)
                parts, size = [], 0
        if parts:
            yield from packed(parts)

    return run


def _unpacked(row: dict, prefix: str = ""):
    ids, d2 = np.frombuffer(row[f"{prefix}ids"], np.int64), np.frombuffer(row[f"{prefix}d2"], np.float64)
    return ids, np.frombuffer(row[f"{prefix}vecs"], np.float64).reshape(len(ids), -1), d2


def next_farthest(blocks: list, count: int):
    """The next farthest-first choices of a group, as (point_id, vec), that the farthest points of its blocks settle.

    A choice counts only while it stays ahead of the last point that a block with more points names.
    """
    if not blocks:
        return []
    ids, vecs, d2 = (np.concatenate(column) for column in zip(*(_unpacked(b, "far_") for b in blocks)))
    lasts = [_unpacked(b, "far_") for b in blocks if b["more"]]
    last = max(((d[-1], -i[-1]) for i, _, d in lasts), default=(-1.0, 0))
    picks = []
    while len(picks) < count:
        far = np.flatnonzero(d2 == d2.max())
        j = far[np.argmin(ids[far])]
        if d2[j] == 0.0 or (d2[j], -ids[j]) < last:
            break
        picks.append((int(ids[j]), vecs[j].tolist()))
        d2 = np.minimum(d2, sq_dist(vecs, vecs[j : j + 1])[:, 0])
    return picks


def nearer_centers(fresh: dict, count: int):
    """mapInArrow body: update blocks with their group's new centers (first rank, vectors) and name their ``count`` farthest points."""

    def run(batches):
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1)
                first, centers = fresh.get(row.column("_n")[0].as_py(), (0, []))
                if not centers:
                    yield row
                    continue
                row = row.to_pylist()[0]
                ids, vecs, d2 = _unpacked(row)
                d2, owner = d2.copy(), np.frombuffer(row["owner"], np.int32).copy()
                for part in _chunks(vecs, 4):
                    own, best, rank = vecs[part], d2[part], owner[part]
                    for place, center in enumerate(centers):
                        d = sq_dist(own, np.array([center]))[:, 0]
                        closer = d < best
                        best[closer], rank[closer] = d[closer], first + place
                yield _block(row["_n"], ids, vecs, np.frombuffer(row["weights"], np.int64), d2, owner, count)

    return run


def owned_weights(batches):
    """mapInArrow body: the weight of each block's points by the center that they are nearest to."""
    for batch in batches:
        for row in batch.select(["_n", "weights", "owner"]).to_pylist():
            owner = np.frombuffer(row["owner"], np.int32)
            sums = np.zeros(owner.max() + 1, np.int64)
            np.add.at(sums, owner, np.frombuffer(row["weights"], np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(sums), row["_n"], np.int32)), pa.array(np.arange(len(sums), dtype=np.int32)), pa.array(sums)],
                ["_n", "center_rank", "weight"])


def coreset_group(size: int, keys: list[str]):
    """applyInPandas body: the weighted farthest-first coreset of one group."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("point_id", kind="stable").reset_index(drop=True)
        ids = pdf["point_id"].to_numpy(dtype=np.int64)
        vecs = np.array(pdf["vec"].tolist(), dtype=np.float64).reshape(len(pdf), -1)
        chosen, w = farthest_first_local(vecs, pdf["weight"].to_numpy(dtype=np.int64), size)
        out = pd.DataFrame(
            {
                "shard": np.full(len(chosen), int(pdf["shard"].iloc[0]), dtype=np.int32),
                "center_rank": np.arange(len(chosen), dtype=np.int32),
                "point_id": ids[chosen],
                "vec": [vecs[j].tolist() for j in chosen],
                "weight": np.asarray(w, dtype=np.int64),
            }
        )
        for key in keys:
            if key != "shard":
                out[key] = pdf[key].iloc[0]
        return out

    return run


def solve_local(order, ids, vecs, weights, k: int, z: int, alpha: float, candidates: str = "uncovered"):
    """Radius doubling and greedy covers over rows held in memory.

    Rows are sorted by ``order``, which settles ties and the walk for the first
    k+z+1 distinct vectors. Returns (picks as (point_id, row), ladder, sorted vecs).
    """
    srt = np.argsort(order, kind="stable")
    ids, vecs, weights = ids[srt], vecs[srt], weights[srt].astype(np.int64)
    n = len(ids)
    m = k + z + 1
    seen = set()
    firsts = []
    for i in range(n):
        key = (vecs[i] + 0.0).tobytes()  # -0.0 equals 0.0
        if key in seen:
            continue
        seen.add(key)
        firsts.append(i)
        if len(firsts) == m:
            break
    if len(firsts) < 2:
        r0 = 0.0
    else:
        sub = vecs[firsts]
        d = np.sqrt(sq_dist(sub, sub))
        d[np.diag_indices(len(firsts))] = np.inf
        r0 = float(d.min()) / 2.0
    dist = np.sqrt(sq_dist(vecs, vecs))
    r = r0
    ladder = []
    for guess in range(1, MAX_GUESSES + 1):
        rb = (1 + 2 * alpha) * r
        rr = (3 + 4 * alpha) * r
        inball = (dist <= rb).astype(np.int64)
        zmask = np.ones(n, dtype=bool)
        bw = inball @ weights
        picks = []
        while len(picks) < k and zmask.any():
            score = bw if candidates == "all" else np.where(zmask, bw, -1)
            c = int(np.argmax(score))
            picks.append(c)
            removed = zmask & (dist[c] <= rr)
            zmask &= ~removed
            bw = bw - inball[:, removed] @ weights[removed]
        unc = int(weights[zmask].sum())
        ladder.append((guess, r, len(picks), unc))
        if unc <= z:
            return [(int(ids[c]), c) for c in picks], ladder, vecs
        if r == 0.0:
            raise RuntimeError("radius 0 left too much weight uncovered")
        r *= 2
    raise RuntimeError("no feasible radius found")


def solve_group(k: int, z: int, alpha: float, candidates: str, keys: list[str], skip_below: int | None = None):
    """applyInPandas body: one bounded solve per group, as guess rows and center rows.

    With ``skip_below``, a group whose ``n`` column is at most z yields no rows.
    """

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        cols = ["kind", "guess", "radius", "centers", "uncovered", "center_rank", "point_id", "vec"]
        if skip_below is not None and int(pdf["n"].iloc[0]) <= z:
            out = pd.DataFrame({c: [] for c in cols})
            for key in keys:
                out[key] = []
            return out
        vecs = np.array(pdf["vec"].tolist(), dtype=np.float64).reshape(len(pdf), -1)
        picks, ladder, sorted_vecs = solve_local(
            pdf["oid"].to_numpy(np.int64),
            pdf["point_id"].to_numpy(np.int64),
            vecs,
            pdf["weight"].to_numpy(np.int64),
            k,
            z,
            alpha,
            candidates,
        )
        ng, nc = len(ladder), len(picks)
        out = pd.DataFrame(
            {
                "kind": ["guess"] * ng + ["center"] * nc,
                "guess": pd.array([g for g, _, _, _ in ladder] + [None] * nc, dtype="Int32"),
                "radius": pd.array([r for _, r, _, _ in ladder] + [None] * nc, dtype="Float64"),
                "centers": pd.array([c for _, _, c, _ in ladder] + [None] * nc, dtype="Int32"),
                "uncovered": pd.array([u for _, _, _, u in ladder] + [None] * nc, dtype="Int64"),
                "center_rank": pd.array([None] * ng + list(range(nc)), dtype="Int32"),
                "point_id": pd.array([None] * ng + [pid for pid, _ in picks], dtype="Int64"),
                "vec": [None] * ng + [sorted_vecs[row].tolist() for _, row in picks],
            }
        )
        for key in keys:
            out[key] = pdf[key].iloc[0]
        return out

    return run


# Bounds of a ball's weight from cell sums. Distances are widened by this share, so
# that rounding never settles a cell that the ball's edge may cross.
BOUND_SLACK = 1e-9
# Pairs of points compared at a time: arrays of under a megabyte stay in the processor's cache.
CHUNK_PAIRS = 100_000


def _vectors(batch) -> np.ndarray:
    return batch.column("vec").flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)


def _chunks(rows: np.ndarray, others: int):
    """Slices of ``rows``, each small enough to be compared with ``others`` points at once."""
    step = max(1, CHUNK_PAIRS // max(1, others))
    return [slice(start, start + step) for start in range(0, len(rows), step)]


def _inside_and_touched(apart: np.ndarray, reach: np.ndarray, radius: float, own_reach=0.0):
    """Which cells lie wholly within a ball, and which it may touch; one row of ``apart`` per ball.

    With ``own_reach``, for every ball around a point that near to the row's place.
    """
    spread = reach[None, :] + np.reshape(own_reach, (-1, 1))
    inside = (apart + spread) * (1 + BOUND_SLACK) <= radius
    return inside, apart * (1 - BOUND_SLACK) - spread * (1 + BOUND_SLACK) <= radius


def _weigh(chosen: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Summed weight of the chosen columns of each row; in doubles, exact up to a total of 2**53."""
    return (chosen @ weights.astype(np.float64)).astype(np.int64)


def ball_bounds(apart, reach, weights, radius: float, own_reach=0.0):
    """Least and greatest weight of each ball."""
    return tuple(_weigh(cells, weights) for cells in _inside_and_touched(apart, reach, radius, own_reach))


def settled_weight(centers, pivots, reach, weights, radius: float):
    """Weight each ball surely holds from cells that no ball's edge may cross, and the other cells."""
    doubtful = np.zeros(len(pivots), dtype=bool)
    chunks = _chunks(centers, len(pivots))
    for part in chunks:
        inside, touched = _inside_and_touched(np.sqrt(sq_dist(centers[part], pivots)), reach, radius)
        doubtful |= (touched & ~inside).any(axis=0)
    doubtful &= weights > 0
    sure = np.where(doubtful, 0, weights)
    known = [ball_bounds(np.sqrt(sq_dist(centers[part], pivots)), reach, sure, radius)[0] for part in chunks]
    return np.concatenate(known), np.flatnonzero(doubtful)


def within(a: np.ndarray, b: np.ndarray, radius: float) -> np.ndarray:
    """Which rows of b lie within ``radius`` of each row of a, as ``sqrt(sq_dist(a, b)) <= radius`` tells.

    A matrix product settles all pairs but those that rounding could decide.
    """
    a2, b2 = np.einsum("ij,ij->i", a, a), np.einsum("ij,ij->i", b, b)
    gap = a @ b.T
    gap *= -2.0
    gap += a2[:, None]
    gap += b2[None, :] - radius * radius
    near = gap <= 0
    unsure = 1e-14 * (a.shape[1] + 4) * (a2.max(initial=0) + b2.max(initial=0) + radius * radius)
    i, j = np.nonzero(np.abs(gap, out=gap) <= unsure)
    near[i, j] = np.sqrt(sq_dist_rows(a[i], b[j])) <= radius
    return near


def nearest_pivot(pivots: np.ndarray):
    """mapInArrow body: add each point's cell (its nearest pivot) and its distance to the pivot."""

    def run(batches):
        for batch in batches:
            vecs, cell, far = _vectors(batch), [], []
            for part in _chunks(vecs, len(pivots)):
                d = sq_dist(vecs[part], pivots)
                cell.append(d.argmin(axis=1))
                far.append(np.sqrt(d.min(axis=1)))
            if cell:
                new = [pa.array(np.concatenate(cell).astype(np.int32)), pa.array(np.concatenate(far))]
                yield type(batch).from_arrays([*batch.columns, *new], [*batch.schema.names, "cell", "far"])

    return run


def spread_points(size: int):
    """mapInArrow body: at most ``size`` of a task's points (vec), far from each other."""

    def run(batches):
        kept = None
        for batch in batches:
            if len(batch):
                vecs = _vectors(batch) if kept is None else np.concatenate([kept, _vectors(batch)])
                kept = vecs[farthest_first_local(vecs, np.ones(len(vecs)), size)[0]]
        if kept is not None:
            yield pa.RecordBatch.from_arrays([pa.array(kept.tolist(), pa.list_(pa.float64()))], ["vec"])

    return run


def nearest_pick(picks: list):
    """mapInArrow body: add each point's distance to the nearest of ``picks`` (infinite if there is none) as ``near``."""

    def run(batches):
        for batch in batches:
            near = np.full(len(batch), np.inf)
            for pick in picks if len(batch) else []:
                near = np.minimum(near, np.sqrt(sq_dist(_vectors(batch), np.array([pick]))[:, 0]))
            yield type(batch).from_arrays([*batch.columns, pa.array(near)], [*batch.schema.names, "near"])

    return run


def point_bounds(pivots: np.ndarray, reach: np.ndarray, weights: np.ndarray, radius: float):
    """mapInArrow body: add the least and greatest weight of each point's ball."""

    def run(batches):
        for batch in batches:
            vecs = _vectors(batch)
            found = [ball_bounds(np.sqrt(sq_dist(vecs[part], pivots)), reach, weights, radius)
                     for part in _chunks(vecs, len(pivots))]
            if found:
                bounds = [pa.array(np.concatenate(b)) for b in zip(*found)]
                yield type(batch).from_arrays([*batch.columns, *bounds], [*batch.schema.names, "low", "high"])

    return run


def weight_within(centers: np.ndarray, radius: float):
    """mapInArrow body: the weight a task's points add to the ball of each center."""

    def run(batches):
        held = np.zeros(len(centers), dtype=np.int64)
        for batch in batches:
            vecs, weights = _vectors(batch), batch.column("w").to_numpy(zero_copy_only=False)
            for part in _chunks(vecs, len(centers)):
                held += _weigh(within(centers, vecs[part], radius), weights[part])
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(held[some])], ["i", "w"])

    return run


# Points of a leaf, the smallest box whose pairs are settled together.
LEAF_POINTS = 64


def leaf_order(vecs: np.ndarray) -> np.ndarray:
    """Rows of ``vecs`` as leaves of near points, one per row: halved at the median of the widest side each time.

    Leaves are equally large; the last row of ``vecs`` fills them up, as the index ``len(vecs)``.
    """
    leaves = 1 << max(0, -(-len(vecs) // LEAF_POINTS) - 1).bit_length()
    padded = np.concatenate([vecs, vecs[-1:]])
    order = np.full(leaves * -(-len(vecs) // leaves), len(vecs))
    order[: len(vecs)] = np.arange(len(vecs))
    order = order[None, :]
    while len(order) < leaves:
        at = padded[order]
        side = (at.max(axis=1) - at.min(axis=1)).argmax(axis=1)
        along = np.take_along_axis(at, side[:, None, None], axis=2)[:, :, 0]
        half = order.shape[1] // 2
        order = np.take_along_axis(order, along.argpartition(half, axis=1), axis=1).reshape(2 * len(order), half)
    return order


class _Leaves:
    """A group's points in leaves, with each leaf's box and weight and room for the sums."""

    def __init__(self, vecs: np.ndarray, weights: np.ndarray):
        self.order = leaf_order(vecs)
        self.vecs = np.concatenate([vecs, vecs[-1:]])[self.order]
        self.weights = np.append(weights, 0)[self.order].astype(np.float64)
        self.low, self.high = self.vecs.min(axis=1), self.vecs.max(axis=1)
        self.total = self.weights.sum(axis=1)
        self.sums, self.whole = np.zeros(self.order.shape), np.zeros(len(self.order))
        self.square = np.einsum("lpd,lpd->lp", self.vecs, self.vecs)

    def result(self, size: int) -> np.ndarray:
        out = np.zeros(size + 1, dtype=np.int64)
        out[self.order] = self.sums + self.whole[:, None]
        return out[:size]


def pair_sums(a: np.ndarray, a_weights: np.ndarray, b: np.ndarray, b_weights: np.ndarray, radius: float):
    """For each row of a the weight of the rows of b within ``radius``, and the other way round.

    With ``b`` None, the weight among the rows of a, each row's own included. Leaves that
    lie wholly within reach of each other count as a whole; pairs are those of :func:`within`.
    """
    left = _Leaves(a, a_weights)
    right = left if b is None else _Leaves(b, b_weights)
    dim, limit = a.shape[1], radius * radius
    unsure = 1e-14 * (dim + 4) * (left.square.max() + right.square.max() + limit)
    ours = np.concatenate([-2.0 * left.vecs, left.square[:, :, None], np.ones((*left.order.shape, 1))], axis=2)
    theirs = np.concatenate(
        [right.vecs, np.ones((*right.order.shape, 1)), right.square[:, :, None] - limit], axis=2)
    step = max(1, CHUNK_PAIRS // (left.order.shape[1] * right.order.shape[1]))
    for i in range(len(left.order)):
        first = i if b is None else 0
        low, high = right.low[first:], right.high[first:]
        apart = np.maximum(np.maximum(low - left.high[i], left.low[i] - high), 0.0)
        across = np.maximum(high - left.low[i], left.high[i] - low)
        inside = np.einsum("ld,ld->l", across, across) * (1 + BOUND_SLACK) <= limit
        touched = np.einsum("ld,ld->l", apart, apart) * (1 - BOUND_SLACK) <= limit
        wholly = first + np.flatnonzero(inside)
        left.whole[i] += right.total[wholly].sum()
        right.whole[wholly[wholly > i] if b is None else wholly] += left.total[i]
        doubtful = first + np.flatnonzero(touched & ~inside)
        for start in range(0, len(doubtful), step):
            some = doubtful[start : start + step]
            gap = ours[i] @ theirs[some].reshape(-1, dim + 2).T
            near = gap <= 0
            close = np.abs(gap, out=gap) <= unsure
            if close.any():
                p, q = np.nonzero(close)
                exact = sq_dist_rows(left.vecs[i][p], right.vecs[some].reshape(-1, dim)[q])
                near[p, q] = np.sqrt(exact) <= radius
            near = near.astype(np.float64)
            left.sums[i] += near @ right.weights[some].ravel()
            back = (left.weights[i] @ near).reshape(len(some), -1)
            if b is None and some[0] == i:  # a leaf's own pairs are counted above
                some, back = some[1:], back[1:]
            right.sums[some] += back
    return left.result(len(a)), None if b is None else right.result(len(b))


def sq_dist_rows(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distance of each row of a to the same row of b, coordinates in order."""
    out = np.zeros(len(a))
    for j in range(a.shape[1]):
        t = a[:, j] - b[:, j]
        out += t * t
    return out


def group_pair_sums(radius: float):
    """applyInArrow body: :func:`pair_sums` for one pair of groups (oid, vec, w, second), or one group with itself."""

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        oid, weights = rows["oid"].to_numpy(), rows["w"].to_numpy()
        vecs = rows["vec"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)
        second = rows["second"].to_numpy()
        if second.any() and not second.all():
            a, b = np.flatnonzero(~second), np.flatnonzero(second)
            sums = pair_sums(vecs[a], weights[a], vecs[b], weights[b], radius)
            return pa.table({"oid": np.concatenate([oid[a], oid[b]]), "bw": np.concatenate(sums)})
        return pa.table({"oid": oid, "bw": pair_sums(vecs, weights, None, None, radius)[0]})

    return run
