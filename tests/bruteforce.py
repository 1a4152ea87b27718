"""Plain NumPy versions of the clustering rules, written for the tests.

They work on whole distance matrices, so they are only for small inputs, and
they share no code with the library.
"""

from __future__ import annotations

import numpy as np


def dist_matrix(p: np.ndarray) -> np.ndarray:
    sq = np.zeros((len(p), len(p)))
    for j in range(p.shape[1]):
        t = p[:, j][:, None] - p[:, j][None, :]
        sq += t * t
    return np.sqrt(sq)


def initial_radius(p: np.ndarray, k: int, z: int) -> float:
    keep, seen = [], set()
    for i in range(len(p)):
        key = tuple(p[i])
        if key not in seen:
            seen.add(key)
            keep.append(i)
        if len(keep) == k + z + 1:
            break
    if len(keep) < 2:
        return 0.0
    d = dist_matrix(p[keep])
    d[np.diag_indices(len(keep))] = np.inf
    return float(d.min()) / 2


def greedy(p, w, k, r, alpha=0.0, all_candidates=False):
    d = dist_matrix(p)
    z = np.ones(len(p), bool)
    picks = []
    while len(picks) < k and z.any():
        ball = ((d <= (1 + 2 * alpha) * r) * (w * z)[None, :]).sum(1)
        if not all_candidates:
            ball = np.where(z, ball, -1)
        c = int(np.argmax(ball))
        picks.append((c, int(ball[c])))
        z &= ~(d[c] <= (3 + 4 * alpha) * r)
        picks[-1] = picks[-1] + (int(w[z].sum()),)
    return picks, int(w[z].sum())


def kcenter(p, w, k, z, alpha=0.0, all_candidates=False):
    r0 = initial_radius(p, k, z)
    r, ladder = r0, []
    while True:
        picks, unc = greedy(p, w, k, r, alpha, all_candidates)
        ladder.append((r, len(picks), unc))
        if unc <= z:
            return [c for c, _, _ in picks], ladder
        r *= 2


def farthest_first(p, w, size):
    n = len(p)
    chosen = [0]
    best = np.full(n, np.inf)
    owner = np.zeros(n, int)
    for t in range(size):
        c = chosen[-1]
        sq = np.zeros(n)
        for j in range(p.shape[1]):
            sq += (p[:, j] - p[c, j]) * (p[:, j] - p[c, j])
        closer = sq < best
        owner[closer] = t
        best = np.where(closer, sq, best)
        if len(chosen) == size:
            break
        nxt = int(np.argmax(best))
        if best[nxt] == 0:
            break
        chosen.append(nxt)
    weights = np.zeros(len(chosen), dtype=np.int64)
    np.add.at(weights, owner, w)
    return chosen, weights


def objective(p, centers, z):
    d = np.full(len(p), np.inf)
    for c in centers:
        sq = np.zeros(len(p))
        for j in range(p.shape[1]):
            sq += (p[:, j] - c[j]) * (p[:, j] - c[j])
        d = np.minimum(d, np.sqrt(sq))
    return float(np.sort(d)[::-1][z])
