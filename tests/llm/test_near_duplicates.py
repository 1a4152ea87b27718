"""Components and SimHash groups against brute force."""

import random

import numpy as np
import xxhash

from hubspan.llm.components import component_roots
from hubspan.llm.simhash import near_anchors, near_duplicate_groups, near_pairs, spanning_links


def groups(nodes, links):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        x, y = sorted((root(a), root(b)))
        parent[y] = x
    return {n: root(n) for n in nodes}


def test_components_of_chains_stars_and_random_links(frame):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(1, 50)] + [(7, 7), (300, 300)]
    links += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(45)]
    found = {r.node: r.root for r in component_roots(frame(links, "a long, b long")).collect()}
    linked = {n for a, b in links if a != b for n in (a, b)}
    expected = groups(linked, [x for x in links if x[0] != x[1]])
    assert set(found) == linked
    assert len({(found[n], expected[n]) for n in linked}) == len(set(found.values())) == len(set(expected.values()))


def test_no_links_no_components(frame):
    assert component_roots(frame([], "a long, b long")).count() == 0


def close_prints(rng, size):
    centers = rng.integers(0, 2**63, 3, dtype=np.uint64)
    flips = lambda: np.uint64(sum(1 << int(b) for b in set(rng.integers(0, 64, rng.integers(0, 6)))))
    return np.unique(np.array([centers[rng.integers(3)] ^ flips() for _ in range(size)], np.uint64))


def test_anchors_bring_every_near_pair_together():
    rng = np.random.default_rng(1)
    for _ in range(60):
        prints = close_prints(rng, 50)
        row, anchor, home = near_anchors(prints, int(rng.integers(1, 20)), 2)
        at = [set(anchor[row == i].tolist()) for i in range(len(prints))]
        own = {int(r): int(a) for r, a, h in zip(row, anchor, home) if h}
        for i, x in enumerate(prints):
            for j, y in enumerate(prints):
                if int(x ^ y).bit_count() <= 2:
                    assert own[i] in at[j]


def test_both_ways_to_find_near_pairs_agree():
    prints = close_prints(np.random.default_rng(2), 80)
    crowd = np.unique(np.concatenate([prints, np.random.default_rng(4).integers(0, 2**63, 90_000, dtype=np.uint64)]))
    pairs = {(int(prints[a]), int(crowd[b])) for x in near_pairs(prints, crowd, 2) for a, b in zip(*x) if prints[a] != crowd[b]}
    assert pairs == {(int(x), int(y)) for x in prints for y in prints if x != y and int(x ^ y).bit_count() <= 2}
    a, b = spanning_links(prints, prints, 2)
    assert len(set(groups(prints.tolist(), zip(a.tolist(), b.tolist())).values())) == len(
        set(groups(prints.tolist(), pairs).values()))


def simhash(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_match_brute_force(frame):
    rng = random.Random(5)
    base = [[f"w{rng.randrange(5000)}" for _ in range(900)] for _ in range(4)]
    rows = [(1, None), (2, ""), (3, " \t"), (4, "one two"), (5, "ONE two"), (6, "x")]
    for i in range(60):
        words = list(rng.choice(base))
        for _ in range(rng.randrange(3)):
            words[rng.randrange(900)] = "changed"
        rows.append((10 + i, " ".join(words)))
    rows.append(rows[-1])
    found = near_duplicate_groups(frame([(i, t, 1) for i, t in rows], "doc_id long, text string, anchor int")).collect()
    prints = {i: simhash(t) for i, t in rows}
    links = [(i, j) for i in prints for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2]
    near = [x for x in links if prints[x[0]] != prints[x[1]]]
    expected = groups(prints, links)
    assert near and len(found) == len(rows)
    assert {tuple(r) for r in found} == {(i, f"{p:016x}", expected[i]) for i, p in prints.items()}
