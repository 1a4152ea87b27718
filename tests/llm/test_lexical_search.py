"""Ranked documents equal those of a plain scoring of every document."""

import math
import random
import re
from collections import Counter

import pytest

from hubspan.llm import lexical_search
from hubspan.llm.lexical_search import best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def plain_ranking(docs, items, k):
    texts = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n_docs, length = len(texts), sum(sum(c.values()) for _, c in texts)
    df = Counter(t for _, c in texts for t in c)
    out = set()
    for item in {i for i, _ in items}:
        own = {t for i, text in items if i == item for t in terms(text)}
        scores = []
        for doc_id, held in texts:
            m = 100 - 90 + 90 * sum(held.values()) * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * held[t] // (1000 * held[t] + 8 * m))
                        for t in own & held.keys())
            scores += [(-score, doc_id)] if score > 0 else []
        out |= {(item, rank, doc_id, -s) for rank, (s, doc_id) in enumerate(sorted(scores)[:k], 1)}
    return out


@pytest.mark.parametrize("trie_entries, leaf, block", [(10**6, 64, 4000), (300, 1, 7), (10**6, 1, 4000)])
def test_equals_plain_ranking(frame, monkeypatch, trie_entries, leaf, block):
    monkeypatch.setattr(lexical_search, "TRIE_ENTRIES", trie_entries)
    monkeypatch.setattr(lexical_search, "LEAF_DOCUMENTS", leaf)
    monkeypatch.setattr(lexical_search, "BLOCK_ITEMS", block)
    rng = random.Random(4)
    word = lambda: f"W{int(rng.paretovariate(0.7)) % 300}é"
    docs = [(1, None), (2, ""), (3, "-- !"), (4, "w1é_W2é"), (5, "w1é " * 5000)]
    docs += [(100 + i, " ".join(word() for _ in range(rng.choice([3, 30, 200])))) for i in range(300)]
    docs += [(500 + i, docs[-1][1]) for i in range(100)] + [(900, " ".join(f"w{i}é" for i in range(300)))]
    items = [(i, " ".join(word() for _ in range(rng.randrange(1, 40)))) for i in range(25)]
    items += [(30, None), (31, "unheard"), (3, "w5é w299é"), items[0]]
    found = best_documents(frame(docs, "doc_id long, text string"), frame(items, "item_id long, text string")).collect()
    assert {tuple(r) for r in found} == plain_ranking(docs, items, 10)
    assert len(found) == len({(r.item_id, r["rank"]) for r in found})


def test_empty_tables(frame):
    docs, items = frame([], "doc_id long, text string, rank int"), frame([], "item_id string, text string")
    assert best_documents(docs, items).collect() == []
    assert best_documents(docs, frame([("a", "word")], "item_id string, text string")).collect() == []
