"""Mined phrases equal those of plain counting."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hubspan.llm import phrase_mining
from hubspan.llm.phrase_mining import cut_score, mine_phrases


def plain(rows, longest, least, share, top):
    counts, out = {}, set()
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        text = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            own.update(tuple(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    for lang, own in counts.items():
        found = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        size, scored = sum(a for p, a in own.items() if len(p) == 1), []
        for p, a in found.items():
            inside = lambda q: len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if any(inside(q) and 100 * b >= share * a for q, b in found.items()):
                continue
            score, _, l, r = min((10**6 * a * a // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1):
            out.add((lang, rank, p.decode(), -a, l, r, size, -score))
    return out


@pytest.mark.parametrize("longest, words, row, hot", [(3, 10**6, 250, 1e-3), (4, 50, 2, 0.05)])
def test_equals_plain_counting(frame, monkeypatch, longest, words, row, hot):
    monkeypatch.setattr(phrase_mining, "WORDS_AT_ONCE", words)
    monkeypatch.setattr(phrase_mining, "ROW_ENTRIES", row)
    monkeypatch.setattr(phrase_mining, "HOT_SHARE", hot)
    rng = random.Random(5)
    word = lambda: rng.choice(["The", "of", "é x", "a-b", "\x00", "日本", f"w{rng.randrange(40)}", f"r{rng.random()}"])
    rows = [(rng.choice(["en", "fr", None, "und"]), "".join(word() + rng.choice([" ", "  ", "\t", ", ", "\n", " ", " "])
                                                   for _ in range(rng.randrange(60)))) for _ in range(500)]
    rows += [("en", None), ("de", ""), ("fr", "the same passage of words again. " * 30)] + rows[:50]
    found = mine_phrases(frame(rows, "lang string, text string"), longest, 5, 50, 100).collect()
    assert {tuple(r) for r in found} == plain(rows, longest, 5, 50, 100)


def test_scores_beyond_64_bits(frame):
    a, l, r = 10**12 + 7, 3 * 10**12 + 1, 10**13 + 3
    score = frame([(a, l, r)], "a long, l long, r long").select(cut_score(F.col("a"), F.col("l"), F.col("r"))).first()[0]
    assert score == 10**6 * a * a // (l * r)


def test_empty_table_and_clashing_columns(frame):
    assert mine_phrases(frame([], "doc_id long, lang string, text string, n int")).collect() == []
    found = mine_phrases(frame([("x", "a b " * 10, 1, "p")] * 2, "lang string, text string, n int, phrase string"))
    assert [r.phrase for r in found.collect()] == ["a b a", "b a b"]
