"""Text operators on small made-up rows, odd ones included, against brute force."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hubspan.llm import chat_format, exact_dedup, main_text, packing, permutation_index, substring_dedup, toxicity
from hubspan.llm.word_tokens import TextEncoder

ODD = [(1, None), (2, ""), (3, "a"), (4, "a"), (5, " \n"), (6, "É ñ 日本 <|endoftext|> don't 12"), (6, "again the same id")]


@pytest.mark.parametrize("chunk_hash", [F.xxhash64, lambda c: F.pmod(F.xxhash64(c), F.lit(3))])
def test_exact_copies(frame, chunk_hash):
    rng = random.Random(1)
    long = [" ".join(f"w{rng.randrange(99)}." for _ in range(900)) for _ in range(4)]
    rows = ODD[:6] + [(10 + i, rng.choice(long) + rng.choice(["", "x"])) for i in range(30)]
    same = {}
    for i, t in rows:
        same.setdefault(t or "", []).append(i)
    expected = {(i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in same.items() for i in g}
    found = exact_dedup.exact_duplicates(frame(rows, "doc_id long, text string"), chunk_hash).collect()
    assert {tuple(r) for r in found} == expected


def test_passages_of_earlier_documents_go(frame):
    rng = random.Random(2)
    passage = [f"p{rng.randrange(9)}" for _ in range(14)]
    rows = ODD[:6] + [(10 + i, " ".join([f"u{i}"] * rng.randrange(4) + passage[rng.randrange(5):] + [f"v{i}"])) for i in range(20)]
    first = {}
    for i, t in rows:
        words = (t or "").encode().split()
        for j in range(len(words) - 9):
            first.setdefault(tuple(words[j : j + 10]), i)
    found = {r.doc_id: r for r in substring_dedup.remove_repeated_passages(frame(rows, "doc_id long, text string"), 10).collect()}
    for i, t in rows:
        words = (t or "").encode().split()
        gone = {k for j in range(len(words) - 9) if first[tuple(words[j : j + 10])] < i for k in range(j, j + 10)}
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        assert (found[i].n_words, found[i].n_removed, found[i].kept_text) == (len(words), len(gone), kept)


def test_packing_is_gapless_and_keeps_ids(frame):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder = TextEncoder(path)
    rows = ODD + [(10 + i, "word and Another, " * i) for i in range(40)]
    for _, text in rows:
        whole = encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode((text or "").encode()), "<u4").tolist() == whole
    packed = packing.pack_documents(frame(rows, "doc_id long, text string"), path, capacity=64, keep_ids=True).collect()
    at = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == at.get(r.sequence_id, 0) and len(r.ids) == r.length
        at[r.sequence_id] = r.offset + r.length
    assert max(at.values()) <= 64
    assert sum(at.values()) == sum(len(encoder.encode((t or "").encode())) // 4 + 1 for _, t in rows)


def test_prepared_documents_come_with_their_ids(spark, frame):
    encoder = TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = [(1, None), (2, "a"), (3, "É ñ 日本 don't 12"), (4, "word and Another, " * 3000)]
    packed = corpus_pipeline.pack_sequences(spark, frame(rows, "doc_id long, text string"), "").cache()
    found = {}
    for r in packed.orderBy("doc_id", "piece").collect():
        assert r.start == len(found.setdefault(r.doc_id, [])) and len(r.ids) == r.length
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        found[r.doc_id] += r.ids
    assert found == {i: [*np.frombuffer(encoder.encode((t or "").encode()), "<u4").tolist(), 1] for i, t in rows}
    assert sum(len(r.ids) for r in packing.sequence_ids(packed).collect()) == sum(map(len, found.values()))


def test_chat_events_fold(frame):
    # made-up chat: a streamed answer, an edit, a regenerated answer that drops what followed
    log = [(1, 1, "message", 1, "user", "hi"), (1, 2, "message", 2, "assistant", "He"), (1, 3, "delta", 2, None, "llo </turn>"),
           (1, 4, "message", 3, "user", "more"), (1, 5, "regenerate", 2, "assistant", "\\b<Hey"), (1, 6, "delta", 2, None, "!"),
           (1, 7, "edit", 1, "user", "hi there"), (2, 1, "message", 1, None, None)]
    chats = chat_format.format_conversations(frame(log, "conv_id long, seq long, kind string, turn long, role string, text string"))
    found = {r.conv_id: r for r in chats.select("conv_id", chat_format.read_turns(F.col("formatted")).alias("turns"),
                                                chat_format.learned_text(F.col("segments")).alias("learned")).collect()}
    assert [tuple(t) for t in found[1].turns] == [("user", "hi there"), ("assistant", "\\b<Hey!")]
    assert found[1].learned == "\\b<Hey!" and [tuple(t) for t in found[2].turns] == [("", "")]


def test_nearest_neighbours_of_few_rows(frame):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(size=5)]) for i in range(30)]
    rows += [(40, rows[0][1]), (41, rows[0][1]), (50, None), (51, [0.0] * 5), (52, [1.0, None, 0.0, 0.0, 0.0]), (53, [float("nan")] * 5)]
    found = permutation_index.nearest_neighbours(frame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 10 == 0, 4)
    good = [(i, np.array(v)) for i, v in rows if i < 50]
    for q, v in good:
        if q % 10 == 0:
            best = sorted((-round(float(v @ w), 9), i) for i, w in good if i != q)[:4]
            assert [r.vec_id for r in found.where(F.col("query_id") == q).orderBy("rank").collect()] == [i for _, i in best]


def test_footrule_is_the_sum_of_place_differences():
    rng = np.random.default_rng(7)
    files = permutation_index.PivotFiles(rng.normal(size=(40, 6)), rng.normal(size=(300, 6)))
    query = files.order(rng.normal(size=(1, 6)))[0].tolist()
    places = np.argsort(-files.files.astype(int), axis=0, kind="stable")[: files.length].T.tolist()
    last = files.length
    place = lambda order, pivot: order.index(pivot) if pivot in order else last
    expected = [sum(abs(place(query, p) - place(m, p)) for p in range(300)) for m in places]
    assert files.footrule(np.array(query)).tolist() == expected


def test_main_text_choice_is_consistent():
    parents, odds = [-1, 0, 1, 1, 0, 4], np.array([0, 2.0, 1.0, -3.0, -5.0, 2.0])
    assert main_text.consistent_choice(parents, odds).tolist()[1:4] == [True, True, False]
    page = main_text.PageTree("<body><p>a<b>b</b>&amp;<br>c<p> d <script>x='</p>'</script>")
    assert page.main_text(np.ones(len(page.tags), bool)) == "ab& c d"


def test_maximal_segments_hold_the_best_sum():
    rng = random.Random(4)
    for _ in range(100):
        x = np.array([rng.choice([-3, -1, -0.5, 1, 2]) for _ in range(12)])
        best = max([0, *(x[i:j].sum() for i in range(12) for j in range(i + 1, 13))])
        assert max([0, *(s for _, _, s in toxicity.maximal_segments(x))]) == pytest.approx(best)


def test_a_repeated_passage_is_found_each_time():
    passage, filler = "vile filth", " and so it went on" * 12  # made-up text
    scores = np.zeros(1 << toxicity.TABLE_BITS, np.float32)
    scores[toxicity.stem_slots(passage.encode())] = 2
    words, segments, scored = toxicity.text_segments(f"{passage}{filler} {passage}{filler} {passage}".encode(), scores)
    assert words == 126 and [(a, b) for a, b, _ in segments] == [(0, 2), (62, 64), (124, 126)]
    assert [s for _, _, s in segments] == pytest.approx([3.8] * 3)
    assert [(a, b) for a, b, _ in scored] == [(0, 2)]
