"""Stages of the corpus preparation, and texts that do not look like spaced prose."""

import random
import time

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from hubspan.llm import exact_dedup, main_text, toxicity

COLUMNS = "doc_id long, text string, score string, n_words int, kept_text string, n_chars long, predicted int, doc string"


def test_stages_keep_columns_whatever_their_names(spark, frame, tmp_path):
    rng = random.Random(1)
    words = lambda n: " ".join(f"w{rng.randrange(9999)}" for _ in range(n))
    passage, insult = words(60), "vilest filth of scum"  # made-up text
    texts = {i: words(80) for i in range(40)} | {100 + i: f"{words(40)} {insult} {words(20)}" for i in range(40)}
    texts |= {200: texts[3], 201: texts[3] + " ", 202: f"{words(30)} {passage}", 203: f"{passage} {words(30)}", 204: None, 205: ""}
    rows = [(i, t, f"s{i}", i, "own", len(t or ""), 7, None) for i, t in texts.items()]
    frame([(i, int(i >= 100)) for i in range(140) if i % 100 < 30], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = frame(rows, COLUMNS)
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert docs.schema.simpleString() == frame(rows[:1], COLUMNS).schema.simpleString()
        left[name] = {r.doc_id: r for r in docs.collect()}
        assert all((r.score, r.n_words, r.kept_text, r.predicted) == (f"s{i}", i, "own", 7) for i, r in left[name].items())
    assert set(range(40)) <= set(left["toxicity"])  # clean documents stay
    assert 3 not in left["exact dedup"] and 200 in left["exact dedup"] and {204, 205} & set(left["exact dedup"]) == {205}
    assert len({200, 201} & set(left["near dedup"])) == 1
    last = left["passage dedup"]
    assert last[202].text == texts[202] and last[203].text == texts[203][len(passage) + 1 :]
    assert last[203].n_chars == len(last[203].text)


def test_segment_scan_takes_linear_time():
    scores = np.tile([1.0, -0.7, -0.7], 100_000)
    began = time.perf_counter()
    assert len(toxicity.maximal_segments(scores)) == 100_000
    assert time.perf_counter() - began < 20


def test_texts_without_spaces_are_read_to_their_end():
    plain, other = "今日は天気がいいですね" * 3, "今日は天気がいいですね" * 3 + "馬鹿"
    a, b = (toxicity.stem_slots(t.encode()) for t in (plain, other))
    assert len(a) == len(plain) and len(b) == len(other) and set(b) - set(a)


def test_a_new_first_passage_keeps_most_chunks(frame):
    rng = random.Random(2)
    text = " ".join("".join(rng.choices("abc defg", k=rng.randrange(20, 99))) + "." for _ in range(400))
    rows = frame([(1, text), (2, "A new beginning. With other words.\n" + text), (3, "no marks at all " * 500)], "id int, text string")
    chunks = {r.id: r.c for r in rows.select("id", exact_dedup.content_chunks(F.col("text")).alias("c")).collect()}
    assert "".join(chunks[1]) == text and "".join(chunks[3]) == "no marks at all " * 500
    assert len(set(chunks[1]) & set(chunks[2])) >= len(chunks[1]) - 1 > 20


def test_page_without_the_end_of_its_head():
    page = main_text.PageTree("<html><head><title>t</title><meta charset=utf-8><body><p>All of the text</p></body></html>")
    assert page.main_text(np.ones(len(page.tags), bool)) == "All of the text"
