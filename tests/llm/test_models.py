"""Classifiers on held-out rows, and vocabulary pieces against brute force."""

import os
import random

import pytest
from pyspark.sql import functions as F

from hubspan.llm import language_id, main_text, piece_model, reports, toxicity
from hubspan.sources.tables import read_table

MARK = "▁"


def small_model():
    # a made-up vocabulary with log scores and all byte pieces
    pieces = {MARK: -3.0, "a": -3.0, "b": -3.5, "ab": -4.0, MARK + "a": -4.5, "aba": -5.0, MARK + "ab": -6.5, "ba": -6.0, "é": -7.0}
    names = ["<unk>", "<s>", *pieces, *(f"<0x{b:02X}>" for b in range(256))]
    kinds = [piece_model.UNKNOWN, piece_model.CONTROL] + [piece_model.NORMAL] * len(pieces) + [piece_model.BYTE] * 256
    return piece_model.PieceModel([n.encode() for n in names], [0.0, 0.0, *pieces.values()] + [0.0] * 256, kinds), pieces


def best_score(text, pieces):
    best = [0.0] + [float("-inf")] * len(text)
    for end in range(1, len(text) + 1):
        best[end] = max(best[start] + pieces[text[start:end]] for start in range(end) if text[start:end] in pieces)
    return best[-1]


def test_pieces_have_the_best_score_and_decode():
    model, pieces = small_model()
    rng = random.Random(1)
    for _ in range(200):
        text = "".join(rng.choice("aab é") for _ in range(rng.randrange(1, 14)))
        ids = memoryview(model.encode(text.encode())).cast("i").tolist()
        assert sum(model.scores[i] for i in ids) == pytest.approx(best_score(MARK + text.replace(" ", MARK), pieces))
        assert model.decode(ids) == text


def test_odd_texts_as_pieces(frame):
    model, _ = small_model()
    rows = [(1, None), (2, ""), (3, " "), (4, "日本 ab\n\t"), (4, "x" * 5000), (5, "  a  ")]
    encoded = piece_model.encode_pieces(frame([(i, t, 0) for i, t in rows], "doc_id long, text string, ids int"), model)
    found = sorted((r.doc_id, r.text) for r in piece_model.decode_pieces(encoded, model).collect())
    assert found == sorted((i, t or "") for i, t in rows)


def test_languages_of_held_out_documents(spark, sf001):
    docs = read_table(spark, sf001, "documents").select("doc_id", "lang")
    found = reports.document_languages(spark, sf001).where("held_out").join(docs.where("lang is not null"), "doc_id")
    right = found.where("lang_pred <> 'und'").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95


def test_languages_of_odd_texts(frame):
    texts = [(1, None), (2, ""), (3, "12 + 3"), (4, "the house and the garden"), (5, "das haus und der garten")]
    docs = frame([(i, t, "x") for i, t in texts], "doc_id long, text string, score string")
    known = frame([("the cat and the dog", "en")] * 30 + [("der hund und die katze", "de")] * 30 + [(None, "en"), ("a", None)],
                  "text string, lang string")
    for labelled, names in ((known, {"en", "de"}), (known.limit(0), {"und"})):
        found = {r.doc_id: r for r in language_id.predict_language(docs, language_id.fit_language_model(labelled)).collect()}
        assert [(found[i].lang_pred, found[i].score) for i in (1, 2, 3)] == [("und", 0.0)] * 3
        assert {found[4].lang_pred, found[5].lang_pred} <= names and 0 <= found[4].score <= 1


def test_toxicity_of_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")  # smaller tables hold a handful of toxic texts
    labels = read_table(spark, folder, "labels").where("toxic in (0, 1)").select("doc_id", "toxic")
    found = reports.document_toxicity(spark, folder).where("held_out").join(labels, "doc_id")
    right = {r.toxic: r.right for r in found.groupBy("toxic").agg(
        F.avg((F.col("toxic") == F.col("predicted")).cast("int")).alias("right")).collect()}
    assert right[0] > 0.97 and right[1] > 0.75


def test_toxicity_without_labels_or_text(frame):
    docs = frame([(1, None), (2, ""), (3, "plain words")], "doc_id long, text string")
    model = toxicity.fit_toxicity(docs, frame([], "doc_id long, toxic int"))
    assert {(r.doc_id, r.predicted) for r in toxicity.score_toxicity(docs, model).collect()} == {(1, 0), (2, 0), (3, 0)}
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0


def test_main_text_of_small_pages(frame):
    rng = random.Random(3)
    sentence = lambda: " ".join(rng.choice("river stone bridge walks under old quiet".split()) for _ in range(12)) + "."
    rows, expected = [(1, "u", None), (2, "u", ""), (3, "u", "<<p")], {1: "", 2: ""}
    for i in range(10, 90):  # made-up pages with a menu, an advert, comments and a footer around the text
        parts = [sentence() for _ in range(rng.randrange(2, 6))]
        text = "".join(f"<p>{p.replace('old', 'old &amp;')}\n </p>" for p in parts)
        rows.append((i, "u", f"<html><body><nav><ul><li><a href='/'>Home</a></li><li><a>News</a></li></ul></nav><article><h1>Title {i}</h1>"
                     f"{text}<div class='advert'>Buy now</div></article><div class='comments'><p>{sentence()}</p></div>"
                     "<footer><p>All rights reserved</p></footer><script>var x = '<p>no</p>';</script></body></html>"))
        expected[i] = " ".join([f"Title {i}", *(p.replace("old", "old &") for p in parts)])
    rows.append(rows[-1])
    pages = frame(rows, "page_id long, url string, html string")
    found = main_text.extract_main_text(pages, main_text.fit_page_model(pages)).collect()
    assert len(found) == len(rows)
    assert {r.page_id: r.text for r in found if r.page_id != 3} == expected
    assert all(r.n_chars == len(r.text) for r in found)
    assert main_text.fit_page_model(pages.limit(0)) is None
