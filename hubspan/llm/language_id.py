"""Tell the language of texts: sparse multinomial logistic regression on character n-grams.

Features are counts of 1- to 3-letter runs, by hash, weighted by inverse document
frequency and scaled to length one. Document frequencies cover all texts to learn
from. The classifier learns on a bounded sample by follow-the-regularised-leader
with elastic-net penalties, which leaves most weights zero, and a temperature
fitted on texts kept apart makes its probabilities honest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubspan.llm.frames import add_text_columns, text_bytes

SLOTS = 1 << 15
#: Texts of each language that the classifier learns on, at most about so many.
SAMPLE_PER_LANGUAGE = 1500
UNKNOWN = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # languages x slots, inverse document frequency included
    idf: np.ndarray
    temperature: float


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def gram_slots(text: bytes) -> np.ndarray:
    """Slots of all runs of 1 to 3 letters, word borders included; none for a text without letters."""
    codes = np.frombuffer((" " + text.decode("utf-8", "replace").lower() + " ").encode("utf-32-le", "replace"), np.uint32)
    letter = _is_letter()[codes]
    if not letter.any():
        return np.empty(0, np.int64)
    keep = letter.copy()
    keep[:-1] |= letter[1:]  # one border before each word, none within stretches of other characters
    keep[-1] = True
    codes = np.where(letter, codes, 32)[keep].astype(np.uint64)
    odd = np.uint64(0x9E3779B97F4A7C15)
    grams, parts = codes + np.uint64(1), []
    for n in range(1, 4):
        parts.append((grams * odd) >> np.uint64(49))
        if n < 3:
            grams = (grams[:-1] * np.uint64(0x110003)) + codes[n:]
    return np.concatenate(parts).astype(np.int64)


def _features(slots: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    used, counts = np.unique(slots, return_counts=True)
    values = counts * idf[used]
    return used, values / max(1e-12, float(np.sqrt(values @ values)))


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each slot occurs, and the number of texts."""

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(SLOTS + 1, np.int64)  # the last slot counts texts
        for batch in batches:
            for text in batch.column(0):
                seen[:-1] += np.bincount(gram_slots(text.as_py()), minlength=SLOTS) > 0
                seen[-1] += 1
        slot = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(seen[slot])], ["slot", "texts"])

    found = texts.select("text").mapInArrow(each, "slot long, texts long").groupBy("slot").agg(
        F.sum("texts").alias("texts")).toArrow()
    seen = np.zeros(SLOTS + 1, np.int64)
    seen[found["slot"].to_numpy()] = found["texts"].to_numpy()
    return seen[:-1], int(seen[-1])


def learn_weights(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, epochs: int = 4,
                  rate: float = 0.5, l1: float = 0.02, l2: float = 0.01) -> np.ndarray:
    """Follow the regularised leader, one text at a time, with penalties ``l1`` and ``l2``."""
    z, squares = np.zeros((2, classes, SLOTS))
    order = np.random.default_rng(0)

    def weights(used):
        pull = np.maximum(0, np.abs(z[:, used]) - l1) * -np.sign(z[:, used])
        return pull / ((1 + np.sqrt(squares[:, used])) / rate + l2)

    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            used, values = rows[i]
            w = weights(used)
            p = _softmax(w @ values)
            p[labels[i]] -= 1
            slope = p[:, None] * values
            new = squares[:, used] + slope * slope
            z[:, used] += slope - (np.sqrt(new) - np.sqrt(squares[:, used])) / rate * w
            squares[:, used] = new
    return weights(slice(None))


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which the labels are likeliest."""
    grid = np.exp(np.linspace(np.log(0.02), np.log(5), 120))
    loss = [-np.log(_softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def fit_language_model(labelled: DataFrame) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows where either is null are left out.

    One text in five of the sample fits the temperature only. Without any row, the
    model knows no language and answers ``und``.
    """
    texts = labelled.where("text is not null and lang is not null").select("lang", text_bytes())
    sizes = {r["lang"]: r["count"] for r in texts.groupBy("lang").count().collect()}  # one row per language
    if not sizes:
        return LanguageModel([], np.zeros((0, SLOTS)), np.ones(SLOTS), 1.0)
    seen, total = document_frequencies(texts)
    idf = np.log((1 + total) / (1 + seen)) + 1
    known = labelled.sparkSession.sparkContext.broadcast(idf)

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_features(gram_slots(t.as_py()), known.value) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([u.astype(np.int32) for u, _ in rows], pa.list_(pa.int32())),
                 pa.array([v.astype(np.float32) for _, v in rows], pa.list_(pa.float32())), batch.column(2)],
                ["lang", "used", "values", "at"])

    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, SAMPLE_PER_LANGUAGE / n))))
    drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < 1_000_000 * share[F.col("lang")]
    # copies share a hash and are drawn together, so they count once; sorted, to learn alike whatever order rows come in
    drawn_once = texts.where(drawn).distinct().select("lang", "text", F.xxhash64("text").alias("at"))
    sample = drawn_once.mapInArrow(each, "lang string, used array<int>, values array<float>, at long").toArrow()
    sample = sample.sort_by([("at", "ascending"), ("lang", "ascending")])
    languages = sorted(sizes)
    rows = [(u.values.to_numpy().astype(np.int64), v.values.to_numpy().astype(float))
            for u, v in zip(sample["used"], sample["values"])]
    labels = np.array([languages.index(x) for x in sample["lang"].to_pylist()], np.int64)
    apart = np.arange(len(rows)) % 5 == 4
    train = np.flatnonzero(~apart)
    weights = learn_weights([rows[i] for i in train], labels[train], len(languages))
    test = np.flatnonzero(apart)
    logits = np.array([weights[:, rows[i][0]] @ rows[i][1] for i in test]).reshape(len(test), len(languages))
    return LanguageModel(languages, weights * idf, idf, fit_temperature(logits, labels[test]) if len(test) else 1.0)


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and its probability ``score``, from the whole ``text``.

    A text that is null or has no letter is ``und`` with score 0.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: list[bytes]) -> list[pa.Array]:
        m, names, scores = known.value, [], []
        for text in texts:
            slots = gram_slots(text)
            if not len(slots) or not m.languages:
                names.append(UNKNOWN)
                scores.append(0.0)
                continue
            counts = np.bincount(slots, minlength=SLOTS)
            scaled = counts * m.idf
            p = _softmax(m.weights @ counts / np.sqrt(scaled @ scaled) / m.temperature)
            names.append(m.languages[int(p.argmax())])
            scores.append(float(p.max()))
        return [pa.array(names, pa.string()), pa.array(scores, pa.float64())]

    return add_text_columns(docs, "lang_pred string, score double", compute)
