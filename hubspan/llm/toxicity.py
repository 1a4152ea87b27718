"""Score texts for toxicity by their maximum-scoring segments.

Training counts in how many toxic and other texts each word stem occurs and turns
the counts into log-odds with Dirichlet priors; only what is certain of a stem's
log-odds counts. In a text, stems score their log-odds less a small constant, so
ordinary prose drifts down and toxic passages stand out as segments of high sum. A
linear-time scan finds all maximal ones. How high segments of harmless texts of a
length reach by chance follows an extreme-value law, fitted on texts that were not
counted; every segment beyond that is a toxic passage. The score of a text comes from
a second scan in which a stem raises only where it first stands, so that a harmless
text does not become toxic by repeating a word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubspan.llm.frames import add_text_columns, stored, text_bytes
from hubspan.llm.substring_dedup import ODD, rolling_hash

STEM_BYTES = 5
#: Stems are counted by hash, so the model has a fixed size.
TABLE_BITS = 20
#: What each word costs a segment.
DRIFT = 0.1
#: Labelled texts that are counted, at most about so many of each label. Their ids are small enough to broadcast.
COUNTED_TEXTS = 200_000
#: Texts that the extreme-value law and the final score are fitted on, at most about so many of each label.
CALIBRATION_TEXTS = 5000

#: ASCII punctuation, digits and control characters part words; A-Z are lower-cased.
LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()


@dataclass
class ToxicityModel:
    scores: np.ndarray  # of each stem slot
    location: float  # of the extreme-value law of harmless texts, less the log of their words times the scale
    scale: float
    weight: float  # log-odds that a text is toxic: bias + weight * excess
    bias: float
    passage_location: float  # the same law for segments in which every occurrence counts
    passage_scale: float


def stem_slots(text: bytes) -> np.ndarray:
    """The table slot of each word's stem, its first five bytes.

    In scripts that write no spaces, each character starts a stem of its own.
    """
    letters = np.frombuffer(b" " + text.translate(LETTERS) + b" " * STEM_BYTES, np.uint8)
    space = letters == 32
    whole = (letters >= 0xE0) & (letters < 0xF0) & (letters != 0xE2)  # three-byte characters, but for punctuation
    start = np.flatnonzero((space[:-1] & ~space[1:]) | whole[1:]) + 1
    code, inside = np.zeros(len(start), np.uint64), np.ones(len(start), bool)
    for i in range(STEM_BYTES):
        byte = letters[start + i]
        inside &= byte != 32
        code = code * np.uint64(256) + np.where(inside, byte, 0).astype(np.uint64)
    return (code * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments of a sequence as (start, end, sum), in linear time.

    They are apart from each other, none can be extended to a higher sum, and every
    run with a positive sum touches one.
    """
    before = np.concatenate([np.zeros(1), np.cumsum(scores)])
    before = before.tolist()
    # start, end, sum before, sum up to the end, and the last earlier segment with a smaller sum before it
    found: list[tuple[int, int, float, float, int]] = []
    for i in np.flatnonzero(scores > 0).tolist():
        start, low, high, j = i, before[i], before[i + 1], len(found) - 1
        while True:
            while j >= 0 and found[j][2] >= low:
                j = found[j][4]
            if j < 0 or found[j][3] >= high:
                break
            start, _, low, _, earlier = found[j]
            del found[j:]
            j = earlier
        found.append((start, i + 1, low, high, j))
    return [(start, end, high - low) for start, end, low, high, _ in found]


def stem_log_odds(toxic: np.ndarray, other: np.ndarray, toxic_texts: int, other_texts: int) -> np.ndarray:
    """The part of each stem's log-odds that is two standard deviations from chance; 0 where none is.

    The Dirichlet prior gives every stem half a text and its share of a hundred texts.
    """
    prior = 0.5 + 100 * (toxic + other) / max(1, toxic_texts + other_texts)
    share = toxic_texts / max(1, toxic_texts + other_texts)
    t, o = toxic + prior * share + 0.25, other + prior * (1 - share) + 0.25
    odds = np.log(t / (toxic_texts + 1)) - np.log(o / (other_texts + 1))
    return np.sign(odds) * np.maximum(0, np.abs(odds) - 2 * np.sqrt(1 / t + 1 / o))


def count_stems(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray, int, int]:
    """In how many toxic and other texts each stem slot occurs, over all rows of (toxic, text)."""

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, (1 << TABLE_BITS) + 1), np.int64)  # the last slot counts texts
        for batch in batches:
            for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                counts[toxic, np.unique(stem_slots(text.as_py()))] += 1
                counts[toxic, -1] += 1
        slot = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(counts[1, slot]), pa.array(counts[0, slot])],
                                         ["slot", "toxic", "other"])

    found = labelled.mapInArrow(each, "slot long, toxic long, other long").groupBy("slot").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other")
    ).toArrow()  # at most 2^20 rows
    counts = np.zeros((2, (1 << TABLE_BITS) + 1), np.int64)
    counts[:, found["slot"].to_numpy()] = found["toxic"].to_numpy(), found["other"].to_numpy()
    return counts[0, :-1], counts[1, :-1], int(counts[0, -1]), int(counts[1, -1])


def first_of_copies(texts: DataFrame) -> DataFrame:
    """``doc_id`` of one text of each family of near copies, for counts that copies must not inflate.

    Texts are of one family if they share the smallest hash of their three-word
    runs, which near copies nearly always do and unrelated texts do not.
    """

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = [stem_slots(t.as_py()).astype(np.uint64) for t in batch.column(1)]
            low = [int(rolling_hash(x, min(3, len(x)), ODD[0]).min()) if len(x) else 0 for x in slots]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(low, np.uint64).view(np.int64))],
                                             ["doc_id", "family"])

    families = texts.select("doc_id", "text").mapInArrow(each, "doc_id long, family long")
    return families.groupBy("family").agg(F.min("doc_id").alias("doc_id")).select("doc_id")


def text_segments(text: bytes, scores: np.ndarray) -> tuple[int, list[tuple[int, int, float]], list[tuple[int, int, float]]]:
    """Number of words, the maximal segments over them, and those that are left if a stem raises only where it first stands."""
    slots = stem_slots(text)
    gains = scores[slots]
    segments = maximal_segments(gains - DRIFT)
    raised = np.flatnonzero(gains > 0)
    first = np.unique(slots[raised], return_index=True)[1]
    if len(first) == len(raised):
        return len(slots), segments, segments
    gains[np.delete(raised, first)] = 0
    return len(slots), segments, maximal_segments(gains - DRIFT)


def excess(words: int, segments: list[tuple[int, int, float]], location: float, scale: float) -> float:
    """What the segments have beyond chance, in units of the extreme-value law."""
    chance = location + scale * np.log(max(1, words))
    return sum(max(0.0, (s - chance) / scale) for _, _, s in segments)


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1).

    Labelled rows beyond ``COUNTED_TEXTS`` of each label are sampled, so texts are
    never moved to meet their labels. A tenth of them, chosen by a hash of the text,
    is not counted but fits the extreme-value law and the final score. Near
    copies count once. Rows without text or label are left out. Without toxic or without other texts the
    model finds nothing toxic.
    """
    known = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    limit = F.when(F.col("toxic") == 1, COUNTED_TEXTS / sizes.get(1, 1)).otherwise(COUNTED_TEXTS / sizes.get(0, 1))
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * limit)
    texts = docs.where("text is not null").select("doc_id", text_bytes())
    part = F.pmod(F.xxhash64("text"), F.lit(10))
    single = known.join(first_of_copies(texts.join(F.broadcast(known), "doc_id", "left_semi")), "doc_id")
    joined = texts.join(F.broadcast(stored(single, "labelled-texts")), "doc_id").select("toxic", "text", part.alias("part"))
    toxic, other, toxic_texts, other_texts = count_stems(joined.where("part > 0").select("toxic", "text"))
    if not toxic_texts or not other_texts:
        return ToxicityModel(np.zeros(1 << TABLE_BITS, np.float32), 0.0, 1.0, 0.0, -3.0, 0.0, 1.0)
    scores = stem_log_odds(toxic, other, toxic_texts, other_texts).astype(np.float32)
    table = docs.sparkSession.sparkContext.broadcast(scores)

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_segments(t.as_py(), table.value) for t in batch.column(1)]
            sums = [[s for _, _, s in scored] for _, _, scored in found]
            best = [max((s for _, _, s in segments), default=0.0) for _, segments, _ in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([w for w, _, _ in found], pa.int64()), pa.array(sums, pa.list_(pa.float64())),
                 pa.array(best, pa.float64())], ["toxic", "words", "sums", "best"])

    keep = [min(1.0, 10 * CALIBRATION_TEXTS / n) for n in (other_texts, toxic_texts)]
    drawn = F.pmod(F.xxhash64("text", F.lit(1)), F.lit(1_000_000)) < 1_000_000 * F.when(F.col("toxic") == 1, keep[1]).otherwise(keep[0])
    sample = joined.where((F.col("part") == 0) & drawn).select("toxic", "text").mapInArrow(
        each, "toxic int, words long, sums array<double>, best double").toArrow().to_pylist()
    harmless = [r for r in sample if not r["toxic"]]
    return ToxicityModel(scores, *_calibrate([(r["toxic"], r["words"], [(0, 0, s) for s in r["sums"]]) for r in sample]),
                         *_chance_law([r["best"] for r in harmless], [r["words"] for r in harmless]))


def _chance_law(best: list[float], words: list[int]) -> tuple[float, float]:
    """Location and scale from the highest segments of harmless texts and their numbers of words."""
    if not best:
        return 0.0, 0.1
    # moments of the Gumbel law of maxima; harmless texts often have no segment at all, so the scale has a floor
    scale = max(0.1, float(np.std(best)) * np.sqrt(6) / np.pi)
    return float(np.mean(best - scale * np.log(np.maximum(1, words)))) - 0.5772 * scale, scale


def _calibrate(sample: list[tuple[int, int, list]]) -> tuple[float, float, float, float]:
    """Location, scale, weight and bias from (toxic, words, segments) rows."""
    harmless = [(max((s for _, _, s in g), default=0.0), w) for y, w, g in sample if not y]
    location, scale = _chance_law([b for b, _ in harmless], [w for _, w in harmless])
    x = np.array([np.log1p(excess(w, g, location, scale)) for _, w, g in sample])
    y = np.array([t for t, _, _ in sample], float)
    if not len(x) or not 0 < y.mean() < 1:
        return location, scale, 1.0, -2.0
    design, beta = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(50):  # Newton steps of a logistic fit with a weak ridge
        p = 1 / (1 + np.exp(-design @ beta))
        slope = design.T @ (y - p) - 0.01 * beta
        beta = beta + np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2), slope)
    return location, scale, float(beta[0]), float(beta[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score`` (0 to 1), ``predicted`` (1 from 0.5 on) and the toxic ``passages``.

    ``passages`` are (first_word, last_word, score) of every segment beyond chance.
    Null and empty texts have the score of a text without any.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: list[bytes]) -> list[pa.Array]:
        m, scores, passages = known.value, [], []
        for text in texts:
            words, segments, scored = text_segments(text, m.scores)
            x = np.log1p(excess(words, scored, m.location, m.scale))
            scores.append(float(1 / (1 + np.exp(-(m.weight * x + m.bias)))))
            chance = m.passage_location + m.passage_scale * np.log(max(1, words))
            passages.append([{"first_word": a, "last_word": b - 1, "score": s} for a, b, s in segments if s > chance])
        kind = pa.struct([("first_word", pa.int32()), ("last_word", pa.int32()), ("score", pa.float64())])
        return [pa.array(scores, pa.float64()), pa.array([int(s >= 0.5) for s in scores], pa.int32()),
                pa.array(passages, pa.list_(kind))]

    schema = "score double, predicted int, passages array<struct<first_word:int,last_word:int,score:double>>"
    return add_text_columns(docs, schema, compute)
