"""Mine the word pairs and longer phrases that stand together more than chance explains, by stripes.

A stripe belongs to a prefix and counts its next words. Every task builds stripes
over its own texts; they are merged word by word at the prefix's place. One round
per phrase length: the empty prefix has the words of a language as its stripe,
each frequent word the pairs it begins, each frequent pair the triples.

A phrase is frequent only if the phrases without its last and without its first
word are, so a round counts only places where both are. A bit filter of fixed
size tells; its false positives cost time only, as rare phrases are dropped
after merging. A very frequent word's stripes are split by next word, so no task
holds one whole.

The merged stripes answer all the rest: the sum of an empty prefix's stripe is a
language's size, and their entries are the counts of a phrase, of the two parts
of each cut, and of the longer phrases around it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hubspan.llm.frames import stored, text_bytes
from hubspan.llm.substring_dedup import ODD, bit_filter, in_filter, rolling_hash, word_codes

#: All that ends a piece of text becomes a full stop, which no word can hold; A-Z become a-z.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
LETTERS = bytes(ord(".") if b in PIECE_ENDS else b for b in range(256)).lower()
END = b"."
#: Words that a task counts before it sends their stripes on (about 100 bytes each).
WORDS_AT_ONCE = 2_000_000
#: A word with more than this share of all words is a hot prefix; its stripes are split by next word.
HOT_SHARE = 1e-3
PARTS = 256
#: Entries of one stripe row; a longer stripe takes several, so a batch of rows stays small.
ROW_ENTRIES = 250

STRIPES = "lang string, prefix binary, part int, next array<binary>, counts array<long>"
EXTENSIONS = "lang string, phrase binary, n long, code long"


def words_and_ends(text: bytes) -> list[bytes]:
    """The lower-case words of a text, with END before, after and between its pieces."""
    return [END, *text.translate(LETTERS).replace(END, b" . ").split(), END]


class _Numbers(dict):
    """word -> its number, in order of first use."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _stripes(lang: str, words: np.ndarray, vocabulary: pa.Array, codes: np.ndarray, size: int, known: np.ndarray | None,
             hot: np.ndarray) -> pa.RecordBatch:
    """Stripe rows of the phrases of ``size`` words in texts given as word numbers (END is 0, between texts too)."""
    room = len(words) - size + 1
    good = np.logical_and.reduce([words[i : i + room] != 0 for i in range(size)])
    if size > 1:
        frequent = in_filter(known, rolling_hash(codes[words], size - 1, ODD[0]))
        good &= frequent[:-1] & frequent[1:]
    at = np.flatnonzero(good)
    prefix, first = np.zeros(len(at), np.int64), np.zeros(1, np.int64)[: len(at)]
    for i in range(size - 1):  # number the distinct prefixes
        _, first, prefix = np.unique(prefix * len(vocabulary) + words[at + i], return_index=True, return_inverse=True)
    last = words[at + size - 1]
    part = (codes[last] % np.uint64(PARTS)).astype(np.int64)
    if size > 1:
        part[~hot[words[at]]] = 0
    key, counts = np.unique((prefix * PARTS + part) * len(vocabulary) + last, return_counts=True)
    stripe, last = np.divmod(key, len(vocabulary))
    starts = np.flatnonzero(np.append(True, np.diff(stripe) != 0)) if len(key) else key
    place = np.arange(len(key)) - np.repeat(starts, np.diff(np.append(starts, len(key))))
    rows = np.flatnonzero(place % ROW_ENTRIES == 0)
    prefix, part = np.divmod(stripe[rows], PARTS)
    own = [vocabulary.take(pa.array(words[at[first[prefix]] + i])) for i in range(size - 1)]
    ends = pa.array(np.append(rows, len(key)), pa.int32())
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * len(rows), pa.string()),
         pc.binary_join_element_wise(*own, b" ") if own else pa.array([b""] * len(rows), pa.binary()),
         pa.array(part, pa.int32()),
         pa.ListArray.from_arrays(ends, vocabulary.take(pa.array(last))), pa.ListArray.from_arrays(ends, pa.array(counts, pa.int64()))],
        ["lang", "prefix", "part", "next", "counts"])


def count_next_words(texts: DataFrame, size: int, shorter: DataFrame | None, hot: frozenset) -> DataFrame:
    """Stripes of all phrases of ``size`` words whose two parts of one word less are in ``shorter``."""
    known = texts.sparkSession.sparkContext.broadcast(
        None if shorter is None else bit_filter(shorter.select(F.col("code").alias("minimiser"))))

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, waiting, held = _Numbers({END: 0}), defaultdict(list), 0

        def stripes() -> Iterator[pa.RecordBatch]:
            vocabulary, codes = pa.array(numbers, pa.binary()), word_codes(list(numbers))
            often = np.fromiter(map(hot.__contains__, numbers), bool, len(numbers))
            for lang, own in waiting.items():
                yield _stripes(lang, np.concatenate([*own, np.zeros(size, np.int64)]), vocabulary, codes, size, known.value, often)

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = words_and_ends(text.as_py())
                waiting[lang].append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
                held += len(words)
                if held > WORDS_AT_ONCE:
                    yield from stripes()
                    numbers, waiting, held = _Numbers({END: 0}), defaultdict(list), 0
        yield from stripes()

    return texts.mapInArrow(each, STRIPES)


def merge_stripes(stripes: DataFrame, size: int, least: int) -> DataFrame:
    """Phrases of ``size`` words counted ``least`` times or more; of single words also all counts' sums, without phrase."""
    place = ["lang", "prefix", "part"]

    def phrases(merged: pa.Table) -> pa.RecordBatch:
        own = merged.filter(pc.greater_equal(merged["n"], least))
        found = own["next"] if size == 1 else pc.binary_join_element_wise(own["prefix"], own["next"], b" ")
        found, langs, counts = found.to_pylist(), own["lang"].to_pylist(), own["n"].to_pylist()
        codes = rolling_hash(word_codes([w for p in found for w in p.split(b" ")]), size, ODD[0])[::size].view(np.int64).tolist()
        if size == 1:
            sums = merged.group_by("lang", use_threads=False).aggregate([("n", "sum")])
            langs, counts = langs + sums["lang"].to_pylist(), counts + sums["n_sum"].to_pylist()
            found, codes = found + [None] * len(sums), codes + [None] * len(sums)
        return pa.RecordBatch.from_arrays(
            [pa.array(langs, pa.string()), pa.array(found, pa.binary()), pa.array(counts, pa.int64()), pa.array(codes, pa.int64())],
            ["lang", "phrase", "n", "code"])

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None  # the last stripe so far, which the next rows may go on with
        for batch in (b.slice(at, 4000) for b in batches for at in range(0, len(b), 4000)):
            row = pc.list_parent_indices(batch.column(3))
            flat = pa.table([*(c.take(row) for c in batch.columns[:3]), batch.column(3).flatten(), batch.column(4).flatten()],
                            [*place, "next", "n"])
            flat = pa.concat_tables([rest, flat]) if rest else flat
            merged = flat.group_by([*place, "next"], use_threads=False).aggregate([("n", "sum")])
            merged = merged.select([*place, "next", "n_sum"]).rename_columns([*place, "next", "n"])
            unfinished = [pc.equal(merged[name], batch.column(i)[-1]) for i, name in enumerate(place)]
            unfinished = pc.and_(pc.and_(unfinished[0], unfinished[1]), unfinished[2])
            rest = merged.filter(unfinished)
            yield phrases(merged.filter(pc.invert(unfinished)))
        if rest:
            yield phrases(rest)

    return stripes.repartition(*place).sortWithinPartitions(*place).mapInArrow(each, EXTENSIONS)


def cut_score(whole: Column, first: Column, rest: Column) -> Column:
    """floor(1,000,000 whole² / (first rest)), exact while the products have at most 38 digits."""
    whole, first, rest = (c.cast("decimal(19,0)") for c in (whole, first, rest))
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (whole * whole), first * rest)


def mine_phrases(docs: DataFrame, longest: int = 3, least: int = 10, share: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language, by how much they exceed chance.

    Reads ``text`` (null: empty) and ``lang`` (null: ``und``); other columns are ignored.
    Words are what white space parts, after A-Z are lower-cased; no phrase crosses
    ``.,;:!?`` or a line end. A phrase with ``a`` >= ``least`` occurrences is scored by its
    weakest cut into a first part (``l`` occurrences) and a rest (``r``), see
    :func:`cut_score`; of equal cuts the earliest counts. It is left out if a longer
    one around it has ``share`` percent of its occurrences or more. Ties go to the
    more frequent phrase, then to the smaller in byte order. ``n`` is the number of
    words of the language. Repeated rows count each time; an empty table gives no rows.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), text_bytes())
    found, sums, hot = [], None, frozenset()
    for size in range(1, longest + 1):
        stripes = count_next_words(texts, size, found[-1] if found else None, hot)
        merged = stored(merge_stripes(stripes, size, least), f"phrases-of-{size}")
        found.append(merged.where("phrase is not null"))
        if size == 1:
            sums = merged.where("phrase is null").groupBy("lang").agg(F.sum("n").alias("total"))
            words = sums.agg(F.coalesce(F.sum("total"), F.lit(0))).first()[0]
            often = found[0].groupBy("phrase").agg(F.sum("n").alias("n")).where(F.col("n") > HOT_SHARE * words)
            hot = frozenset(bytes(r.phrase) for r in often.collect())  # fewer than 1 / HOT_SHARE words

    counted = reduce(DataFrame.union, found).select("lang", F.col("phrase").cast("string").alias("phrase"), "n")
    split = F.split("phrase", " ")
    candidates = reduce(DataFrame.union, found[1:]).select("lang", F.col("phrase").cast("string").alias("phrase"), F.col("n").alias("a"))
    part = lambda start, size: F.array_join(F.slice(split, start, size), " ")
    words = F.size(split)

    # every cut of a candidate, with the counts of its two parts
    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), words - 1)).alias("k"))
    cuts = cuts.select("*", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, words - F.col("k")).alias("rest"))
    firsts = counted.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    rests = counted.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    cuts = cuts.join(firsts, ["lang", "first"]).join(rests, ["lang", "rest"])
    weakest = F.min(F.struct(cut_score(F.col("a"), F.col("l"), F.col("r")).alias("score"), "k", "l", "r"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(weakest.alias("cut"))

    # the phrases inside a candidate, with its count
    spans = F.flatten(F.transform(F.sequence(F.lit(2), words - 1), lambda n: F.transform(
        F.sequence(F.lit(1), words - n + 1), lambda i: part(i, n))))
    around = candidates.where(words > 2).select("lang", F.explode(spans).alias("phrase"), "a")
    around = around.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    free = scored.join(around, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < share * F.col("a")))

    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    return free.withColumn("rank", place).where(F.col("rank") <= top).join(F.broadcast(sums), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r",
        F.col("total").alias("n"), "cut.score")
