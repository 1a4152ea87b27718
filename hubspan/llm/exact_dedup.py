"""Find identical texts through recipes of content-defined chunks.

Each text is cut after the sentences whose own hash says so, on average every
eighth, so equal passages give equal chunks wherever they stand.
Chunks are deduplicated to identifiers that are verified: an identifier stands
for one chunk text only, checked on the chunks themselves. Documents are then
compared by their ordered identifier lists, a few bytes per thousand characters;
long documents are moved once, as distinct chunks.

Built-in DataFrame functions only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hubspan.llm.frames import stored

#: A sentence or line with its end marks; text without any is taken 2,000 characters at a time.
SENTENCE = r"[^.!?\n]{0,2000}[.!?\n]+|[^.!?\n]{1,2000}"
#: One sentence in so many ends a chunk.
SENTENCES = 8


def content_chunks(text: Column) -> Column:
    """The chunks of a text, in order; joined, they give the text. No chunk for an empty text."""
    # each list stands alone in another one, so that a function over it names it without working it out again
    listed = F.array(F.regexp_extract_all(text, F.lit(SENTENCE), F.lit(0)))

    def ends(own: Column) -> Column:
        last = F.transform(own, lambda s, i: F.when((F.pmod(F.xxhash64(s), F.lit(SENTENCES)) == 0) | (i == F.size(own) - 1), i + 1))
        return F.array_compact(last)

    def chunks(own: Column) -> Column:
        cut = lambda at: F.transform(at, lambda end, n: F.array_join(
            F.slice(own, F.coalesce(F.get(at, n - 1), F.lit(0)) + 1, end - F.coalesce(F.get(at, n - 1), F.lit(0))), ""))
        return F.flatten(F.transform(F.array(ends(own)), cut))

    return F.flatten(F.transform(listed, chunks))


def ambiguous_chunks(texts: DataFrame, chunk_hash: Callable[[Column], Column]) -> DataFrame:
    """Chunks whose hash also stands for another chunk text: ``hash``, ``chunk``, ``nth`` (from 1).

    The first chunk of a hash, in text order, has no row. Practically always empty.
    """
    distinct = (
        texts.select(F.explode(content_chunks(F.col("text"))).alias("chunk"))
        .select(chunk_hash(F.col("chunk")).alias("hash"), "chunk")
        .distinct()
    )
    clashing = distinct.groupBy("hash").count().where("count > 1").select("hash")
    clashing = stored(clashing, "clashing-chunk-hashes")
    if clashing.isEmpty():
        return texts.sparkSession.createDataFrame([], "hash long, chunk string, nth long")
    number = F.row_number().over(Window.partitionBy("hash").orderBy("chunk")) - 1
    return distinct.join(clashing, "hash").select("hash", "chunk", number.cast("long").alias("nth")).where("nth > 0")


def recipes(texts: DataFrame, chunk_hash: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """``doc_id``, ``text_sha256`` and the ``recipe``: ordered verified chunk identifiers.

    An identifier is the chunk's hash and, where a hash stands for several
    texts, the chunk's number among them. Equal recipes mean equal texts.
    """
    hashes = F.transform(content_chunks(F.col("text")), lambda c: chunk_hash(c))
    plain = texts.select("doc_id", F.sha2("text", 256).alias("text_sha256"), hashes.alias("recipe"))
    clashes = ambiguous_chunks(texts, chunk_hash)
    if clashes.isEmpty():
        return plain
    numbered = (
        texts.select("doc_id", F.sha2("text", 256).alias("text_sha256"),
                     F.posexplode(content_chunks(F.col("text"))).alias("at", "chunk"))
        .withColumn("hash", chunk_hash(F.col("chunk")))
        .join(clashes, ["hash", "chunk"])
        .groupBy("doc_id", "text_sha256")
        .agg(F.sort_array(F.collect_list(F.struct(F.col("at").cast("long").alias("at"), "nth"))).alias("numbers"))
        .select("doc_id", "text_sha256", F.flatten(F.transform("numbers", lambda n: F.array(n["at"], n["nth"])))
                .alias("numbers"))
    )
    no_numbers = F.array().cast("array<bigint>")
    return plain.join(numbered, ["doc_id", "text_sha256"], "left").select(
        "doc_id", "text_sha256",
        F.concat("recipe", F.array(F.lit(-1).cast("bigint")), F.coalesce("numbers", no_numbers)).alias("recipe"),
    )


def exact_duplicates(docs: DataFrame, chunk_hash: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """One row per document: which document of its equal texts stays.

    Reads ``doc_id`` and ``text`` (null counts as empty, so null and empty texts
    are one group). Of equal texts the largest ``doc_id`` stays; rows that repeat
    a ``doc_id`` together with its text stay or go together. Returns ``doc_id``,
    ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``; an empty table
    gives no rows, other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    members = stored(recipes(texts, chunk_hash), "text-recipes")
    # counted before the shuffle, so a text with very many copies is a few rows by then
    groups = members.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    copied = stored(groups.where("group_size > 1"), "copied-texts")
    # a stored right side lets adaptive execution split the rows of a much-copied text
    return members.join(copied, "recipe", "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (F.coalesce("keep_id", "doc_id") == F.col("doc_id")).alias("kept"),
        "text_sha256",
    )
