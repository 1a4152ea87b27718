"""Prepare a document table for language-model training, stage by stage.

Each stage takes (spark, docs, folder) and returns what it keeps; all but the last
return the columns of ``documents``, whatever their names. Null texts count as empty,
and rows that repeat a document stay or go together. Between stages the documents are written to
the shared working folder and read back, so a stage never runs twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubspan.llm import exact_dedup, packing, reports, simhash, substring_dedup, toxicity
from hubspan.llm.frames import stored
from hubspan.sources.tables import read_table


def apart(docs: DataFrame) -> DataFrame:
    """The documents with their other columns under names that no operation gives to its own."""
    return docs.withColumnsRenamed({c: f"documents {c}" for c in docs.columns if c not in ("doc_id", "text")})


def together(kept: DataFrame, docs: DataFrame) -> DataFrame:
    """Undo :func:`apart`: the columns of ``docs``, and no others."""
    return kept.select(*[F.col(c if c in ("doc_id", "text") else f"documents {c}").alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier, learnt from the labelled ones, does not find toxic."""
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic")
    model = toxicity.fit_toxicity(docs.select("doc_id", "text"), labels)
    return together(toxicity.score_toxicity(apart(docs), model).where("predicted = 0"), docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of equal texts, the document with the largest id. Another text under a dropped id stays."""
    copies = exact_dedup.exact_duplicates(docs).where("not kept").select(
        F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_text"))
    text = F.sha2(F.coalesce("text", F.lit("")), 256)
    return docs.join(copies, (docs["doc_id"] == F.col("_id")) & (text == F.col("_text")), "left_anti")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicates, the document with the smallest id."""
    copies = simhash.near_duplicate_groups(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without passages of 50 words that an earlier one has; other texts stay as they are."""
    kept = substring_dedup.remove_repeated_passages(apart(docs))
    cut = F.col("n_removed") > 0
    return together(kept.withColumns({
        "text": F.when(cut, F.col("kept_text")).otherwise(F.col("text")),
        "documents n_chars": F.when(cut, F.char_length("kept_text").cast("long")).otherwise(F.col("documents n_chars")),
    }), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token ids, packed into sequences of at most 4,096: one row per piece, with its ids."""
    return packing.pack_documents(docs, reports.packing_tokenizer(), keep_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("passage dedup", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
