"""Ready-to-run text jobs over a table folder: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hubspan.llm import exact_dedup, language_id, lexical_search, main_text, packing, permutation_index
from hubspan.llm import phrase_mining, piece_model, secret_ledger, simhash, substring_dedup, toxicity
from hubspan.sources.tables import read_table


def packing_tokenizer() -> str:
    """The tokenizer file that training sequences are made with, in the folder $TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def fold(doc_id: str, folds: int) -> Column:
    """A fixed fold of a document, from 0, by the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds))


def encoded_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as vocabulary pieces and back: doc_id, n_ids, ids, decoded_sha256.

    The last is the SHA-256 of the text that the ids decode to.
    """
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = piece_model.read_piece_model(f.read())
    encoded = piece_model.encode_pieces(read_table(spark, folder, "documents"), model)
    return piece_model.decode_pieces(encoded, model).select(
        "doc_id", F.size("ids").cast("long").alias("n_ids"), "ids", F.sha2("text", 256).alias("decoded_sha256")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from two folds of three: doc_id, held_out, lang_pred, score."""
    docs = read_table(spark, folder, "documents")
    model = language_id.fit_language_model(docs.where(fold("doc_id", 3) != 1).select("text", "lang"))
    texts = docs.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "text")
    return language_id.predict_language(texts, model).select("doc_id", "held_out", "lang_pred", "score")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 4,096 tokens, one row per piece."""
    return packing.pack_documents(read_table(spark, folder, "documents"), packing_tokenizer())


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from four folds of five: doc_id, held_out, score, predicted, passages."""
    docs = read_table(spark, folder, "documents")
    known = fold("doc_id", 5) != 0
    labels = read_table(spark, folder, "labels").where(known)
    model = toxicity.fit_toxicity(docs.where(known).select("doc_id", "text"), labels.select("doc_id", "toxic"))
    texts = docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "text")
    return toxicity.score_toxicity(texts, model).select("doc_id", "held_out", "score", "predicted", "passages")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays: the one with the largest doc_id."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def unrepeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier one has."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return substring_dedup.remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(read_table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings found for every twentieth one."""
    return permutation_index.nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, folder, "pages")
    return main_text.extract_main_text(pages, main_text.fit_page_model(pages))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the base kinds, a digest of their spans, and all spans as text."""
    found = secret_ledger.find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    of = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id",
        *[F.size(of(r.kind)).cast("long").alias(f"n_{r.kind}") for r in secret_ledger.BASE_RULES],
        F.sha2(secret_ledger.span_list(of(*[r.kind for r in secret_ledger.BASE_RULES])), 256).alias("base_sha256"),
        secret_ledger.span_list(F.col("secrets")).alias("spans"),
    )


def benchmark_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 documents that match each benchmark item best by weighted terms, to find leaked test items."""
    return lexical_search.best_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in the documents of each language."""
    found = phrase_mining.mine_phrases(read_table(spark, folder, "documents"))
    return found.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
