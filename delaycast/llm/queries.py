"""The corpus operators applied to the tables of a folder with production parameters.

Each function takes (spark, folder) and returns one row per document or vector.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaycast.llm import (
    bpe_codec, byte_repeats, centroids, language_model, line_dedup, manifest, near_vectors, ngram_join,
    quality_model, quality_rules, source_mix, token_files, word_repeats,
)
from delaycast.llm.common import table
from delaycast.session import ensure_checkpoint_dir, scratch_path

#: Id that ends each document in token files.
END_ID = 1


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bpe_encode_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Every text through BPE encoding and decoding: token counts and digests."""
    return bpe_codec.bpe_round_trip(table(spark, folder, "documents"), tokenizer_file(), digests=True)


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """All texts as binary token files, and what the files say of each document."""
    out = scratch_path(spark, "tokens")
    parts = token_files.write_token_files(table(spark, folder, "documents"), out, tokenizer_file(), END_ID)
    return token_files.read_token_files(parts, out)


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text statistics and whether the quality rules keep it."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    q = quality_rules.quality_rules(docs)
    shown = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return q.select("doc_id", *[F.col("quality")[c].alias(c) for c in shown])


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of 1.5 times the corpus takes, by source weight."""
    ensure_checkpoint_dir(spark)
    docs = table(spark, folder, "documents").select("doc_id", "source", "text")
    mixed = source_mix.mix_sources(docs, keep_text=False)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, from a model that never sees a quarter of the labels.

    The quarter is held out to measure the model: documents whose id, as text,
    has a CRC-32 that leaves 2 when divided by 4.
    """
    ensure_checkpoint_dir(spark)
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    labels = table(spark, folder, "labels").where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").alias("label"))
    model = quality_model.fit_rules(docs.where(~held_out).join(labels, "doc_id").select("text", "label"))
    scored = quality_model.score(docs, *model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def repeated_byte_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Every text without the 400-byte strings that occur more than once in the corpus."""
    ensure_checkpoint_dir(spark)
    return byte_repeats.remove_repeated_bytes(table(spark, folder, "documents").select("doc_id", "text")).drop("kept")


def repeated_word_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Every text without the 35-word passages that occur more than once in the corpus."""
    ensure_checkpoint_dir(spark)
    return word_repeats.remove_repeated_passages(table(spark, folder, "documents").select("doc_id", "text")).drop("kept")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's lines that repeat an earlier line of the corpus up to one word."""
    ensure_checkpoint_dir(spark)
    lines = line_dedup.repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))
    return lines.select("doc_id", "n_lines", F.size("removed").cast("long").alias("n_removed"), "removed")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of texts that share four fifths of their five-word sequences."""
    ensure_checkpoint_dir(spark)
    return ngram_join.join_similar(table(spark, folder, "documents").select("doc_id", "text")).drop("key")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's links at cosine 0.9 or more and the component they form."""
    ensure_checkpoint_dir(spark)
    return near_vectors.near_duplicates(table(spark, folder, "embeddings").select("vec_id", "embedding"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the corpus's Merkle tree, and whether its delivered text still fits.

    To show that a change is found, a fifth of the documents, by the CRC-32 of their
    ids, is delivered in lower case.
    """
    ensure_checkpoint_dir(spark)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    return manifest.audit(table(spark, folder, "documents"), F.translate("text", letters, letters.lower()), changed)


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's nearest of 16 centroids after three rounds of k-means."""
    ensure_checkpoint_dir(spark)
    return centroids.cluster_vectors(table(spark, folder, "embeddings"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Every text's probability by a language model that never sees a seventh of the documents.

    Held out are documents whose id, as text, has a CRC-32 that leaves 2 when divided by 7.
    """
    ensure_checkpoint_dir(spark)
    return language_model.score_texts(table(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
