"""From raw documents to tokens: filter, deduplicate, mix and encode a corpus.

``run(spark, folder)`` takes the documents table of a folder through STAGES.
Each stage gets the rows that the one before it kept, as stored Parquet.

Documents need ``doc_id``, ``text`` and ``source``; all but the last stage hand on every
other column as it is, whatever its name, but for ``n_chars``, which follows the
text.  Null texts are empty and fail the quality rules, a null source is a source
of its own, equal rows are copies, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaycast.llm.bpe_codec import bpe_round_trip
from delaycast.llm.common import document_key, stored, table
from delaycast.llm.line_dedup import drop_lines, repeated_lines
from delaycast.llm.ngram_join import join_similar
from delaycast.llm.quality_rules import quality_rules
from delaycast.llm.queries import tokenizer_file
from delaycast.llm.source_mix import mix_sources
from delaycast.session import ensure_checkpoint_dir


OWN = ["doc_id", "source", "text"]


def packed(docs: DataFrame) -> DataFrame:
    """The columns that stages work on; the others lie in ``rest``, where no stage's own names meet them."""
    rest = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns) if c not in OWN]
    return docs.select(*OWN, F.struct(F.lit(0).alias("none"), *rest).alias("rest"))


def unpacked(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again."""
    return rows.select([F.col(c) if c in OWN else F.col(f"rest.c{i}").alias(c) for i, c in enumerate(docs.columns)])


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules accept."""
    return unpacked(quality_rules(packed(docs)).where("quality.kept"), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that repeat an earlier line; those left without a word go."""
    ensure_checkpoint_dir(spark)
    gone = repeated_lines(packed(docs)).where(F.size("removed") > 0).select("key", "removed").dropDuplicates(["key"])
    left = packed(docs).withColumn("key", document_key()).join(gone, "key", "left")
    left = left.withColumn("text", F.when(F.col("removed").isNull(), F.col("text")).otherwise(drop_lines(F.col("text"), F.col("removed"))))
    left = unpacked(left.where(F.col("removed").isNull() | F.col("text").rlike(r"[^\x20\x09-\x0D]")), docs)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else left


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of similar texts."""
    ensure_checkpoint_dir(spark)
    kept = join_similar(packed(docs)).where("kept").select("key")
    return unpacked(packed(docs).withColumn("key", document_key()).join(kept, "key", "left_semi").dropDuplicates(["key"]), docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    ensure_checkpoint_dir(spark)
    mixed = mix_sources(packed(docs)).where("copies > 0")
    return unpacked(mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))), docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document, and the text that they decode to."""
    return bpe_round_trip(docs, tokenizer_file())


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("similar documents", keep_one_of_similar),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
