"""Helpers shared by the corpus operators."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delaycast.session import scratch_path

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
WORD_RE = re.compile(WORD)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def whole_text(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def document_key(id_column: str = "doc_id", text_column: str = "text") -> Column:
    """A 64-bit key of one document row.

    Ids may be null or repeated, so the text takes part; fully equal rows share
    a key and therefore get equal results.
    """
    return F.xxhash64(F.col(id_column), F.col(text_column))


def stored(df: DataFrame) -> DataFrame:
    """The rows of ``df`` written once to the shared checkpoint folder and read from there."""
    path = scratch_path(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
