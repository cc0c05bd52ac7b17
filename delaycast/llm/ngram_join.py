"""Join documents whose word n-gram sets have a high Jaccard similarity.

Each distinct n-gram set gets a MinHash signature in bands.  Sets that agree in
a band come together through the least set of the band, so a band shared by
very many sets gives one edge each and no pairs.  What is connected that way is
compared on the full n-gram sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaycast.llm.common import document_key, stored, whole_text
from delaycast.llm.fingerprints import Sequence, mixed, text_runs, word_codes
from delaycast.llm.groups import components, links_within


def band_shape(similarity: float, recall: float, most: int = 20) -> tuple[int, int]:
    """Bands and rows: the most rows whose bands, ``most`` at most, find a pair at the threshold with chance ``recall``.

    Where one row still needs more bands, it gets them.
    """
    for rows in range(12, 0, -1):
        bands = int(np.ceil(np.log(1 - recall) / np.log(1 - similarity**rows)))
        if bands <= most or rows == 1:
            return bands, rows


def ngrams(text: bytes, n: int) -> np.ndarray:
    """Fingerprints of the distinct word n-grams; a shorter text is one n-gram, an empty one has none."""
    s = Sequence(word_codes(text))
    return np.unique(s.windows(n) if s.size >= n else s.windows(max(1, s.size)))


def jaccard_at_least(similarity: float):
    """A comparison of packed n-gram sets for ``links_within``."""

    def compare(left: list[bytes], _: list[bytes]) -> np.ndarray:
        sets = [np.frombuffer(x, np.uint64) for x in left]
        sizes = np.array([len(s) for s in sets])
        grams, at, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        owner = np.repeat(np.arange(len(sets)), sizes)
        shared = times[at] > 1  # n-grams of one set only add nothing to an intersection
        column = (np.cumsum(times > 1) - 1)[at[shared]]
        order = np.argsort(column, kind="stable")
        column, owner = column[order], owner[shared][order]
        common = np.zeros((len(sets), len(sets)), np.float32)
        for a in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
            part = slice(*np.searchsorted(column, (a, a + 4096)))
            has = np.zeros((len(sets), 4096), np.float32)
            has[owner[part], column[part] - a] = 1
            common += has @ has.T
        return common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-6

    return compare


def join_similar(docs: DataFrame, n: int = 5, similarity: float = 0.8, recall: float = 0.998) -> DataFrame:
    """Every document with the number of texts it is similar to and the class they form.

    Gives doc_id, key (see ``document_key``), class_id (the least doc_id of all
    documents connected by links or by equal n-gram sets), n_links (distinct
    n-gram sets that are similar to the document's own) and kept (true for one
    document of each class).  ``doc_id`` must be an integer column.  Null and
    empty texts link with nothing.  Equal rows are copies: the first row kept
    stands for all, and each has its own row.  Needs a checkpoint folder.
    """
    bands, rows = band_shape(similarity, recall)
    seeds = np.random.default_rng(5).integers(1, 1 << 64, bands * rows, np.uint64) | np.uint64(1)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for at, texts in text_runs(b["text"]):
                sets = [ngrams(t, n) for t in texts]
                sizes = np.array([len(s) for s in sets])
                row = np.flatnonzero(sizes)  # texts without a word get no signature
                if len(row):
                    grams, starts = np.concatenate(sets), (np.cumsum(sizes) - sizes)[row]
                    spread = grams ^ (grams >> np.uint64(29))
                    least = Sequence(mixed(np.stack([np.minimum.reduceat(spread * s, starts) for s in seeds], 1)).ravel())
                    band = np.arange(len(row) * bands)
                    signs = least.spans(band * rows, (band + 1) * rows).reshape(-1, bands) + np.arange(bands, dtype=np.uint64)
                    same = mixed(np.add.reduceat(mixed(grams), starts)) + mixed(sizes[row].astype(np.uint64))
                    yield pd.DataFrame({"key": b["key"].to_numpy()[at + row], "grams": same.view(np.int64), "bands": list(signs.view(np.int64))})

    keyed = docs.select("doc_id", document_key().alias("key"), whole_text().alias("text"))
    signed = stored(keyed.select("key", "text").mapInPandas(sign, "key long, grams long, bands array<long>"))
    sets = signed.groupBy("grams").agg(F.min("key").alias("key"), F.min("bands").alias("bands"))
    banded = stored(sets.select("grams", F.explode("bands").alias("band")))
    met = banded.groupBy("band").agg(F.min("grams").alias("a"), F.max("grams").alias("last")).where("a < last")
    near = components(banded.join(met, "band").select("a", F.col("grams").alias("b")).where("a < b").distinct())

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield b[["group", "id"]].assign(payload=[ngrams(t.encode(), n).tobytes() for t in b["text"]])

    one = sets.join(near, F.col("grams") == F.col("id")).select("key", "id", F.col("component").alias("group"))
    texts = keyed.select("key", "text").join(one, "key").dropDuplicates(["id"])
    found = stored(links_within(texts.mapInPandas(pack, "group long, id long, payload binary"), jaccard_at_least(similarity)))
    links = found.groupBy("id").agg(F.sum("links").alias("n_links"))
    classes = components(found.select(F.col("id").alias("a"), F.col("least").alias("b")))

    named = keyed.select("doc_id", "key").join(signed.select("key", "grams").distinct(), "key", "left")
    # stored sides leave a join's shuffles bare, so that Spark can split the rows of a set or class with very many copies
    named = named.join(stored(links.join(classes, "id", "full").withColumnRenamed("id", "grams")), "grams", "left")
    # a text without n-grams is a class of its own
    named = stored(named.withColumn("class", F.coalesce("component", "grams", "key")).withColumn("lone", F.col("grams").isNull()))
    first = stored(named.groupBy("class", "lone").agg(F.min("doc_id").alias("class_id"), F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")).alias("first")))
    return named.join(first, ["class", "lone"]).select(
        "doc_id", "key", "class_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), (F.col("key") == F.col("first.key")).alias("kept")
    )
