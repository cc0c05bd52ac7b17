"""Groups of linked items: connected components, and links counted in bounded blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaycast.llm.common import stored

#: Items of a group that one task compares with as many others.
BLOCK = 512


def components(edges: DataFrame) -> DataFrame:
    """Item and the least item it is connected to, from ``edges`` (a, b) of long ids.

    Every round links the neighbours of an item to the least of them, first the
    larger and then the smaller ones, until only stars are left.  No round holds
    a component in one task, and their number grows with its logarithm.
    """

    def to_least(rows: DataFrame, larger: bool) -> DataFrame:
        both = rows.unionByName(rows.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else rows.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        linked = both.join(least, "a")
        kept = linked.where("b > a") if larger else linked
        own = linked.select("a", "m") if not larger else None
        moved = kept.select(F.col("b").alias("a"), F.col("m").alias("b"))
        return (moved if own is None else moved.unionByName(own.toDF("a", "b"))).where("a != b").distinct()

    now, seen = stored(edges.select("a", "b").where("a != b").distinct()), None
    while True:
        now = stored(to_least(to_least(now, True), False))
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return now.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(now.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())


def local_least(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The least id connected to each item within a matrix of links."""
    least = ids.copy()
    while True:
        new = np.minimum(least, np.where(linked, least[None, :], np.iinfo(np.int64).max).min(1, initial=np.iinfo(np.int64).max))
        if (new == least).all():
            return least
        least = new


def links_within(members: DataFrame, compare: Callable[[list, list], np.ndarray], block: int = BLOCK) -> DataFrame:
    """Links between all items of each group: id, links found and an item each is connected to.

    ``members``: group, id (long, unique) and payload.  ``compare`` tells for two
    lists of payloads which pairs are linked.  A group is dealt into blocks and
    each pair of blocks is one piece of work, so a group of any size is spread
    out.  Pairs never become rows; an item has one row for each block it met.
    """
    sizes = members.groupBy("group").agg(F.count("*").alias("size")).where("size > 1").select("group", F.ceil(F.col("size") / block).cast("int").alias("blocks"))
    dealt = members.join(sizes, "group").withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pieces = met.select("group", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "own", "id", "payload")

    def piece(rows: pd.DataFrame) -> pd.DataFrame:
        ids, own = rows["id"].to_numpy(), rows["own"].to_numpy()
        linked = compare(list(rows["payload"]), list(rows["payload"]))
        np.fill_diagonal(linked, False)
        if rows["x"].iat[0] != rows["y"].iat[0]:  # pairs of one block are counted where it meets itself
            linked &= own[:, None] != own[None, :]
        return pd.DataFrame({"id": ids, "links": linked.sum(1), "least": local_least(linked, ids)})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest: pd.DataFrame | None = None
        for b in batches:
            b = b if rest is None else pd.concat([rest, b], ignore_index=True)
            name = list(zip(b["group"], b["x"], b["y"], strict=True))
            cuts = [i for i in range(1, len(name)) if name[i] != name[i - 1]]
            done = cuts[-1] if cuts else 0
            found = [piece(b.iloc[i:j]) for i, j in zip([0, *cuts], cuts)]
            rest = b.iloc[done:]
            if found:
                yield pd.concat(found)
        if rest is not None and len(rest):
            yield piece(rest)

    ordered = pieces.repartition("group", "x", "y").sortWithinPartitions("group", "x", "y")
    return ordered.mapInPandas(run, "id long, links long, least long")
