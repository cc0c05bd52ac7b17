"""Near-duplicate embeddings by NN-descent.

A first neighbour graph comes from sorting the vectors by random hyperplane
codes and comparing neighbours in that order.  Rounds of neighbours of
neighbours refine it.  A vector whose neighbour list is full of links is
saturated: its list grows to everything it is connected to and to the groups
close to that, which are compared in blocks.  An audit of sampled vectors
against all others measures the recall; if it is too low, more codes are added,
until comparing all vectors costs no more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delaycast.llm.common import stored
from delaycast.llm.groups import components, links_within

#: Vectors next to each other in a code's order that are compared.
CHUNK = 256
#: Vectors that the audit compares with all others.
AUDIT = 1000
CODE_BITS = 40


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """id, vec_id and the vector at length 1 as packed doubles; vectors without a direction are left out."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for id_, v in zip(b["id"], b["embedding"], strict=True):
                v = np.array(v, np.float64)
                top = np.abs(v).max(initial=0)
                if np.isfinite(top) and top > 0:
                    v = v / top
                    rows.append((id_, (v / np.linalg.norm(v)).tobytes()))
            yield pd.DataFrame(rows, columns=["id", "unit"])

    whole = vectors.where("embedding IS NOT NULL").select(F.xxhash64("vec_id", "embedding").alias("id"), F.col("embedding").cast("array<double>"))
    return whole.dropDuplicates(["id"]).mapInPandas(run, "id long, unit binary")


def matrix(packed: list[bytes]) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up so that vectors of other lengths aren't close."""
    sizes = {len(x) for x in packed}
    if len(sizes) == 1:
        return np.frombuffer(b"".join(packed)).reshape(len(packed), -1)
    out = np.zeros((len(packed), sum(sizes) // 8))
    offset = dict(zip(sorted(sizes), np.cumsum([0, *sorted(sizes)]) // 8))
    for row, x in zip(out, packed, strict=True):
        row[offset[len(x)] : offset[len(x)] + len(x) // 8] = np.frombuffer(x)
    return out


def coded(units: DataFrame, codes: range) -> DataFrame:
    """The vectors (id, unit, own) once for each code, with the code."""

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for c in codes:
                for n, rows in b.groupby(b["unit"].str.len()):
                    planes = np.random.default_rng([c, n]).standard_normal((n // 8, CODE_BITS))
                    bits = matrix(list(rows["unit"])) @ planes > 0
                    yield rows.assign(table=c, code=bits @ (1 << np.arange(CODE_BITS)[::-1]))

    return units.select("id", "unit", "own").mapInPandas(code, "id long, unit binary, own long, table int, code long")


def coded_neighbours(vectors: DataFrame, k: int, floor: float) -> DataFrame:
    """Up to k close vectors of another ``own`` for each vector, among those next to it in each code's order; a and b are their ``own``."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for a in range(0, len(b), CHUNK):
                part = b.iloc[a : a + CHUNK]
                m, own, table = matrix(list(part["unit"])), part["own"].to_numpy(), part["table"].to_numpy()
                near = np.where((table[:, None] == table[None, :]) & (own[:, None] != own[None, :]), m @ m.T, -1)
                best = np.argsort(-near, 1)[:, :k]
                i, j = np.repeat(np.arange(len(own)), best.shape[1]), best.ravel()
                close = near[i, j] >= floor
                yield pd.DataFrame({"a": own[i[close]], "b": own[j[close]], "near": near[i, j][close]})

    order = ["table", "code", F.xxhash64("id", "table")]
    return vectors.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(compare, "a long, b long, near double")


def best_of(edges: DataFrame, k: int) -> DataFrame:
    """The k closest neighbours of each vector, of links found from either side."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"), "near")).groupBy("a", "b").agg(F.max("near").alias("near"))
    rank = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("near"), "b"))
    return stored(both.withColumn("rank", rank).where(F.col("rank") <= k).drop("rank"))


def neighbours_of_neighbours(graph: DataFrame, units: DataFrame, floor: float) -> DataFrame:
    """Close pairs among vectors that share a neighbour."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            near = np.array([np.dot(np.frombuffer(x), np.frombuffer(y)) if len(x) == len(y) else -1 for x, y in zip(b["x"], b["y"], strict=True)], np.float64)
            yield b[["a", "b"]].assign(near=near)[near >= floor]

    x, y = graph.select("a", F.col("b").alias("via")), graph.select(F.col("a").alias("via"), "b")
    pairs = x.join(y, "via").where("a < b").select("a", "b").distinct().join(graph.select("a", "b"), ["a", "b"], "left_anti")
    with_x = pairs.join(units.select(F.col("id").alias("a"), F.col("unit").alias("x")), "a")
    return with_x.join(units.select(F.col("id").alias("b"), F.col("unit").alias("y")), "b").mapInPandas(run, "a long, b long, near double")


def with_close_groups(connected: DataFrame, units: DataFrame, codes: range, k: int, floor: float, depth: int) -> DataFrame:
    """``connected`` (id, component) with components joined that may have links between them.

    A link is missing from both ends' lists only if each end has k closer ones,
    so only components of more than k vectors can miss each other.  Their own
    copies crowd out the others; here a component has one vector, another one for
    each code, among those that agree in the first ``depth`` bits.  New codes
    follow until none brings two components together.
    """
    sizes = stored(connected.groupBy("component").agg(F.count("*").alias("size")).where(F.col("size") > k).select("component"))
    crowded = stored(connected.join(sizes, "component").join(units, "id").select("id", "unit", F.col("component").alias("own")))
    while not crowded.isEmpty():
        first = F.min_by(F.struct("id", "unit", "code"), F.xxhash64("id", "table")).alias("first")
        thinned = coded(crowded, codes).groupBy("table", "own", F.shiftright("code", CODE_BITS - depth)).agg(first).select("table", "own", "first.*")
        found = stored(coded_neighbours(thinned, k, floor).select("a", "b").distinct())
        if found.isEmpty():
            break
        merged = stored(components(found).select(F.col("id").alias("component"), F.col("component").alias("into")))
        into = F.coalesce("into", "component")
        connected = stored(connected.join(merged, "component", "left").select("id", into.alias("component")))
        crowded = stored(crowded.withColumnRenamed("own", "component").join(merged, "component", "left").select("id", "unit", into.alias("own")))
        codes = range(codes.stop, codes.stop + len(codes))
    return connected


def linked(similarity: float):
    def compare(left: list[bytes], _: list[bytes]) -> np.ndarray:
        m = matrix(left)
        return m @ m.T >= similarity

    return compare


def recall_of(links: DataFrame, units: DataFrame, similarity: float) -> float:
    """Share of their links that ``links`` has of up to AUDIT vectors, which are compared with all.

    Every vector counts the same, and the result is that of the worst class of
    vectors with similarly many links, so that large groups don't hide small ones.
    """
    asked = units.orderBy(F.xxhash64("id", F.lit(1))).limit(AUDIT).collect()
    if not asked:
        return 1.0
    ids, m = np.array([r["id"] for r in asked]), [bytes(r["unit"]) for r in asked]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for a in range(0, len(b), 2048):
                part = b.iloc[a : a + 2048]
                both = matrix(m + list(part["unit"]))
                near = (both[: len(m)] @ both[len(m) :].T >= similarity) & (ids[:, None] != part["id"].to_numpy()[None, :])
                yield pd.DataFrame({"id": ids, "there": near.sum(1)})

    there = units.mapInPandas(run, "id long, there long").groupBy("id").agg(F.sum("there").alias("there")).where("there > 0")
    share = there.join(links, "id", "left").select(F.floor(F.log2("there")).alias("class"), (F.coalesce("n_links", F.lit(0)) / F.col("there")).alias("share"))
    worst = share.groupBy("class").agg(F.avg("share").alias("share")).agg(F.min("share")).first()[0]
    return 1.0 if worst is None else worst


def near_duplicates(vectors: DataFrame, similarity: float = 0.9, k: int = 8, recall: float = 0.97, rounds: int = 2) -> DataFrame:
    """Every vector with its links, its component and whether it is the one to keep.

    ``vectors``: vec_id (integer) and embedding.  Gives vec_id, n_links (other
    vectors with cosine ``similarity`` or more), component_id (the least vec_id
    reachable by links) and kept (vec_id is component_id), one row per input row.
    Null, empty and zero vectors, and those with null or non-finite components,
    link with nothing; neither do vectors of different lengths.  Fully equal rows
    count as one vector.  Needs a checkpoint folder.
    """
    units = stored(unit_vectors(vectors))
    floor = similarity - 0.15
    # a pair at the threshold agrees in a hyperplane's side with this chance, and in enough of them to lie in one chunk
    n = units.count()
    depth = max(1.0, np.log2(max(2, n) / CHUNK) + 1)
    together = (1 - np.arccos(similarity) / np.pi) ** depth
    codes = range(int(np.ceil(np.log(1 - recall) / np.log(1 - together))))
    edges = None
    while True:
        new = coded_neighbours(coded(units.withColumn("own", F.col("id")), codes), k, floor)
        graph = best_of(new if edges is None else edges.unionByName(new), k)
        edges = graph
        for _ in range(rounds):
            edges = stored(edges.unionByName(neighbours_of_neighbours(graph, units, floor)))
            graph = best_of(edges, k)
        connected = stored(components(edges.where(F.col("near") >= similarity)))
        groups = with_close_groups(connected, units, codes, k, floor, int(np.ceil(depth)))
        members = groups.join(units, "id").select(F.col("component").alias("group"), "id", F.col("unit").alias("payload"))
        found = stored(links_within(members, linked(similarity)))
        links = stored(found.groupBy("id").agg(F.sum("links").alias("n_links")))
        if recall_of(links, units, similarity) >= recall:
            break
        codes = range(codes.stop, 3 * codes.stop)
        if codes.stop * CHUNK >= n:  # as much work as comparing all vectors
            found = stored(links_within(units.select(F.lit(0).alias("group"), "id", F.col("unit").alias("payload")), linked(similarity)))
            links = stored(found.groupBy("id").agg(F.sum("links").alias("n_links")))
            break
    connected = stored(components(found.select(F.col("id").alias("a"), F.col("least").alias("b"))))
    rows = vectors.select("vec_id", F.xxhash64("vec_id", "embedding").alias("id")).join(links, "id", "left").join(connected, "id", "left")
    rows = stored(rows.withColumn("component", F.coalesce("component", "id")))
    # stored, so that Spark can split the rows of a very large component in the join
    least = stored(rows.groupBy("component").agg(F.min("vec_id").alias("component_id")))
    return rows.join(least, "component").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept")
    )
