"""k-means over embeddings with a vantage-point tree of the centroids.

Vectors become whole numbers, so distances and means are exact.  Each round
builds a tree over the centroids and broadcasts it.  Every vector searches it
best first: of its open nodes it takes the one with the least lower bound, and
it stops when no bound is within its best distance.  Nodes at exactly that
distance are still searched, so ties go to the smaller centroid number.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaycast.llm.common import stored

SCALE = 64
#: Scaled components at least this large are left out: their squared distances pass 64 bits.
LIMIT = 1 << 27
LEAF = 3
#: Room for rounding in the bounds, which are square roots; distances themselves are whole.
SLACK = 1e-9


@dataclass
class VantageTree:
    """Nodes in arrays: a node is either a bucket of centroids, or a vantage point with two children."""

    centroids: np.ndarray
    members: list[np.ndarray] = field(default_factory=list)
    children: list[list[tuple[int, float, float]]] = field(default_factory=list)

    def __post_init__(self) -> None:
        self.add(np.arange(len(self.centroids)))

    def add(self, numbers: np.ndarray) -> int:
        node = len(self.members)
        self.members.append(numbers)
        self.children.append([])
        if len(numbers) > LEAF:
            away = np.sqrt(squared(self.centroids[numbers], self.centroids[numbers[0]]).astype(float))
            rest = np.argsort(away[1:], kind="stable") + 1
            self.members[node] = numbers[:1]
            for part in (rest[: len(rest) // 2], rest[len(rest) // 2 :]):
                self.children[node].append((self.add(np.sort(numbers[part])), away[part].min(), away[part].max()))
        return node

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each point's nearest centroid, and the squared distance."""
        n = len(points)
        number, best = np.full(n, len(self.centroids)), np.full(n, np.iinfo(np.int64).max)
        bound = np.full((n, len(self.members)), np.inf)
        bound[:, 0] = 0
        live = np.arange(n)
        while live.size:
            node = bound[live].argmin(1)
            within = bound[live, node] * (1 - SLACK) - SLACK <= np.sqrt(best[live].astype(float))
            live, node = live[within], node[within]
            bound[live, node] = np.inf
            for here in np.unique(node):
                rows = live[node == here]
                for c in self.members[here]:
                    away = squared(points[rows], self.centroids[c])
                    nearer = (away < best[rows]) | ((away == best[rows]) & (c < number[rows]))
                    best[rows[nearer]], number[rows[nearer]] = away[nearer], c
                for child, low, high in self.children[here]:
                    # the node's only member is the vantage point
                    root = np.sqrt(away.astype(float))
                    bound[rows, child] = np.maximum(0, np.maximum(low - root, root - high))
        return number, best


def squared(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    gap = points - centre
    return np.einsum("ij,ij->i", gap, gap)


def whole_vectors(vectors: DataFrame, size: int) -> DataFrame:
    """Vectors of ``size`` finite components as ``vec_id`` and whole numbers, floor(64 x); others are left out."""
    x = F.col("embedding")
    usable = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v.cast("double") * SCALE) < LIMIT)
    return vectors.where((F.size(x) == size) & F.forall(x, usable)).select("vec_id", F.transform(x, lambda v: F.floor(v.cast("double") * SCALE).cast("int")).alias("point"))


def matrix(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch.column("point").flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, size)


def next_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floored mean of each centroid's nearest points; centroids without points stay."""
    size = centroids.shape[1]
    tree = points.sparkSession.sparkContext.broadcast(VantageTree(centroids))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = matrix(b, size)
            number, _ = tree.value.nearest(x)
            found = np.unique(number)
            sums = [x[number == c].sum(0) for c in found]
            yield pa.RecordBatch.from_pydict({"cluster": pa.array(found, pa.int32()), "n": pa.array([int((number == c).sum()) for c in found], pa.int64()),
                                              "sums": pa.array([s.tolist() for s in sums], pa.list_(pa.int64()))})

    parts = points.select("point").mapInArrow(run, "cluster int, n long, sums array<long>")
    moved = centroids.copy()
    for cluster, n, *sums in parts.groupBy("cluster").agg(F.sum("n"), *[F.sum(F.col("sums")[i]) for i in range(size)]).collect():
        moved[cluster] = [s // n for s in sums]
    tree.destroy()
    return moved


def cluster_vectors(vectors: DataFrame, size: int = 64, k: int = 16, rounds: int = 3, first: Column | None = None) -> DataFrame:
    """Cluster ``vectors`` (``vec_id``, ``embedding``) around ``k`` centroids.

    The first centroids are the ``k`` vectors with the least ``first`` (by default a
    digest of the id), or all if there are fewer.  Returns one row per vector that
    has ``size`` finite components: ``vec_id``, ``cluster``, ``distance`` (squared),
    ``cluster_inertia``, ``inertia`` and ``centroid_sha256``.  Other vectors give no
    row, nor do components of 2**21 and more.  Repeated rows count each; an empty
    table gives no rows.  ``k`` and ``size`` bound all that reaches the Spark driver.
    Needs a checkpoint folder.
    """
    points = stored(whole_vectors(vectors, size))
    by = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256) if first is None else first
    chosen = points.orderBy(by.asc_nulls_last(), "point").limit(k).select("point").collect()
    centroids = np.array([r.point for r in chosen], np.int64).reshape(-1, size)
    for _ in range(rounds if chosen else 0):
        centroids = next_centroids(points, centroids)
    tree = VantageTree(centroids)
    kind = points.schema["vec_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            number, away = tree.nearest(matrix(b, size))
            yield pa.RecordBatch.from_arrays([b.column("vec_id"), pa.array(number, pa.int32()), pa.array(away, pa.int64())], ["vec_id", "cluster", "distance"])

    rows = stored(points.mapInArrow(run, f"vec_id {kind}, cluster int, distance long"))
    digests = [(i, hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()) for i, c in enumerate(centroids)]
    sums = rows.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    sums = sums.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))
    named = sums.join(rows.sparkSession.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster")
    return rows.join(F.broadcast(named), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
