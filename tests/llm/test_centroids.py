"""Clusters of vectors against plain k-means over whole numbers."""

import hashlib
import math

import numpy as np

from delaycast.llm.centroids import VantageTree, cluster_vectors, squared


def test_tree_finds_the_nearest_and_smallest_number():
    rng = np.random.default_rng(5)
    centroids = rng.integers(-3, 4, (40, 3))  # many ties and repeated centroids
    points = rng.integers(-4, 5, (500, 3))
    number, away = VantageTree(centroids).nearest(points)
    every = np.stack([squared(points, c) for c in centroids], 1)
    assert (number == every.argmin(1)).all() and (away == every.min(1)).all()


def plain_clusters(vectors, k, rounds):
    points = [(i, [math.floor(64 * x) for x in v]) for i, v in vectors]
    first = sorted(points, key=lambda p: (hashlib.sha256(f"1:{p[0]}".encode()).hexdigest(), p[1]))
    centroids = [p for _, p in first[:k]]
    for step in range(rounds + 1):
        found = [min((sum((a - b) ** 2 for a, b in zip(p, c)), j) for j, c in enumerate(centroids)) for _, p in points]
        if step < rounds:
            for j in range(len(centroids)):
                own = [p for (_, p), (_, c) in zip(points, found) if c == j]
                if own:
                    centroids[j] = [sum(x) // len(own) for x in zip(*own)]
    return [(i, c, d, hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for (i, _), (d, c) in zip(points, found)]


def test_equals_plain_k_means(spark):
    rng = np.random.default_rng(9)
    good = [(i, rng.normal(size=4).round(1).tolist()) for i in range(120)] + [(7, [0.5, 0.5, 0.0, -0.1])] * 3
    bad = [(500, None), (501, [1.0, 2.0]), (502, [1.0, None, 0.0, 0.0]), (503, [math.nan, 0.0, 0.0, 0.0]), (504, [math.inf, 0.0, 0.0, 0.0])]
    df = spark.createDataFrame([(*r, 1) for r in good + bad], "vec_id long, embedding array<double>, cluster int").repartition(3)
    rows = cluster_vectors(df, size=4, k=6, rounds=3).collect()
    want = plain_clusters(good, 6, 3)
    assert sorted((r.vec_id, r.cluster, r.distance, r.centroid_sha256) for r in rows) == sorted(want)
    assert {r.inertia for r in rows} == {sum(w[2] for w in want)}
    for r in rows:
        assert r.cluster_inertia == sum(w[2] for w in want if w[1] == r.cluster)
    assert cluster_vectors(df.limit(0), size=4).count() == 0
    assert cluster_vectors(df.where("vec_id < 2"), size=4).count() == 2
