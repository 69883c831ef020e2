"""Clusters equal those of a plain search over plain integers."""

import hashlib
import math
import random

import numpy as np
from starmart.llm.centroids import cluster_vectors, clustered_embeddings, nearest, walsh_hadamard


def plain_clusters(vectors: dict, clusters: int, rounds: int, scale: int) -> tuple[dict, list]:
    """The same clustering by comparing every vector with every centroid."""
    whole = {i: [math.floor(scale * x) for x in v] for i, v in vectors.items()}
    centroids = [whole[i] for i in sorted(whole, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:clusters]]

    def assign() -> dict:
        return {i: min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centroids))
                for i, v in whole.items()}

    for _ in range(rounds):
        found = assign()
        for k in range(len(centroids)):
            if members := [whole[i] for i, (_, c) in found.items() if c == k]:
                centroids[k] = [sum(x) // len(members) for x in zip(*members, strict=True)]
    return assign(), centroids


def test_transform_keeps_distances_and_starts_coarse():
    rows = np.random.default_rng(1).integers(-50, 50, (20, 64))
    out = walsh_hadamard(rows)
    assert ((out[:-1] - out[1:]) ** 2).sum(1).tolist() == (64 * ((rows[:-1] - rows[1:]) ** 2).sum(1)).tolist()
    assert out[:, 0].tolist() == rows.sum(1).tolist()


def test_nearest_equals_a_full_search_with_ties_and_large_numbers():
    random_rows = np.random.default_rng(2)
    for high in (3, 100, 1 << 28):  # small numbers tie often, large ones exceed 64 bits on the way
        rows, goals = random_rows.integers(-high, high, (300, 8)), random_rows.integers(-high, high, (9, 8))
        goals[5] = goals[2]
        full = np.array([[sum((int(a) - int(b)) ** 2 for a, b in zip(r, g, strict=True)) for g in goals] for r in rows], object)
        numbers, distances = nearest(rows.astype(object) if high > 1 << 20 else rows, goals)
        assert numbers.tolist() == [int(np.argmin(x)) for x in full] and distances.tolist() == full.min(axis=1).tolist()


def test_clusters_equal_a_plain_run(spark, tmp_path):
    r = random.Random(3)
    vectors = {i: [r.gauss(i % 5, 1) / 4 for _ in range(64)] for i in range(200)}
    odd = [(900, None), (901, [1.0] * 63), (902, [None] * 64), (903, [float("nan")] * 64), (904, [float("inf")] * 64), (905, [])]
    (spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>").selectExpr("*", "1 AS id", "2 AS vector")
     .repartition(7).write.parquet(f"{tmp_path}/embeddings.parquet"))
    found, centroids = plain_clusters(vectors, 16, 3, 64)
    total = {c: sum(d for d, k in found.values() if k == c) for c in range(16)}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    assert sorted(tuple(x) for x in clustered_embeddings(spark, str(tmp_path)).collect()) == [
        (i, c, d, total[c], sum(total.values()), digests[c]) for i, (d, c) in sorted(found.items())]


def test_few_repeated_and_no_vectors(spark):
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [5.0, 5.0])]
    vectors = spark.createDataFrame(rows, "id long, vector array<float>")
    out = cluster_vectors(vectors, clusters=5, dimensions=2)[0].collect()
    assert sorted((r["id"] or 0, r["distance"]) for r in out) == [(0, 0), (1, 0), (1, 0)]
    assert cluster_vectors(vectors.limit(0), dimensions=2)[0].collect() == []
