"""Exact clustering against a plain version that compares everything."""

import hashlib

import numpy as np
import pytest

from rollcall.llm import clusters


def plain_clusters(vectors: dict, k: int, rounds: int):
    """Assignment, distances and centroids by comparing each vector with each centroid."""
    whole = {i: [int(np.floor(64 * x)) for x in v] for i, v in vectors.items()}
    order = sorted(whole, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centroids = [whole[i] for i in order[:k]]

    def assign():
        return {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)) for i, v in whole.items()}
    for _ in range(rounds):
        near = assign()
        for n in range(len(centroids)):
            mine = [whole[i] for i, (_, c) in near.items() if c == n]
            if mine:
                centroids[n] = [sum(x) // len(mine) for x in zip(*mine)]
    return assign(), centroids


@pytest.mark.parametrize("k", [1, 7])
def test_clusters_equal_a_full_comparison(spark, k):
    r = np.random.default_rng(5)
    centres = r.normal(size=(5, 6))
    vectors = {i: (centres[i % 5] + r.normal(size=6) * 0.1).astype(np.float32).tolist() for i in range(400)}
    vectors |= {500 + i: vectors[3] for i in range(30)} | {600: [0.0] * 6, 601: [-1.0] * 6, 602: [1.0] * 6}
    odd = [(900, None), (901, [1.0] * 5), (902, [float("nan")] * 6), (903, [None] * 6), (904, [float("inf")] * 6), (905, [])]
    rows = spark.createDataFrame([(i, v, "x") for i, v in [*vectors.items(), *odd]], "vec_id long, embedding array<float>, cluster string")
    found, centroids = clusters.cluster_vectors(rows.repartition(3), clusters=k, components=6)
    want, want_centroids = plain_clusters(vectors, k, 3)
    got = found.collect()
    assert {x.vec_id: (x.distance, x.cluster) for x in got} == want and len(got) == len(want)
    assert [x.centroid for x in centroids.orderBy("cluster").collect()] == want_centroids


def test_bounds_spare_most_comparisons():
    r = np.random.default_rng(6)
    centroids = np.floor(64 * r.normal(size=(32, 64))).astype(np.int64)
    vectors = centroids[r.integers(0, 32, 1000)] + r.integers(-9, 9, (1000, 64))
    axes = np.linalg.svd(vectors.astype(float), full_matrices=False)[2][:16]
    cluster, distance, compared = clusters.nearest_centroids(vectors, *clusters.rotate(vectors, axes), centroids, axes)
    apart = ((vectors[:, None] - centroids) ** 2).sum(2)
    assert (cluster == apart.argmin(1)).all() and (distance == apart.min(1)).all() and compared.mean() < 2


def test_repeated_ids_and_tables_without_vectors(spark):
    rows = spark.createDataFrame([(1, [0.5, 0.5]), (1, [0.25, 0.0]), (1, [0.5, 0.5])], "vec_id long, embedding array<double>")
    found, centroids = clusters.cluster_vectors(rows, components=2)
    assert found.count() == 3 and centroids.count() == 3 and found.filter("distance > 0").count() == 0
    found, centroids = clusters.cluster_vectors(rows.filter("vec_id > 1"), components=2)
    assert found.count() == centroids.count() == 0
