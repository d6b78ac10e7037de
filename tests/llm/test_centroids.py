"""Clusters of vectors against plain integer arithmetic."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from tables import write_tables
from tripmart.llm.centroids import cluster_vectors, vector_clusters

SCHEMA = "vec_id bigint, embedding array<float>, cluster string, vector int"


def expected(vectors: list[tuple], n_centroids: int, rounds: int, components: int):
    """Assignments and centroids by the definition, with all distances worked out anew."""
    kept = []
    for vec_id, vector in vectors:
        if vector is not None and len(vector) == components and all(x is not None and math.isfinite(x) for x in vector):
            kept.append((vec_id, [math.floor(64 * x) for x in vector]))
    centroids = sorted(kept, key=lambda row: (hashlib.sha256(f"1:{row[0]}".encode()).hexdigest(), row[1]))
    centroids = [vector for _, vector in centroids[:n_centroids]]

    def nearest(vector):
        return min((sum((a - b) ** 2 for a, b in zip(vector, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, vector in kept:
            members[nearest(vector)[1]].append(vector)
        centroids = [[sum(x) // len(own) for x in zip(*own)] if own else c for own, c in zip(members, centroids)]
    return sorted((vec_id, *nearest(vector)[::-1]) for vec_id, vector in kept), centroids


def made_up_vectors(n: int, components: int) -> list[tuple]:
    pick = random.Random(3)
    rows = [(i, [float(pick.randint(-40, 40)) / 32 + i % 5 for _ in range(components)]) for i in range(n)]
    rows += [(i, rows[0][1]) for i in range(n, n + 40)]  # ties
    odd = [None, [], [1.0], [None] * components, [float("nan")] * components, [float("inf")] * components]
    return rows + [(n + 100 + i, vector) for i, vector in enumerate(odd)] + [rows[7], rows[7]]


@pytest.mark.parametrize("n_centroids", [1, 4, 16])
def test_equal_to_plain_arithmetic(spark, n_centroids):
    vectors = made_up_vectors(120, 8)
    table = spark.createDataFrame([(*row, "x", 1) for row in vectors], SCHEMA)
    clusters, centroids = cluster_vectors(table, n_centroids, rounds=3, components=8)
    assert (sorted(map(tuple, clusters.collect())), centroids.tolist()) == expected(vectors, n_centroids, 3, 8)


def test_query_returns_totals_and_digests(spark, tmp_path):
    vectors = made_up_vectors(60, 64)
    folder = write_tables(spark, tmp_path, embeddings=spark.createDataFrame([(*row, "x", 1) for row in vectors], SCHEMA))
    found = vector_clusters(spark, folder).collect()
    clusters, centroids = expected(vectors, 16, 3, 64)
    assert sorted((row.vec_id, row.cluster, row.distance) for row in found) == clusters
    for row in found:
        assert row.inertia == sum(distance for *_, distance in clusters)
        assert row.cluster_inertia == sum(distance for _, k, distance in clusters if k == row.cluster)
        text = ",".join(map(str, centroids[row.cluster]))
        assert row.centroid_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_fewer_vectors_than_centroids_and_none(spark):
    few = spark.createDataFrame([(1, [1.0, 0.0], "x", 1), (None, [0.0, 0.0], "x", 1)], SCHEMA)
    clusters, centroids = cluster_vectors(few, components=2)
    assert len(centroids) == 2 and sorted(row.distance for row in clusters.collect()) == [0, 0]
    clusters, centroids = cluster_vectors(few.limit(0), components=2)
    assert clusters.count() == len(centroids) == 0
