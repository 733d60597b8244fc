"""Centroid clusters against a plain version of the same rounds; the vectors are made up."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from tripfare.llm.centroid_clusters import cluster_vectors

DIMENSIONS = 40


def lloyd(rows: list[tuple], clusters: int, rounds: int) -> list[tuple]:
    points = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows]
    points.sort(key=lambda p: (hashlib.sha256(f"3:{'' if p[0] is None else p[0]}".encode()).hexdigest(), p[1]))
    centroids = [p for _, p in points[:clusters]]

    def nearest(p: list[int]) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(p, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, p in points:
            members[nearest(p)[1]].append(p)
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    found = [(i, *nearest(p)) for i, p in points]
    inertia = [sum(d for _, d, k in found if k == c) for c in range(len(centroids))]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return [(i, k, d, inertia[k], sum(inertia), digests[k]) for i, d, k in found]


@pytest.fixture(scope="module")
def vectors() -> list[tuple]:
    rng = random.Random(8)
    centres = [[rng.uniform(-2, 2) for _ in range(DIMENSIONS)] for _ in range(4)]
    rows = [(i, [x + rng.gauss(0, 0.7) for x in centres[i % 4]]) for i in range(150)]
    return [*rows, rows[3], rows[3], (None, rows[5][1]), (900, [0.0] * DIMENSIONS), (901, [0.0] * DIMENSIONS)]


def test_same_as_plain_rounds(spark, vectors):
    nan, infinity = float("nan"), float("inf")
    unusable = [(1000, None), (1001, []), (1002, [1.0]), *[(1003 + i, [0.0] * (DIMENSIONS - 1) + [x]) for i, x in enumerate([None, nan, infinity, -infinity])]]
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in vectors + unusable], "vec_id long, embedding array<double>, tile int, points string").repartition(3)
    found = cluster_vectors(table, clusters=5, dimensions=DIMENSIONS, rounds=4)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(lloyd(vectors, 5, 4), key=str)


def test_fewer_vectors_than_clusters(spark, vectors):
    few = spark.createDataFrame(vectors[:2], "vec_id long, embedding array<double>")
    assert sorted((r.vec_id, r.distance) for r in cluster_vectors(few, dimensions=DIMENSIONS, rounds=1).collect()) == [(0, 0), (1, 0)]
    assert cluster_vectors(few.limit(0), dimensions=DIMENSIONS, rounds=1).count() == 0
