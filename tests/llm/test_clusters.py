"""Clusters found through cells against clusters found by all distances."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from staylens.llm.clusters import CellGrid, cluster_vectors, nearest_centroids

SCHEMA = "vec_id long, vector array<long>, cluster string, cells int"


def plain_clusters(ids: list[int | None], vectors: np.ndarray, n: int, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = sorted(range(len(ids)), key=lambda at: (hashlib.sha256(f"1:{'' if ids[at] is None else ids[at]}".encode()).hexdigest(), vectors[at].tolist()))
    centroids = vectors[order[:n]].copy()
    for left in range(rounds, -1, -1):
        distances = ((vectors[:, None] - centroids) ** 2).sum(2)
        nearest = distances.argmin(1)
        for cluster in set(nearest.tolist()) if left else ():
            centroids[cluster] = vectors[nearest == cluster].sum(0) // (nearest == cluster).sum()
    return nearest, distances.min(1), centroids


@pytest.mark.parametrize("dimensions", [1, 7, 64])
def test_clusters_match_all_distances(spark, dimensions):
    random = np.random.default_rng(dimensions)
    vectors = random.integers(-40, 40, (300, dimensions)) + 100 * random.integers(0, 3, (300, 1))
    vectors[250:] = vectors[:50]
    ids = [None if at == 9 else at % 290 for at in range(300)]
    table = spark.createDataFrame([(one, vector.tolist(), "x", 1) for one, vector in zip(ids, vectors, strict=True)], SCHEMA)
    assigned, clusters = cluster_vectors(table, 6)
    nearest, distances, centroids = plain_clusters(ids, vectors, 6, 3)
    expected = sorted(zip([-1 if one is None else one for one in ids], nearest.tolist(), distances.tolist(), strict=True))
    assert sorted((-1 if row.vec_id is None else row.vec_id, row.cluster, row.distance) for row in assigned.collect()) == expected
    assert [row.centroid for row in clusters.orderBy("cluster").collect()] == centroids.tolist()


def test_cells_alone_tell_clear_cases():
    vectors = np.array([[0, 0], [100, 100], [49, 50], [50, 50]])
    grid = CellGrid(vectors.min(0), vectors.max(0))
    nearest, told = nearest_centroids(grid.pack(vectors), vectors, np.array([[0, 0], [100, 100]]), grid)
    assert nearest.tolist() == [0, 1, 0, 0] and told.tolist() == [True, True, False, False]


def test_few_or_no_vectors(spark):
    assert [table.count() for table in cluster_vectors(spark.createDataFrame([], SCHEMA))] == [0, 0]
    assigned, clusters = cluster_vectors(spark.createDataFrame([(1, [1 << 60, 0], "x", 1), (2, [0, 0], "x", 1)], SCHEMA))
    assert {row.distance for row in assigned.collect()} == {0} and clusters.count() == 2
