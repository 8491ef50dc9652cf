"""Clustering against plain k-means in whole numbers. All vectors are made up for the test."""

from __future__ import annotations

import hashlib
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadcast.llm import centroid_clusters, queries
from roadcast.llm.hilbert import hilbert_keys

SCHEMA = "vec_id long, embedding array<float>"


def brute(rows, clusters: int, rounds: int, size: int):
    kept = [(i, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v in rows if v and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    named = sorted((hashlib.sha256(f"2:{i}".encode()).hexdigest(), v) for i, v in kept)
    centroids = [v for _, v in named[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        groups: dict[int, list] = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(c) // len(groups[k]) for c in zip(*groups[k], strict=True)] if k in groups else centroids[k] for k in range(len(centroids))]
    return sorted((i, nearest(v)[1], nearest(v)[0]) for i, v in kept), centroids


def made_up(seed: int, size: int, scale: float = 1.0):
    rng = random.Random(seed)
    centres = [[rng.uniform(-1, 1) for _ in range(size)] for _ in range(9)]
    rows = [(k, [scale * (x + rng.gauss(0, 0.1)) for x in rng.choice(centres)]) for k in range(900)]
    rows += [(k, [0.25] * size) for k in range(1000, 1300)]  # one common vector
    return rows + [(2000, None), (2001, []), (2002, [0.1] * (size + 1)), (2003, [None] * size), (2004, [float("nan")] * size), (2005, [float("inf")] * size)]


@pytest.mark.parametrize(("seed", "size", "scale"), [(1, 3, 1.0), (2, 12, 1.0), (3, 3, 100_000.0)])
def test_equals_plain_clustering(spark, monkeypatch, seed, size, scale):
    monkeypatch.setattr(centroid_clusters, "BLOCK_ROWS", 16)
    monkeypatch.setattr(centroid_clusters, "FITTED", 50)
    rows = made_up(seed, size, scale)
    vectors = spark.createDataFrame(rows, SCHEMA).withColumn("place", F.lit("x")).repartition(4)
    got, centroids = centroid_clusters.cluster_vectors(vectors, 15, 4, size)
    expected, centres = brute(rows, 15, 4, size)
    assert sorted(map(tuple, got.collect())) == expected and centroids.tolist() == centres


def test_query(spark, tmp_path):
    rows = made_up(4, 64)
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    expected, centroids = brute(rows, 40, 5, 64)
    sums = {k: sum(d for _, c, d in expected if c == k) for k in range(40)}
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    got = sorted(map(tuple, queries.vector_clusters(spark, str(tmp_path)).collect()))
    assert got == [(i, c, d, sums[c], sum(sums.values()), names[c]) for i, c, d in expected]


def test_odd_rows(spark):
    got, centroids = centroid_clusters.cluster_vectors(spark.createDataFrame([], SCHEMA), size=2)
    assert got.collect() == [] and got.columns == ["vec_id", "cluster", "distance"] and len(centroids) == 0
    rows = [(None, [1.0, 1.0]), (4, [1.0, 1.0]), (4, [1.0, 1.0]), (5, [1e30, -1e30])]
    got, centroids = centroid_clusters.cluster_vectors(spark.createDataFrame(rows, SCHEMA), size=2)
    most = centroid_clusters.MOST
    assert sorted(centroids.tolist()) == sorted([[256, 256], [256, 256], [most, -most]])
    assert {(r.vec_id, r.distance) for r in got.collect()} == {(None, 0), (4, 0), (5, 0)}


@pytest.mark.parametrize(("axes", "bits"), [(2, 4), (3, 3), (5, 2)])
def test_curve_passes_all_cells_without_a_jump(axes, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys.tolist()) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_boxes_keep_every_nearest_centroid():
    rng = np.random.default_rng(5)
    for _ in range(300):
        centroids, points = rng.integers(-9, 9, (12, 3)), rng.integers(-4, 4, (6, 3))
        near = centroid_clusters.candidates(points.min(axis=0), points.max(axis=0), centroids)
        assert set(centroid_clusters.nearest(points, centroids)[0]) <= set(near)
