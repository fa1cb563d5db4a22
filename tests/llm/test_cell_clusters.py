import hashlib
import math
import random

import numpy as np
import pytest

from chronodim.llm.cell_clusters import CellGrid, _distances, _nearest, cluster_vectors
from chronodim.llm.queries import embedding_clusters


def brute_force(rows, dimensions, clusters, rounds):
    """Every vector compared with every centroid in every round, in whole numbers."""
    usable = [
        (key, [math.floor(1024 * x) for x in v])
        for key, v in rows
        if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)
    ]

    def order(row):
        return row[0] is None, hashlib.sha256(f"3:{row[0]}".encode()).hexdigest() if row[0] is not None else "", row[1]

    centroids = [v for _, v in sorted(usable, key=order)[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for _, v in usable:
            members.setdefault(nearest(v)[1], []).append(v)
        for n, vectors in members.items():
            centroids[n] = [sum(x) // len(vectors) for x in zip(*vectors)]
    return sorted(((key, *nearest(v)[::-1], centroids[nearest(v)[1]]) for key, v in usable), key=str)


def _clustered(df, **options):
    rows = cluster_vectors(df, **options).collect()
    return sorted(((r.vec_id, r.cluster, r.distance, list(r.centroid)) for r in rows), key=str)


SCHEMA = "vec_id long, embedding array<double>, cluster string, cells string, `a.b` int"


def test_clusters_match_brute_force_on_odd_rows(spark):
    pick = random.Random(4)
    rows = [(n, [pick.gauss(n % 3, 0.4) for _ in range(5)]) for n in range(300)]
    rows += [(400, None), (401, []), (402, [1.0] * 4), (403, [1.0, None, 1.0, 1.0, 1.0]), (404, [math.nan] * 5)]
    rows += [(405, [math.inf] * 5), (406, [900.0, -900.0, 0.0, 0.0, 0.0]), (None, [0.5] * 5), (None, [0.5] * 5)]
    rows += [(n, [0.25] * 5) for n in range(500, 700)] + [(3, rows[3][1])] * 2
    table = spark.createDataFrame([(*r, "x", "y", 1) for r in rows], SCHEMA).repartition(3)
    for rounds in (1, 10):
        found = _clustered(table, dimensions=5, clusters=6, rounds=rounds)
        assert found == brute_force(rows, 5, 6, rounds)
    assert cluster_vectors(table, dimensions=5).columns == ["vec_id", "embedding", "cells", "a.b", "cluster", "distance", "centroid"]


def test_few_or_no_vectors(spark):
    rows = [(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [5.0, 5.0])]
    table = spark.createDataFrame([(*r, "x", "y", 1) for r in rows], SCHEMA)
    assert _clustered(table, dimensions=2) == brute_force(rows, 2, 8, 10)
    assert _clustered(table, dimensions=3) == []
    assert _clustered(table.where("false"), dimensions=2) == []


def test_cells_decide_only_what_is_certain():
    pick = np.random.default_rng(1)
    vectors = pick.integers(-900, 900, (500, 7)) // pick.integers(1, 9, (500, 1))
    centroids = np.vstack([vectors[:4], vectors[:1]])  # the last ties with the first
    grid = CellGrid(vectors.min(axis=0), vectors.max(axis=0), vectors.mean(axis=0), vectors.std(axis=0))
    found = _nearest(grid.cells(vectors), grid.tables(centroids))
    exact = _distances(vectors, centroids).argmin(axis=1)
    assert ((found == exact) | (found == -1)).all()
    assert (found >= 0).mean() > 0.5


@pytest.mark.parametrize("scale", ["small_dir", "mid_dir"])
def test_embedding_clusters(spark, request, scale):
    base_dir = request.getfixturevalue(scale)
    vectors = spark.read.parquet(f"{base_dir}/embeddings.parquet").collect()
    expected = brute_force([(r.vec_id, r.embedding) for r in vectors], 64, 8, 10)
    rows = sorted(embedding_clusters(spark, base_dir).collect(), key=lambda r: str(r.vec_id))
    expected = sorted(expected, key=lambda r: str(r[0]))
    assert [(r.vec_id, r.cluster, r.distance) for r in rows] == [e[:3] for e in expected]
    for r, e in zip(rows, expected):
        assert r.inertia == sum(x[2] for x in expected)
        assert r.cluster_inertia == sum(x[2] for x in expected if x[1] == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, e[3])).encode()).hexdigest()
