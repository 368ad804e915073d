"""Vectors around centroids, against plain Python on made-up vectors."""

import hashlib
import math
import random

import numpy as np
import pytest

from tessera.llm.centroids import cluster_vectors, loosening


def brute_force(rows, size, clusters, rounds):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())
    centres = [v for _, v in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centres))

    for _ in range(rounds):
        groups = [[] for _ in centres]
        for _, v in kept:
            groups[nearest(v)[1]].append(v)
        centres = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centres)]
    out = {i: (nearest(v)[1], nearest(v)[0]) for i, v in kept}
    return {i: (c, d, centres[c], sum(e for f, e in out.values() if f == c), sum(e for _, e in out.values()))
            for i, (c, d) in out.items()}


def found(df):
    return {r.vec_id: (r.cluster, r.distance, r.centroid, r.cluster_inertia, r.inertia) for r in df.collect()}


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_equals_plain_rounds(spark, spread):
    rng = random.Random(5)
    hubs = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(7)]
    rows = [(i, [x + rng.gauss(0, spread) for x in rng.choice(hubs)]) for i in range(400)]
    rows += [(400 + i, rows[3][1]) for i in range(150)]  # one vector many times
    rows += [(600, None), (601, []), (602, [1.0] * 5), (603, [1.0] * 5 + [None]), (604, [float("nan")] * 6),
             (605, [1.0] * 5 + [float("inf")]), (606, [0.0] * 6), (607, [-0.0001] * 6)]
    table = spark.createDataFrame([(i, v, "x", i) for i, v in rows],
                                  "vec_id long, embedding array<double>, cluster string, id long").repartition(5)
    assert found(cluster_vectors(table, size=6, clusters=5, rounds=10)) == brute_force(rows, 6, 5, 10)


def test_few_vectors(spark):
    table = spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 1.0]), (None, [3.0, 1.0])], "vec_id long, embedding array<float>")
    got = cluster_vectors(table, size=2)
    assert sorted((r.vec_id or 0, r.distance) for r in got.collect()) == [(0, 0), (1, 0), (2, 0)]
    assert cluster_vectors(table.filter("vec_id > 2"), size=2).count() == 0


def test_a_moved_centroid_comes_no_nearer_than_its_bound():
    rng = np.random.default_rng(3)
    less = 0
    for _ in range(300):
        sphere, before, after = rng.normal(size=(3, 4)) * [[1], [4], [4]]
        radius = rng.uniform(0, 2)
        points = rng.normal(size=(2000, 4))
        points = sphere + radius * points / np.linalg.norm(points, axis=1, keepdims=True)
        nearer = np.linalg.norm(points - before, axis=1) - np.linalg.norm(points - after, axis=1)
        bound = loosening(sphere, radius, before, after)
        assert nearer.max() <= bound + 1e-9
        less += bound < 0.9 * np.linalg.norm(after - before)
    assert less > 100
