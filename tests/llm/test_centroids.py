from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from quarry.llm.centroids import Centroids, cluster


def test_search_finds_the_same_centroid_as_comparing_with_all():
    rng = np.random.default_rng(4)
    points = np.concatenate([rng.integers(-60, 60, (40, 5)), rng.integers(-1, 2, (25, 5)), np.zeros((3, 5), int)])
    vectors = np.concatenate([points, rng.integers(-80, 80, (3000, 5)), rng.integers(-2, 3, (500, 5))])
    label, distance = Centroids(points).nearest(vectors)
    full = ((vectors[:, None] - points[None]) ** 2).sum(axis=2)
    assert (label == full.argmin(axis=1)).all()  # argmin takes the smaller number of equals
    assert (distance == full.min(axis=1)).all()


def plain_clusters(vectors: list[tuple], clusters: int, rounds: int) -> dict:
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in vectors
             if v and len(v) == 3 and all(x is not None and math.isfinite(x) for x in v)}
    centres = [whole[i] for i in sorted(whole, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centres))

    for _ in range(rounds):
        groups: dict[int, list] = {}
        for v in whole.values():
            groups.setdefault(nearest(v)[1], []).append(v)
        for n, members in groups.items():
            centres[n] = [sum(column) // len(members) for column in zip(*members)]
    found = {i: nearest(v) for i, v in whole.items()}
    inertia = [sum(d for d, n in found.values() if n == c) for c in range(len(centres))]
    return {i: (n, d, inertia[n], sum(inertia), centres[n]) for i, (d, n) in found.items()}


def test_clusters_equal_a_plain_computation_and_leave_out_unusable_vectors(spark):
    rng = np.random.default_rng(9)
    vectors = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(200, 3)))] + [(i, [0.25, -0.5, 0.125]) for i in range(200, 300)]
    vectors += [(900, None), (901, []), (902, [1.0, 2.0]), (903, [1.0, None, 2.0]), (904, [1.0, float("nan"), 2.0]), (905, [float("inf")] * 3)]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    found = {r[0]: tuple(r)[1:] for r in cluster(table, clusters=6, rounds=4, size=3).collect()}
    assert found == plain_clusters(vectors, 6, 4)
    assert {r["cluster"] for r in cluster(table.where("vec_id < 3"), clusters=6, rounds=2, size=3).collect()} == {0, 1, 2}
    assert cluster(table.where("vec_id >= 900"), size=3).count() == 0


def test_components_without_an_exact_distance_raise(spark):
    table = spark.createDataFrame([(1, [1e9, 0.0])], "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="no exact 64-bit distance"):
        cluster(table, size=2).collect()
