"""Clusters of invented vectors against plain rounds over all of them."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from pretlake.llm.centroid_clusters import _Outline, cluster_vectors

VECTORS = "vec_id long, embedding array<float>"


def expected(rows: list[tuple[int, list[float]]], clusters: int, rounds: int) -> list[tuple[int, int, int]]:
    ordered = sorted(rows, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())
    whole = [(i, [int(np.floor(64 * float(np.float32(x)))) for x in own]) for i, own in rows]
    centroids = [[int(np.floor(64 * float(np.float32(x)))) for x in own] for _, own in ordered[:clusters]]

    def nearest(own):
        return min((sum((x - y) ** 2 for x, y in zip(own, c, strict=True)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        groups = [[] for _ in centroids]
        for _, own in whole:
            groups[nearest(own)[1]].append(own)
        centroids = [[sum(x) // len(g) for x in zip(*g, strict=True)] if g else c for g, c in zip(groups, centroids, strict=True)]
    return sorted((i, nearest(own)[1], nearest(own)[0]) for i, own in whole)


@pytest.mark.parametrize(("spread", "n"), [(0.05, 400), (1.0, 300), (0.0, 60), (0.3, 5)])
def test_against_plain_rounds(documents, spread, n):
    rng = random.Random(n)
    middles = [[rng.uniform(-1, 1) for _ in range(6)] for _ in range(5)]
    rows = [(i, [x + rng.gauss(0, spread) for x in rng.choice(middles)]) for i in range(n)]
    found, centroids = cluster_vectors(documents(rows, VECTORS), clusters=7, rounds=4, dimensions=6)
    assert sorted(map(tuple, found.collect())) == expected(rows, 7, 4)
    assert len(centroids) == min(7, n)


def test_outline_keeps_the_nearest_and_rules_out_others():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-60, 60, (8, 12))
    vectors = centroids[rng.integers(0, 8, 500)] + rng.integers(-6, 7, (500, 12))
    outline = _Outline(np.quantile(vectors, np.arange(1, 32) / 32, axis=0).astype(int).T, vectors.min(axis=0), vectors.max(axis=0))
    candidates = outline.candidates(outline.cells(vectors), (vectors**2).sum(axis=1), centroids)
    nearest = ((vectors[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert candidates[np.arange(500), nearest].all()
    assert (candidates.sum(axis=1) == 1).mean() > 0.9


def test_odd_rows(documents):
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, None), (3, []), (4, [1.0, None]), (5, [1.0, float("nan")]), (6, [float("inf"), 0.0]), (7, [1.0, 2.0, 3.0]), (None, [9.0, 9.0])]
    found, _ = cluster_vectors(documents([(*r, "x") for r in rows], VECTORS + ", cluster string"), clusters=3, dimensions=2)
    assert sorted((r.vec_id or 0, r.distance) for r in found.collect()) == [(0, 0), (1, 0), (1, 0)]
    empty, centroids = cluster_vectors(documents([], VECTORS))
    assert empty.collect() == [] and len(centroids) == 0


def test_components_too_large_for_exact_distances(documents):
    with pytest.raises(ValueError, match="above"):
        cluster_vectors(documents([(1, [1e30, 0.0])], VECTORS), dimensions=2)
