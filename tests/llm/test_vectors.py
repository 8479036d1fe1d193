"""Vector clusters and whitening against plain numpy on small made-up vectors."""

import hashlib
import math

import numpy as np
import pytest

from tablewise.llm.centroids import CentroidSearch, cluster_vectors
from tablewise.llm.spectrum import count_above, leading_eigenvectors
from tablewise.llm.whitening import whiten_vectors

VECTORS = "vec_id long, embedding array<float>, spans string, x int"
DRAW = np.random.default_rng(5)


def _rows(size, count=300):
    """Vectors around a few centres, with copies, and rows that can't be used."""
    centres = DRAW.normal(size=(7, size))
    made = [[float(np.float32(v)) for v in centres[i % 7] + DRAW.normal(scale=0.3, size=size)] for i in range(count)]
    made += [made[3], made[3], [0.0] * size]
    odd = [None, [], [None] + made[0][1:], [math.nan] * size, [math.inf] + made[0][1:], [1e38] * size]
    return [(i, v, "kept", i) for i, v in enumerate(made)], [(1000 + i, v, None, None) for i, v in enumerate(odd)]


def test_search_equals_comparing_all_pairs():
    for spread in (3, 50, 10_000_000):  # small numbers give many ties
        centroids, x = DRAW.integers(-spread, spread, (30, 5)), DRAW.integers(-spread, spread, (2000, 5))
        centroids[7] = centroids[3]
        pairs = ((x[:, None] - centroids) ** 2).sum(axis=2)
        found, distance = CentroidSearch(centroids).nearest(x)
        assert (found == pairs.argmin(axis=1)).all() and (distance == pairs.min(axis=1)).all()


def test_clusters_equal_plain_rounds(spark):
    good, odd = _rows(6)
    assigned, centroids = cluster_vectors(spark.createDataFrame(good + odd, VECTORS).repartition(5), clusters=9, rounds=3, size=6)
    got = {r.vec_id: (r.cluster, r.distance) for r in assigned.collect()}
    x = np.array([np.floor(256 * np.array(r[1])) for r in good]).astype(int)
    at = sorted(range(len(x)), key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:9]
    now = x[at]
    for last in (False, False, False, True):
        pairs = ((x[:, None] - now) ** 2).sum(axis=2)
        own = pairs.argmin(axis=1)
        if not last:
            now = np.array([x[own == c].sum(axis=0) // max(1, (own == c).sum()) if (own == c).any() else now[c] for c in range(9)])
    assert got == {i: (own[i], pairs[i, own[i]]) for i in range(len(x))}
    told = {r.cluster: r for r in centroids.collect()}
    assert [told[c].centroid for c in range(9)] == now.tolist()
    assert sum(r.members for r in told.values()) == len(x) and sum(r.cluster_inertia for r in told.values()) == pairs.min(axis=1).sum()


def test_few_or_no_vectors(spark):
    empty = spark.createDataFrame([], VECTORS)
    assert [d.count() for d in cluster_vectors(empty)] == [0, 0] and whiten_vectors(empty).count() == 0
    same = spark.createDataFrame([(1, [1.0, 2.0], "", 0), (1, [1.0, 2.0], "", 0), (None, [1.0, 2.0], "", 0)], VECTORS)
    assigned, centroids = cluster_vectors(same, size=2)
    assert {(r.cluster, r.distance) for r in assigned.collect()} == {(0, 0)} and centroids.count() == 3
    assert [(r.n, r.deviation, r.whitened) for r in whiten_vectors(same).collect()] == [(3, 0, [])] * 3


@pytest.mark.parametrize("values", [[9, 5, 4.999999, 1, 0], [3, 3, 3, 1, 1], [1e6, 1, 1e-3, 1e-4, 0], [0] * 5, [2]])
def test_eigenvectors(values):
    basis = np.linalg.qr(DRAW.normal(size=(len(values),) * 2))[0]
    matrix = basis @ np.diag(np.array(values, float)) @ basis.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = leading_eigenvectors(matrix, 4, floor=1e-11)
    want = [v for v in values if v > 0][:4]
    assert np.allclose(found, want, rtol=1e-6) and np.allclose(vectors.T @ vectors, np.eye(len(want)), atol=1e-9)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12 * max(1, *values))
    assert count_above(matrix, 2.5) == sum(v > 2.5 for v in values)


def test_count_with_zero_diagonal():
    assert count_above(np.array([[0.0, 2.0, 0.0], [2.0, 0.0, 0.0], [0.0, 0.0, 0.0]]), 0) == 1


def test_whitening_equals_numpy(spark):
    good, odd = _rows(6)
    longer = [(2000 + i, [*r[1], float(i % 3)], None, None) for i, r in enumerate(good[:40])]  # a space of its own
    rows = whiten_vectors(spark.createDataFrame(good + odd + longer, VECTORS).repartition(5), components=4).collect()
    for own in (good, longer):
        got = {r.vec_id: r for r in rows if r.vec_id in {g[0] for g in own}}
        x = np.array([np.floor(64 * np.array(r[1])) for r in own])
        away = x - x.mean(axis=0)
        values, vectors = np.linalg.eigh(away.T @ away / len(x))
        want = away @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
        white = np.array([got[r[0]].whitened for r in own])
        assert np.allclose(np.abs(white), np.abs(want), atol=1e-8)
        assert np.allclose(white.T @ white / len(x), np.eye(4), atol=1e-9)
        sums = [int(s) for s in x.sum(axis=0)]
        for r, whole in zip(own, x.astype(int).tolist()):
            assert got[r[0]].deviation == sum((len(x) * v - s) ** 2 for v, s in zip(whole, sums)) and got[r[0]].n == len(x)
            assert np.allclose(got[r[0]].explained, values[::-1][:4] / values.sum()) and got[r[0]].identity_error < 1e-9
    assert len(rows) == len(good) + len(longer) + 1  # the empty vector, with nothing to project


def test_huge_components_stay_exact(spark):
    rows = [(i, [float(v), 1.0], "", 0) for i, v in enumerate([2**40, 2**40 + 2**20, 5])]
    got = {r.vec_id: r for r in whiten_vectors(spark.createDataFrame(rows, VECTORS), components=1).collect()}
    x = [64 * int(np.float32(r[1][0])) for r in rows]
    want = [(3 * v - sum(x)) ** 2 for v in x]
    assert [got[i].deviation for i in range(3)] == [w if w < 2**63 else None for w in want]
