"""Vector links against all pairs, on vectors made up for the test."""

import numpy as np
import pytest

from tests.llm.texts import by_id
from tillroll.llm import near_vectors as V

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute(rows, cosine=0.98):
    """n_links, component_id and kept of each vec_id, from all pairs."""
    ids, vectors, labels = zip(*rows)
    x = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (x @ x.T >= cosine) & (np.array(labels)[:, None] == np.array(labels))
    np.fill_diagonal(near, False)
    least = np.array(ids)
    while True:
        now = np.minimum(least, np.where(near, least, 1 << 60).min(axis=1))
        if (now == least).all():
            return {i: (int(n), int(c), i == c) for i, n, c in zip(ids, near.sum(axis=1), least)}
        least = now


def crowd(seed, groups, size, spread):
    """Groups of vectors around random directions, some of them equal, under two labels."""
    rng = np.random.default_rng(seed)
    rows = []
    for _ in range(groups):
        centre = rng.normal(size=64)
        for k in range(rng.integers(1, size)):
            x = centre + rng.normal(size=64) * rng.uniform(0, spread) * (k % 5 > 0)
            rows.append((x * rng.choice([1.0, 4.0])).tolist())
    order = rng.permutation(len(rows)).tolist()
    return [(i, rows[k], int(k % 7 == 0)) for i, k in enumerate(order)]


@pytest.mark.parametrize("part", [5, 2048])
def test_links_are_those_of_all_pairs(spark, monkeypatch, part):
    monkeypatch.setattr(V, "PART", part)
    rows = crowd(1, 60, 30, 0.13)
    found = by_id(V.near_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3))
                  .withColumnRenamed("vec_id", "doc_id"),
                  "n_links", "component_id", "kept")
    expected = brute(rows)
    links = sum(n for n, _, _ in expected.values())
    assert links > 1_000
    assert all(found[i][0] <= expected[i][0] for i in expected)
    assert sum(n for n, _, _ in found.values()) >= 0.995 * links
    assert np.mean([found[i][1:] == expected[i][1:] for i in expected]) > 0.99


def test_recall_at_the_threshold():
    rng = np.random.default_rng(3)
    a, b = rng.normal(size=(2, 4_000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b = 0.98 * a + np.sqrt(1 - 0.98 ** 2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    x, y = V.buckets(a), V.buckets(b)
    assert (x[:, :, None] == y[:, None, :]).any(axis=(1, 2)).mean() > 0.995


def test_odd_vectors(spark):
    one = [1.0, 2.0, 3.0]
    rows = [(1, one, 1), (2, [2.0, 4.0, 6.0], 1), (3, one, 2), (4, one, None), (5, None, 1), (6, [], 1),
            (7, [0.0, 0.0, 0.0], 1), (8, [1.0, None, 3.0], 1), (9, [1.0, float("nan"), 3.0], 1),
            (10, [1.0, float("inf"), 3.0], 1), (11, [1.0, 2.0, 3.0, 0.0], 1), (12, [1e300, 2e300, 3e300], 1),
            (13, [-1.0, -2.0, -3.0], 1), (14, [5.0], 1), (15, [7.0], 1), (5, None, 1), (None, one, 1)]
    vectors = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' same", "'x' bucket", "1 copies")
    found = V.near_vectors(vectors)
    linked = {1: (2, 1), 2: (2, 1), 12: (2, 1), 14: (1, 14), 15: (1, 14)}
    assert found.count() == 16
    assert by_id(found.withColumnRenamed("vec_id", "doc_id"), "n_links", "component_id") == {
        i: linked.get(i, (0, i)) for i in range(1, 16)}
    assert V.near_vectors(vectors.where("false")).collect() == []


def test_repeated_rows_are_vectors_of_their_own(spark):
    rows = [(1, [1.0, 2.0], 1), (1, [1.0, 2.0], 1), (2, [1.0, 2.01], 1)]
    found = V.near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found)) == [(1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False)]


@pytest.mark.parametrize("size", [2, 4, 8, 16, 64, 512])
def test_fast_transform_equals_the_matrix(size):
    matrix = np.array([[(-1) ** (i & j).bit_count() for i in range(size)] for j in range(size)]) / np.sqrt(size)
    x = np.random.default_rng(size).normal(size=(5, size))
    assert np.allclose(V.hadamard(x), x @ matrix)
