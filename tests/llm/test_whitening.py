"""Whitening against NumPy and exact fractions, on vectors made up for the tests."""

import math
from fractions import Fraction

import numpy as np
import pytest

from edgeline.llm.whitening import covariances, whitened, whitened_embeddings

SCHEMA = "vec_id long, embedding array<float>, component string"


def expected(vectors):
    """n, sums, and covariance matrix of the distinct whole vectors, exact until the last division."""
    fit = sorted({tuple(math.floor(256 * float(c)) for c in v) for v in vectors})
    n, sums = len(fit), [sum(c) for c in zip(*fit)]
    centred = [[n * c - s for c, s in zip(x, sums)] for x in fit]
    pair = lambda i, j: float(Fraction(sum(c[i] * c[j] for c in centred), n**3))
    return n, sums, np.array([[pair(i, j) for j in range(len(sums))] for i in range(len(sums))])


def check(rows, vectors):
    """``vectors``: the usable ones by id."""
    n, sums, matrix = expected(vectors.values())
    values, directions = np.linalg.eigh(matrix)
    signs = {}
    assert len(rows) == len(vectors) * min(4, len(sums))
    for r in rows:
        x = np.array([math.floor(256 * float(c)) for c in vectors[r.vec_id]])
        assert r.n == n and r.deviation == sum((n * int(c) - s) ** 2 for c, s in zip(x, sums))
        value, direction = values[-r.component], directions[:, -r.component]
        want = (x - np.array(sums) / n) @ direction / np.sqrt(value)
        sign = signs.setdefault(r.component, 1 if want * r.whitened >= 0 else -1) if abs(want) > 1e-3 else signs.get(r.component, np.sign(want * r.whitened) or 1)
        assert r.whitened == pytest.approx(sign * want, abs=1e-7)
        assert r.explained == pytest.approx(value / np.trace(matrix), rel=1e-9) and r.identity_error < 1e-9


def test_matches_exact_fractions(spark):
    pick = np.random.default_rng(3)
    mixing = pick.normal(size=(7, 7))
    vectors = {i: np.float32(v) for i, v in enumerate(pick.normal(size=(60, 7)) @ mixing + 3)}
    vectors |= {100 + i: vectors[0] for i in range(40)}  # one vector has 41 of 100 rows
    odd = [(900, None, "c"), (901, [1.0, None] + [0.0] * 5, "c"), (902, [float("nan")] * 7, "c"), (903, [float("-inf")] * 7, None)]
    rows = [(i, v.tolist(), "clash") for i, v in vectors.items()]
    check(whitened(spark.createDataFrame(rows + odd, SCHEMA)).collect(), vectors)


def test_large_entries_stay_exact(spark):
    rows = [[3 * 10**9 + i * i, -(10**9) * i] for i in range(30)]
    n, sums, matrix = covariances(spark.createDataFrame([(r,) for r in rows], "x array<bigint>"), 2)
    centred = [[n * c - s for c, s in zip(x, sums)] for x in rows]
    want = [[float(Fraction(sum(c[i] * c[j] for c in centred), n**3)) for j in (0, 1)] for i in (0, 1)]
    assert (n, sums) == (30, [sum(c) for c in zip(*rows)]) and matrix.tolist() == want


def test_vectors_that_hardly_vary(spark):
    rows = [(1, [1.0, 2.0, 3.0], ""), (None, [1.0, 2.0], ""), (3, [], ""), (3, [], "")]
    got = {(r.vec_id, r.component): r for r in whitened(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == 9 and got[3, 1].n == 3 and got[3, 3].whitened is None and got[3, 3].explained == 0
    same = whitened(spark.createDataFrame(rows[:1], SCHEMA)).collect()
    assert [(r.deviation, r.whitened, r.explained, r.identity_error) for r in same] == [(0, None, None, None)] * 3
    for none in (rows[:0], rows[2:], [(1, None, "")]):
        assert whitened(spark.createDataFrame(none, SCHEMA)).count() == 0


def test_query(spark, sf001):
    table = spark.read.parquet(f"{sf001}/embeddings.parquet").collect()
    check(whitened_embeddings(spark, sf001).collect(), {r.vec_id: r.embedding for r in table if r.embedding is not None})
