"""Whitening against numpy's own eigenvalues, and on awkward vectors."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm import queries, whitening

SCHEMA = "vec_id long, embedding array<float>, x int, found string, whitened int"


def vectors(seed, n, spread=(0.9, 0.5, 0.3, 0.2, 0.1, 0.05)):
    draw = np.random.default_rng(seed)
    turn, _ = np.linalg.qr(draw.normal(size=(len(spread), len(spread))))
    return (draw.normal(size=(n, len(spread))) * spread @ turn).astype(np.float32)


def test_equals_floating_point_eigenvectors(spark):
    rows = vectors(1, 400)
    df = spark.createDataFrame([(k, v.tolist(), k, "f", 1) for k, v in enumerate(rows)]
                               + [(900 + k, rows[0].tolist(), k, "f", 1) for k in range(200)], SCHEMA)
    fitted = whitening.distinct_vectors(df)
    model = whitening.fit(fitted)
    x = np.unique(np.floor(256 * rows.astype(float)), axis=0)
    values, parts = np.linalg.eigh(np.cov(x.T, bias=True))
    assert model.n == len(x) and np.allclose(model.variances, values[::-1][:4], rtol=1e-12)
    assert np.allclose(abs((model.components * parts.T[::-1][:4]).sum(axis=1)), 1, atol=1e-12)
    assert math.isclose(model.trace, values.sum(), rel_tol=1e-12)
    assert whitening.identity_error(fitted, model) < 1e-9
    got = whitening.whiten(df, model)
    assert got.columns == ["vec_id", "embedding", "x", "found", "deviation", "whitened"]
    got = got.collect()
    assert len(got) == 600
    sums = x.sum(axis=0)
    for r in got[::50]:
        own = np.floor(256 * np.array(r.embedding, dtype=float))
        assert r.deviation == int(((len(x) * own - sums) ** 2).sum())
        assert np.allclose(r.whitened, model.components @ (own - sums / len(x)) / np.sqrt(model.variances))


def test_polynomial_and_roots_are_exact(spark):
    draw = random.Random(2)
    # Equal and close eigenvalues, and a singular matrix.
    for values in ([9, 9, 9, 4, 0], [10**12, 10**12 - 1, 3, 2, 1], [draw.randint(1, 10**9) for _ in range(8)]):
        found = whitening.characteristic_polynomial(spark, np.diag(np.array(values, dtype=object)))
        want = [1]
        for v in values:
            want = [b - v * a for a, b in zip(want + [0], [0] + want)]
        assert found == want
        for rank, value in enumerate(sorted(filter(None, values), reverse=True), 1):
            top, shift = whitening.root(found, rank)
            assert 0 <= top - (value << shift) <= (value << shift) >> whitening.BITS - 1


def test_equal_variances_have_different_components(spark):
    rows = [(k, [s * 0.5 if i == k // 2 else 0.0 for i in range(5)]) for k, s in enumerate([1, -1] * 5)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    fitted = whitening.distinct_vectors(df)
    model = whitening.fit(fitted)
    assert np.allclose(model.components @ model.components.T, np.eye(4), atol=1e-14)
    assert whitening.identity_error(fitted, model) < 1e-12


def test_odd_vectors(spark):
    sound = [[0.1, 0.2], [0.3, -0.2], [0.3, -0.2], [-0.0, 0.0]]
    odd = [None, [None, 1.0], [float("nan"), 1.0], [float("inf"), 1.0]]
    df = spark.createDataFrame([(None, v, None, None, None) for v in sound + odd], SCHEMA)
    fitted = whitening.distinct_vectors(df)
    model = whitening.fit(fitted)
    assert model.n == 3 and len(model.variances) == 2
    assert whitening.whiten(df, model).count() == 4
    for few in (df.limit(0), df.limit(1)):
        fitted = whitening.distinct_vectors(few)
        model = whitening.fit(fitted)
        assert model.variances == [] and whitening.identity_error(fitted, model) == 0
        assert [r.whitened for r in whitening.whiten(few, model).collect()] == [[]] * model.n
    mixed = spark.createDataFrame([([0.1],), ([0.1, 0.2],)], "embedding array<float>")
    with pytest.raises(ValueError, match="different lengths"):
        whitening.fit(whitening.distinct_vectors(mixed))


def test_large_entries_stay_exact(spark):
    rows = [(k, [float(k << 30), float((5 - k) << 31), 1.5]) for k in range(5)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    fitted = whitening.distinct_vectors(df)
    whole = whitening.scatter(fitted, 3)
    x = [[1] + [math.floor(256 * c) for c in v] for _, v in rows]
    assert [[sum(r[i] * r[j] for r in x) for j in range(4)] for i in range(4)] == whole.tolist()


def test_query_columns(spark, sf0001):
    got = queries.whitened_vectors(spark, sf0001)
    assert got.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    table = spark.read.parquet(f"{sf0001}/embeddings.parquet")
    assert got.count() == 4 * table.count()
    assert got.agg(F.max("identity_error")).first()[0] < 1e-9
