import math

import numpy as np
import pytest

from kinship.llm import whitening as w


def check(rows, got, components=4):
    """Compare a result with plain arithmetic over whole numbers and numpy's eigenvectors."""
    kept = [(i, tuple(math.floor(256 * float(c)) for c in v)) for i, v in rows
            if v is not None and all(c is not None and math.isfinite(c) for c in v)]
    fit = sorted({x for _, x in kept})
    n, sums = len(fit), [sum(column) for column in zip(*fit)]
    x = np.array(fit, float) - np.array([s / n for s in sums])
    values, vectors = np.linalg.eigh(x.T @ x / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    found = {}
    for r in got:
        found.setdefault(r.component, []).append(r)
    assert set(found) == {c + 1 for c in range(min(components, len(values))) if values[c] > 1e-9 * values[0]}
    for c, result in found.items():
        e, v = values[c - 1], vectors[:, c - 1]
        want = sorted((i, sum((n * a - s) ** 2 for a, s in zip(x, sums))) for i, x in kept)
        assert sorted((r.vec_id, r.deviation) for r in result) == want
        plain = {i: (np.array(x) - np.array(sums) / n) @ v / math.sqrt(e) for i, x in kept}
        sign = np.sign(sum(plain[r.vec_id] * r.whitened for r in result))
        assert all(abs(sign * r.whitened - plain[r.vec_id]) < 1e-6 for r in result)
        assert all(r.n == n and abs(r.explained / (e / values.sum()) - 1) < 1e-9 and r.identity_error < 1e-9 for r in result)


def test_equals_plain_arithmetic(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/embeddings.parquet")
    check([(r.vec_id, r.embedding) for r in docs.collect()], w.whiten(docs).collect())


def test_odd_rows(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(a), float(3 * b), 1e6 + float(c)]) for i, (a, b, c) in enumerate(rng.standard_normal((40, 3)))]
    rows += [(100, None), (101, [1.0, None, 2.0]), (102, [math.nan, 0.0, 1.0]), (103, [0.0, math.inf, 1.0]), (104, rows[3][1])]
    schema = "vec_id long, embedding array<double>"
    table = spark.createDataFrame(rows, schema).selectExpr("*", "1 as n", "2 as component", "3 as id", "4 as x")
    check(rows, w.whiten(table).collect())
    assert w.whiten(spark.createDataFrame([], schema)).count() == 0
    assert w.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [])], schema).where("vec_id < 3")).count() == 0
    short = w.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (None, [1.0]), (3, [])], schema)).collect()
    assert len(short) == 6 and {r.n for r in short} == {3}


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1, 1, 1], [3, 3, 3, 3, 3, 3, 1], [1e6, 1, 1e-3, 1e-4, 1e-5], [2, 1, 0, 0, 0], [7]])
def test_contour_finds_known_eigenvalues(values):
    turn = np.linalg.qr(np.random.default_rng(2).standard_normal((len(values), len(values))))[0]
    matrix = turn @ np.diag(np.array(values, float)) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = w.principal_components(matrix, 4)
    want = [v for v in values[:4] if v > 0]
    assert np.allclose(found, want, rtol=1e-8, atol=1e-9 * values[0])
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-9 * values[0])
    assert np.allclose(vectors.T @ vectors, np.eye(len(want)))


def test_counts_of_eigenvalues():
    for seed in range(20):
        a = np.random.default_rng(seed).standard_normal((12, 12))
        a = a + a.T
        assert w.count_above(a, 0.5) == np.sum(np.linalg.eigvalsh(a) > 0.5)
    assert w.count_above(np.array([[0.0, 1], [1, 0]]), 0) == 1
