import numpy as np
import pytest
from pyspark.sql import functions as F

from remitlake.llm import jobs, whitening
from remitlake.llm.bidiagonal import principal
from remitlake.sources.tables import read_table


@pytest.mark.parametrize("spectrum", [
    [9.0, 7, 5, 4, 3, 2, 1, 0.5], [5.0] * 4 + [2.0] * 4, [3.0, 3, 1, 1e-3, 0, 0, 0, 0], [1.0] * 8, [0.0] * 8])
def test_singular_values_and_vectors_hold_for_equal_and_zero_values(spectrum):
    rng = np.random.default_rng(3)
    left, right = (np.linalg.qr(rng.normal(size=(8, 8)))[0] for _ in range(2))
    matrix = left @ np.diag(spectrum) @ right
    values, vectors = principal(matrix, 8)
    assert np.allclose(values, np.square(spectrum), atol=1e-13 * 81)
    assert np.allclose(vectors.T @ vectors, np.eye(vectors.shape[1]), atol=1e-12)
    assert np.allclose(matrix.T @ (matrix @ vectors), vectors * values[:vectors.shape[1]], atol=1e-12)
    assert vectors.shape[1] == sum(s > 0 for s in spectrum)


def expected(rows, components=8):
    """Plain whitening through the covariance matrix: per id and component the size of the coordinate."""
    usable = [(i, v) for i, v in rows if v and all(c is not None and np.isfinite(c) for c in v)]
    x = np.floor(1024 * np.array([v for _, v in usable], float)).astype(int) + 100_000
    n, total = len(x), x.sum(axis=0)
    e, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    order = np.argsort(-e)[:components]
    coordinates = (x - total / n) @ vectors[:, order] / np.sqrt(e[order])
    deviation = ((n * x - total) ** 2).sum(axis=1)
    return {(i, k + 1): (n, int(deviation[r]), abs(coordinates[r, k]), e[order[k]] / e.sum())
            for r, (i, _) in enumerate(usable) for k in range(len(order))}


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_whitened_vectors_equal_plain_whitening(spark, data_root, table):
    folder = f"{data_root}/{table}"
    plain = expected([(r.vec_id, r.embedding) for r in read_table(spark, folder, "embeddings").collect()])
    rows = jobs.whitened_vectors(spark, folder).collect()
    assert {(r.vec_id, r.component) for r in rows} == set(plain)
    for r in rows:
        n, deviation, size, share = plain[r.vec_id, r.component]
        assert (r.n, r.deviation) == (n, deviation)
        assert abs(r.whitened) == pytest.approx(size, abs=1e-6) and r.explained == pytest.approx(share, rel=1e-9)
        assert r.identity_error < 1e-9


def test_unusable_repeated_and_missing_vectors(spark):
    nan, schema = float("nan"), "id long, v array<double>, n int, component string, vector int"
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [3.0, 5.0]), (2, [4.0, -1.0]), (3, None), (4, []), (5, [1.0, None]),
            (6, [nan, 1.0]), (7, [float("inf"), 1.0]), (8, [1.0, 2.0, 3.0])]
    table = spark.createDataFrame([(*r, 0, "x", 1) for r in rows], schema)
    found = whitening.whiten(table, "id", "v")
    counts = {(r.id, r.component): r["count"] for r in found.groupBy("id", "component").count().collect()}
    assert counts == {(1, 1): 2, (1, 2): 2, (None, 1): 1, (None, 2): 1, (2, 1): 1, (2, 2): 1}
    assert found.select(F.max("identity_error")).first()[0] < 1e-9 and found.first().n == 4
    assert whitening.whiten(table.where("id IN (1, 3)"), "id", "v").count() == 0  # copies of one vector don't vary
    assert whitening.whiten(table.where("false"), "id", "v").count() == 0
