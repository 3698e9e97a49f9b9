"""Whitened embeddings against a dense eigendecomposition, and the bidiagonal solver against numpy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from riparo.llm import whitening
from riparo.llm.bidiagonal import right_vectors

SCHEMA = "vec_id long, embedding array<float>, whitened string"


def _expected(vectors):
    """Exact distances and eigenpairs of the covariance, straight from the definition."""
    x = np.floor(1024 * np.array(vectors, float)).astype(int) + 100_000
    n, s = len(x), x.sum(axis=0)
    centred = (n * x - s) / n
    e, v = np.linalg.eigh(centred.T @ centred / n)
    return ((n * x - s) ** 2).sum(axis=1), centred, e[::-1], v[:, ::-1]


def test_matches_dense_solution(spark, root):
    rows = spark.read.parquet(f"{root}/embeddings.parquet").collect()
    far, centred, e, v = _expected([r.embedding for r in rows])
    at = {r.vec_id: i for i, r in enumerate(rows)}
    got = whitening.whitened_embeddings(spark, root).toPandas()
    assert len(got) == 8 * len(rows) and got.identity_error.max() < 1e-9
    w = np.zeros((len(rows), 8))
    for r in got.itertuples():
        i = at[r.vec_id]
        w[i, r.component - 1] = r.whitened
        assert r.deviation == far[i] and r.n == len(rows)
        assert abs(r.explained / (e[r.component - 1] / e.sum()) - 1) < 1e-9
    want = centred @ v[:, :8] / np.sqrt(e[:8])
    want *= np.sign((w * want).sum(axis=0))
    assert np.abs(w - want).max() < 1e-7
    assert np.abs(w.T @ w / len(w) - np.eye(8)).max() < 1e-9


def test_odd_rows(spark, tmp_path):
    nan, far = float("nan"), float("inf")
    rows = [
        (1, [1.0, 0.0, 0.0], "a"), (1, [0.0, 2.0, 0.0], "a"), (None, [0.0, 0.0, 0.0], None), (4, None, "a"),
        (5, [nan, 1.0, 1.0], "a"), (6, [far, 1.0, 1.0], "a"), (7, [None, 1.0, 1.0], "a"), (8, [1.0], "short"),
    ]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = whitening.whitened_embeddings(spark, str(tmp_path)).collect()
    assert sorted((r.vec_id or 0, r.component) for r in got) == sorted([(i, c) for i in (0, 1, 1, 8) for c in (1, 2)])
    assert {r.n for r in got} == {4}


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0], "")] * 3, [(1, [], "")]])
def test_vectors_that_do_not_vary_give_no_rows(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA).select("vec_id", F.col("embedding").alias("v"))
    assert whitening.whiten(table).count() == 0


def test_merged_summaries_equal_one_pass(spark):
    x = np.random.default_rng(5).normal(size=(300, 6)) + [0, 1e6, 0, 0, 0, 0]
    table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(x)], "vec_id long, v array<double>")
    n, sums, r = whitening.summarise(table.repartition(70), 6)
    centred = _expected(x)[1]
    assert n == 300 and np.allclose(r.T @ r, centred.T @ centred, rtol=1e-12, atol=1e-6)


def test_large_entries_stay_exact(spark):
    x = [[2.0**41, 0.0], [-(2.0**41), 1.0], [0.0, 3.0]]
    table = spark.createDataFrame(list(enumerate(x)), "vec_id long, v array<double>")
    got = {(r.vec_id, r.component): r.deviation for r in whitening.whiten(table).collect()}
    assert got[0, 1] is None and got[2, 1] == (3 * 3072 - 4096) ** 2


@pytest.mark.parametrize("shape", [(40, 12), (12, 12)])
def test_solver_finds_small_and_equal_values(shape):
    rng = np.random.default_rng(3)
    graded = np.linalg.qr(rng.normal(size=shape) * np.logspace(0, -9, 12), mode="r")
    values, v = right_vectors(graded, 12)
    assert np.allclose(np.sqrt(values), np.linalg.svd(graded, compute_uv=False), rtol=1e-6)
    turned = np.linalg.qr(rng.normal(size=(12, 12)))[0] * np.repeat([3.0, 1.0], 6)[:, None]
    values, v = right_vectors(turned, 12)
    assert np.allclose(v.T @ v, np.eye(12), atol=1e-9) and np.allclose(turned.T @ turned @ v, v * values, atol=1e-9)
