"""Neighbours found through the forest against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from riparo.llm import forest

SCHEMA = "vec_id long, embedding array<float>, code string"


def _best(rows, k=20):
    """(query_id, rank) -> (vec_id, score) by comparing all pairs."""
    ids, x = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], float)
    out = {}
    for i in np.flatnonzero(ids % 20 == 0):
        score = x @ x[i]
        order = [j for j in np.lexsort((ids, -score)) if ids[j] != ids[i]][:k]
        out |= {(ids[i], n + 1): (ids[j], score[j]) for n, j in enumerate(order)}
    return out


def _recall(got, want):
    found = {(r.query_id, r.vec_id) for r in got}
    return np.mean([(q, v) in found for (q, _), (v, _) in want.items()])


def _ask(spark, rows, name="double"):
    table = spark.createDataFrame(rows, f"vec_id long, v array<{name}>")
    return forest.forest_neighbours(table.withColumn("asks", F.col("vec_id") % 20 == 0))


def test_recall_on_embeddings(spark, root):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{root}/embeddings.parquet").collect()]
    want = _best(rows)
    got = forest.close_embeddings(spark, root).collect()
    assert len(got) == len(want) and _recall(got, want) >= 0.9
    score = {i: np.array(v, float) for i, v in rows}
    assert all(abs(r.score - score[r.query_id] @ score[r.vec_id]) < 1e-12 for r in got)


def test_segments_lengths_and_copies(spark, monkeypatch):
    """Many segments, vectors of unequal length, a third of them equal or nearly so."""
    monkeypatch.setattr(forest, "SEGMENT", 150)
    rng = np.random.default_rng(2)
    x = rng.normal(size=(1500, 12)) * rng.uniform(0.2, 3, size=(1500, 1))
    x[::6] = x[0]
    x[3::6] = x[3] + rng.normal(size=(250, 12)) * 1e-5
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    want, got = _best(rows), _ask(spark, rows).collect()
    assert len(got) == len(want) and _recall(got, want) >= 0.9
    copies = [r for r in got if r.query_id == 60 and abs(r.score - x[0] @ x[0]) < 1e-9]
    assert [r.vec_id for r in sorted(copies, key=lambda r: r.rank)] == [i * 6 for i in range(len(copies))]


def test_odd_rows(spark, tmp_path):
    nan = float("nan")
    rows = [
        (0, [1.0, 0.0], "x"), (0, [1.0, 0.0], "x"), (1, [2.0, 0.0], "x"), (1, [0.0, 5.0], None), (2, [1.0], "x"),
        (20, None, "x"), (40, [0.0, 0.0], "x"), (60, [nan, 1.0], "x"), (80, [None, 1.0], "x"), (None, [1.0, 1.0], "x"), (100, [], "x"),
    ]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = forest.close_embeddings(spark, str(tmp_path)).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2.0), (0, 2, 2, 1.0)]


def test_no_queries_and_no_rows(spark):
    assert _ask(spark, []).count() == 0
    assert _ask(spark, [(1, [1.0, 2.0])]).count() == 0
    assert _ask(spark, [(20, [1.0, 2.0])]).count() == 0
