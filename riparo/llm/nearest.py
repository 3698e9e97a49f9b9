"""Exact largest inner products, skipping vectors that cannot reach the top."""

from __future__ import annotations

from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riparo.session import prepare

QUERY_BLOCK = 4096
LEADING = 16


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column, padded with zeros to ``width``."""
    lengths = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = flat
    return out


def _rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """Singular directions of all vectors, strongest first, from a summed Gram matrix."""

    def gram(batches):
        total = np.zeros((width, width))
        for b in batches:
            x = _matrix(b.column("v"), width)
            total += x.T @ x
        yield pa.RecordBatch.from_pydict({"i": np.arange(width), "row": list(total)})

    parts = vectors.select("v").mapInArrow(gram, "i long, row array<double>")
    sums = (
        parts.select("i", F.posexplode("row").alias("j", "x")).groupBy("i", "j").agg(F.sum("x").alias("x"))
    )
    total = np.zeros((width, width))
    for r in sums.collect():
        total[r.i, r.j] = r.x
    return np.linalg.eigh(total)[1][:, ::-1]


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` largest inner products of each query with all other vectors.

    Both sides hold ``vec_id`` and ``v`` (array<double> of whole numbers, no
    nulls).  Ties go to the smaller vec_id.  Queries are taken in blocks of
    fixed size, each compared with all vectors; vectors come by falling length,
    so that a task stops once no remaining one is long enough.
    """
    schema = "query_id long, vec_id long, score long"
    width = vectors.agg(F.max(F.size("v"))).first()[0] or 0
    out = vectors.sparkSession.createDataFrame([], schema)
    if not width:
        return out.select("query_id", F.lit(1).alias("rank"), "vec_id", "score")
    turn = _rotation(vectors, width)
    norm = F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)
    ranked = vectors.select("vec_id", "v", norm.alias("norm")).sortWithinPartitions(F.desc("norm"))
    rows = queries.select("vec_id", "v").toLocalIterator()
    while block := list(islice(rows, QUERY_BLOCK)):
        ids = np.array([r.vec_id for r in block])
        q = np.zeros((len(block), width))
        for i, r in enumerate(block):
            q[i, : len(r.v)] = r.v
        shared = vectors.sparkSession.sparkContext.broadcast((ids, q, q @ turn))
        out = out.union(ranked.mapInArrow(_search(shared, turn, width, k), schema))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        out.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _search(shared, turn: np.ndarray, width: int, k: int):
    def search(batches):
        ids, q, turned = shared.value
        length = np.linalg.norm(q, axis=1)
        rest = np.linalg.norm(turned[:, LEADING:], axis=1)
        best = np.full((len(ids), k), -np.inf)
        who = np.full((len(ids), k), np.iinfo(np.int64).max)
        for b in batches:
            all_x, all_id = _matrix(b.column("v"), width), b.column("vec_id").to_numpy()
            for at in range(0, len(all_x), 512):
                x, vec = all_x[at : at + 512], all_id[at : at + 512]
                longest = np.linalg.norm(x[0])
                live = np.flatnonzero(length * longest + 1e-6 * (1 + length * longest) >= best[:, -1])
                if not len(live):
                    break
                xt = x @ turn
                bound = turned[live, :LEADING] @ xt[:, :LEADING].T
                bound += np.outer(rest[live], np.linalg.norm(xt[:, LEADING:], axis=1))
                # The margin covers rounding of the rotated sums.
                may = bound + 1e-6 * (1 + length[live] * longest)[:, None] >= best[live, -1:]
                for i in np.flatnonzero(may.any(axis=1)):
                    n, pick = live[i], may[i] & (vec != ids[live[i]])
                    score = np.concatenate((best[n], x[pick] @ q[n]))
                    names = np.concatenate((who[n], vec[pick]))
                    top = np.lexsort((names, -score))[:k]
                    best[n], who[n] = score[top], names[top]
        n, j = np.nonzero(np.isfinite(best))
        yield pa.RecordBatch.from_pydict(
            {"query_id": ids[n], "vec_id": who[n, j], "score": best[n, j].astype(np.int64)}
        )

    return search


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Twenty largest products for each embedding whose id is divisible by twenty."""
    prepare(spark)
    x = F.col("embedding")
    whole = F.transform(x, lambda c: F.floor(c.cast("double") * 64).cast("double"))
    sound = F.forall(
        x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
    )
    vectors = (
        spark.read.parquet(f"{root}/embeddings.parquet")
        .where(x.isNotNull() & sound & F.col("vec_id").isNotNull())
        .select("vec_id", whole.alias("v"))
    )
    return top_products(vectors, vectors.where("vec_id % 20 = 0"))
