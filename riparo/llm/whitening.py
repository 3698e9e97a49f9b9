"""Whitening of embeddings: projections on the strongest directions, scaled to unit variance."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riparo.llm.bidiagonal import right_vectors
from riparo.llm.vectors import matrix, sound
from riparo.session import prepare

COMPONENTS = 8
SCALE, OFFSET = 1024, 100_000
# Rows reduced at once, and summaries that one task merges.
BLOCK = 4096
FAN_IN = 32
# From here on, a scaled entry in double precision need not be a whole number.
LARGEST = 2.0**52 / SCALE

Summary = tuple[int, np.ndarray, np.ndarray]


def whole(column: pa.Array, width: int) -> np.ndarray:
    """Vectors on a grid of whole numbers; missing trailing entries count as zero."""
    return np.floor(SCALE * matrix(column, width)).astype(np.int64) + OFFSET


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """n * x - sums without rounding: as 64-bit numbers if all fit, else as Python ones."""
    largest = max(n * max(int(np.abs(x).max()), 1), max(abs(int(s)) for s in sums))
    kind = np.int64 if largest < 2**62 else object
    return x.astype(kind) * n - sums.astype(kind)


def _summary(x: np.ndarray) -> Summary:
    """Rows, exact sums, and the triangular factor of the centred rows."""
    n, sums = len(x), x.astype(object).sum(axis=0) if np.abs(x).max() > 2**40 else x.sum(axis=0).astype(object)
    return n, sums, np.linalg.qr((_centred(x, n, sums) / n).astype(float), mode="r")


def _merge(one: Summary, two: Summary) -> Summary:
    """Summary of two sets of rows: the factors stacked, with one row for the distance of the means."""
    (n, s, r), (m, t, q) = one, two
    apart = ((s * m - t * n) / (n * m)).astype(float) * np.sqrt(n * m / (n + m))
    return n + m, s + t, np.linalg.qr(np.vstack([r, q, apart]), mode="r")


def _packed(parts: Iterable[Summary]) -> Iterator[pa.RecordBatch]:
    merged = None
    for part in parts:
        merged = _merge(merged, part) if merged else part
    if merged:
        n, sums, r = merged
        yield pa.RecordBatch.from_pydict({"n": [n], "sums": [[str(s) for s in sums]], "factor": [r.ravel()]})


def _unpacked(row: dict) -> Summary:
    sums = np.array([int(s) for s in row["sums"]], object)
    return row["n"], sums, np.reshape(row["factor"], (-1, len(sums)))


def summarise(vectors: DataFrame, width: int) -> Summary | None:
    """Count, sums and triangular factor of all rows of ``v``, centred; None without rows.

    Tasks reduce blocks of rows by QR, and further tasks merge their summaries,
    so that the last few, each no larger than ``width`` squared, reach the caller.
    """

    def reduce_rows(batches):
        blocks = (b.slice(at, BLOCK) for b in batches for at in range(0, b.num_rows, BLOCK))
        yield from _packed(_summary(whole(b.column("v"), width)) for b in blocks)

    def merge_rows(batches):
        yield from _packed(_unpacked(row) for b in batches for row in b.to_pylist())

    schema = "n long, sums array<string>, factor array<double>"
    parts = vectors.select("v").mapInArrow(reduce_rows, schema)
    tasks = vectors.rdd.getNumPartitions()
    while tasks > FAN_IN:
        tasks = -(-tasks // FAN_IN)
        parts = parts.repartition(tasks).mapInArrow(merge_rows, schema)
    found = [_unpacked(row.asDict()) for row in parts.collect()]
    return reduce(_merge, found) if found else None


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each row of ``vectors`` (vec_id, v) on the strongest ``components``, one row for each.

    ``deviation`` is the exact squared distance from the mean, times n squared;
    null if it exceeds a long.  Directions in which the vectors do not vary
    cannot be scaled and are left out, so equal vectors give no rows.  Vectors
    shorter than the longest count as ending in zeros.  Rows with equal or null
    ids are each whitened.
    """
    schema = (
        "vec_id long, component int, n long, deviation long, whitened double, explained double, "
        "identity_error double"
    )
    width = vectors.agg(F.max(F.size("v"))).first()[0] or 0
    fitted = summarise(vectors, width) if width else None
    if not fitted:
        return vectors.sparkSession.createDataFrame([], schema)
    n, sums, factor = fitted
    square = np.zeros((width, width))
    square[: len(factor)] = factor
    values, directions = right_vectors(square, components)
    values = values / n
    explained = values * n / np.sum(factor**2)
    turn = directions / np.sqrt(values)
    spread = (factor @ turn).T @ (factor @ turn) / n
    error = float(np.abs(spread - np.eye(len(values))).max(initial=0))

    def project(batches):
        k = len(values)
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                b = batch.slice(at, BLOCK)
                off = _centred(whole(b.column("v"), width), n, sums)
                if width * int(np.abs(off).max()) ** 2 >= 2**63:
                    off = off.astype(object)
                far = [int(d) if d < 2**63 else None for d in (off * off).sum(axis=1)]
                rows = np.repeat(np.arange(b.num_rows), k)
                yield pa.RecordBatch.from_arrays(
                    [
                        b.column("vec_id").take(pa.array(rows)),
                        pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), b.num_rows)),
                        pa.array(np.full(len(rows), n)),
                        pa.array(far, pa.int64()).take(pa.array(rows)),
                        pa.array(((off / n).astype(float) @ turn).ravel()),
                        pa.array(np.tile(explained, b.num_rows)),
                        pa.array(np.full(len(rows), error)),
                    ],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    return vectors.select("vec_id", "v").mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings on their eight strongest directions.

    Vectors that are null, hold null or non-finite entries, or entries too large
    for exact whole numbers (2^42) take no part.
    """
    prepare(spark)
    x = F.col("embedding")
    rows = spark.read.parquet(f"{root}/embeddings.parquet").where(
        sound(x) & F.forall(x, lambda c: F.abs(c) < LARGEST)
    )
    return whiten(rows.select("vec_id", x.alias("v")))
