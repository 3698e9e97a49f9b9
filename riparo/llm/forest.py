"""Nearest vectors by inner product, found through a forest of sorted hash strings.

Every tree gives a vector a string of bits, one for each side of a random plane.
Vectors that are near share long prefixes, so that they lie together when a tree
is sorted.  A query starts at its longest matches and ascends to shorter
prefixes in all trees at once, until enough candidates are collected.  How many
are enough is measured: for a few probe queries, all vectors are compared.

Each sorted tree is cut into segments of about equal size, and a query visits
those that its prefix reaches into, so no task needs a whole tree.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riparo.llm.vectors import matrix, sound
from riparo.session import prepare

TREES, BITS = 8, 48
# Vectors from which the planes learn where to cut, and queries compared with all vectors.
SAMPLE, PROBES = 4096, 128
# Share of the probes' true neighbours that the ascent has to reach.
REACH = 0.95
SEGMENT = 20_000
BLOCK = 2048


@dataclass(frozen=True)
class Forest:
    """Planes of all trees, and for each tree the hash strings at which its segments end."""

    width: int
    longest: float
    planes: np.ndarray
    cuts: np.ndarray
    ends: tuple[np.ndarray, ...] = ()

    def sides(self, x: np.ndarray, asks: bool = False) -> np.ndarray:
        """Position of vectors along the normal of each plane.

        One more dimension fills every vector up to the length of the longest,
        and queries are scaled to that length; then the largest inner product
        is the smallest angle.
        """
        size = np.linalg.norm(x, axis=1, keepdims=True)
        x = x / (size if asks else self.longest)
        fill = np.zeros_like(size) if asks else np.sqrt(np.maximum(0, 1 - (size / self.longest) ** 2))
        return np.hstack([x, fill]) @ self.planes

    def codes(self, x: np.ndarray, asks: bool = False) -> np.ndarray:
        """Hash strings of vectors as whole numbers, a column for each tree."""
        bits = (self.sides(x, asks) > self.cuts).reshape(len(x), TREES, BITS)
        return (bits @ 2.0 ** np.arange(BITS)[::-1]).astype(np.int64)


def _shared(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Length of the common prefix of hash strings."""
    return BITS - np.frexp((one ^ two).astype(float))[1]


def _span(codes: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and last hash string that share ``depth`` bits with ``codes``."""
    rest = (np.int64(1) << (BITS - depth).astype(np.int64)) - 1
    return codes & ~rest, codes | rest


def plant(vectors: DataFrame, width: int) -> Forest:
    """Random planes that halve a sample, and segments that halve all ``vectors`` (row, v)."""
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
    count, longest = vectors.agg(F.count("*"), F.max(norm)).first()
    planes = np.random.default_rng(7).normal(size=(width + 1, TREES * BITS))
    sample = vectors.select("v").orderBy(F.xxhash64("row")).limit(SAMPLE).toArrow()
    forest = Forest(width, longest, planes, np.zeros(TREES * BITS))
    sides = forest.sides(matrix(sample.column("v").combine_chunks(), width))
    forest = Forest(width, longest, planes, np.median(sides, axis=0))
    segments = -(-count // SEGMENT)
    if segments == 1:
        return Forest(width, longest, planes, forest.cuts, (np.empty(0, np.int64),) * TREES)

    def hashed(batches):
        for b in batches:
            yield pa.RecordBatch.from_pydict({"codes": list(forest.codes(matrix(b.column("v"), width)))})

    at = [i / segments for i in range(1, segments)]
    codes = vectors.select("v").mapInArrow(hashed, "codes array<long>")
    ends = codes.agg(
        *[F.percentile_approx(F.col("codes")[t], at, max(10_000, 10 * segments)) for t in range(TREES)]
    ).first()
    return Forest(width, longest, planes, forest.cuts, tuple(np.array(e, np.int64) for e in ends))


def enough(vectors: DataFrame, queries: DataFrame, forest: Forest, k: int) -> int:
    """How many candidates, counted in every tree, an ascent needs to meet most true neighbours.

    Compares up to ``PROBES`` queries with all vectors.
    """
    probes = queries.orderBy(F.xxhash64("row")).limit(PROBES).toArrow()
    names = probes.column("row").to_numpy()
    asked = matrix(probes.column("v").combine_chunks(), forest.width)
    codes = forest.codes(asked, asks=True)

    def compare(batches):
        totals = np.zeros((len(names), BITS + 1), np.int64)
        best = [np.empty((0, 2))] * len(names)
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                b = batch.slice(at, BLOCK)
                x, row = matrix(b.column("v"), forest.width), b.column("row").to_numpy()
                depth = _shared(codes[:, None, :], forest.codes(x)[None, :, :])
                score = asked @ x.T
                for i, name in enumerate(names):
                    totals[i] += np.bincount(depth[i].ravel(), minlength=BITS + 1)
                    near = np.column_stack([score[i], depth[i].max(axis=1)])[row != name]
                    near = np.vstack([best[i], near])
                    best[i] = near[np.argsort(-near[:, 0], kind="stable")[:k]]
        yield pa.RecordBatch.from_pydict(
            {"probe": np.arange(len(names)), "totals": list(totals), "near": [list(b.ravel()) for b in best]},
            pa.schema({"probe": pa.int64(), "totals": pa.list_(pa.int64()), "near": pa.list_(pa.float64())}),
        )

    def needed(table: pa.Table) -> pa.Table:
        totals = np.sum(table.column("totals").to_pylist(), axis=0)
        near = np.concatenate(table.column("near").to_pylist()).reshape(-1, 2)
        depth = near[np.argsort(-near[:, 0], kind="stable")[:k], 1].astype(int)
        return pa.table({"needed": [np.cumsum(totals[::-1])[::-1][depth]]})

    parts = vectors.select("row", "v").mapInArrow(compare, "probe long, totals array<long>, near array<double>")
    found = parts.groupBy("probe").applyInArrow(needed, "needed array<long>").collect()
    counts = np.concatenate([r.needed for r in found])
    return int(np.quantile(counts, REACH, method="higher")) if len(counts) else 1


def _placed(forest: Forest, batches):
    """Vectors with their hash string, once for each tree, in the segment that it falls in.

    A string that ends several segments, as copies with small changes have it,
    is dealt over them.
    """
    for b in batches:
        codes, row = forest.codes(matrix(b.column("v"), forest.width)), b.column("row").to_numpy()
        for tree, ends in enumerate(forest.ends):
            low, high = (np.searchsorted(ends, codes[:, tree], side) for side in ("left", "right"))
            where = {"tree": np.full(len(row), tree), "segment": low + row % (high - low + 1), "code": codes[:, tree]}
            yield pa.RecordBatch.from_pydict(where | {name: b.column(name) for name in b.schema.names})


def _visits(forest: Forest, batches):
    """Queries once for each segment that holds vectors sharing ``level`` bits with them."""
    for b in batches:
        codes = forest.codes(matrix(b.column("v"), forest.width), asks=True)
        for tree, ends in enumerate(forest.ends):
            first, last = _span(codes[:, tree], b.column("level").to_numpy())
            low, high = np.searchsorted(ends, first, "left"), np.searchsorted(ends, last, "right")
            many = high - low + 1
            who = np.repeat(np.arange(b.num_rows), many)
            segment = np.arange(len(who)) - np.repeat(np.cumsum(many) - many, many) + low[who]
            yield pa.RecordBatch.from_pydict(
                {"tree": np.full(len(who), tree), "segment": segment, "first": first[who], "last": last[who]}
                | {name: b.column(name).take(pa.array(who)) for name in ("row", "v")}
            )


def ascend(vectors: DataFrame, queries: DataFrame, forest: Forest, wanted: int) -> DataFrame:
    """For each query the longest prefix that ``wanted`` candidates share, over all trees together."""

    def strings(batches):
        for b in _placed(forest, batches):
            yield b.select(["tree", "segment", "code"])

    def starts(batches):
        for b in batches:
            codes, row = forest.codes(matrix(b.column("v"), forest.width), asks=True), b.column("row")
            for tree, ends in enumerate(forest.ends):
                at = np.searchsorted(ends, codes[:, tree])
                yield pa.RecordBatch.from_pydict(
                    {"tree": np.full(len(at), tree), "segment": at, "code": codes[:, tree], "row": row}
                )

    def count(table: pa.Table, asked: pa.Table) -> pa.Table:
        if not asked.num_rows:
            return pa.table({"row": pa.array([], pa.int64()), "counts": pa.array([], pa.list_(pa.int64()))})
        codes, ends = np.sort(table.column("code").to_numpy()), forest.ends[asked.column("tree")[0].as_py()]
        first, last = _span(asked.column("code").to_numpy()[:, None], np.arange(BITS + 1))
        inside = np.searchsorted(codes, last, "right") - np.searchsorted(codes, first, "left")
        # A prefix that reaches into other segments holds about as much as they do.
        across = np.searchsorted(ends, last) - np.searchsorted(ends, first)
        inside = np.maximum(inside, across * SEGMENT)
        return pa.table({"row": asked.column("row"), "counts": list(inside)})

    entry = "tree long, segment long, code long"
    table = vectors.select("row", "v").mapInArrow(strings, entry).groupBy("tree", "segment")
    asked = queries.select("row", "v").mapInArrow(starts, f"{entry}, row long").groupBy("tree", "segment")
    counts = table.cogroup(asked).applyInArrow(count, "row long, counts array<long>")
    total = F.array(*[F.sum(F.col("counts")[d]) for d in range(BITS + 1)])
    level = F.array_max(F.transform(total, lambda n, depth: F.when(n >= wanted, depth)))
    return counts.groupBy("row").agg(F.coalesce(level, F.lit(0)).cast("long").alias("level"))


def _search(width: int, k: int):
    """Compares the queries that visit a segment with the vectors in reach of each."""

    def search(table: pa.Table, asked: pa.Table) -> pa.Table:
        table = table.sort_by("code")
        codes = table.column("code").to_numpy()
        low = np.searchsorted(codes, asked.column("first").to_numpy(), "left")
        high = np.searchsorted(codes, asked.column("last").to_numpy(), "right")
        order = np.lexsort([high, low])
        who, hit, score = [np.empty(0, int)], [np.empty(0, int)], [np.empty(0)]
        if len(codes) and len(order):
            x = matrix(table.column("v").combine_chunks(), width)
            q = matrix(asked.column("v").combine_chunks(), width)
            breaks = np.flatnonzero(np.diff(low[order]) | np.diff(high[order])) + 1
            for same in np.split(order, breaks):
                a, b = low[same[0]], high[same[0]]
                for at in range(0, len(same) if b > a else 0, 256):
                    some = same[at : at + 256]
                    products = q[some] @ x[a:b].T
                    top = min(k, b - a)
                    least = np.partition(products, b - a - top, axis=1)[:, b - a - top]
                    # Rounding differs between blocks, so the score is computed anew for each pair.
                    i, j = np.nonzero(products >= least[:, None])
                    who.append(some[i])
                    hit.append(a + j)
                    score.append(np.einsum("ij,ij->i", q[some[i]], x[a + j]))
        who, hit = np.concatenate(who), np.concatenate(hit)
        return pa.table(
            {
                "row": asked.column("row").take(pa.array(who)),
                "ids": table.column("ids").take(pa.array(hit)),
                "score": np.concatenate(score),
            }
        )

    return search


def forest_neighbours(vectors: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` nearest found for every row of ``vectors`` (vec_id, v, asks) that asks.

    Candidates are all rows with another vec_id; equal ids count as one, as near
    as its nearest vector.  ``v`` holds finite numbers, not all zero; shorter
    vectors count as ending in zeros.  Copies of one vector are searched once.
    """
    spark = vectors.sparkSession
    none = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width = vectors.agg(F.max(F.size("v"))).first()[0]
    if not width or not vectors.where("asks").head(1):
        return none
    place = F.dense_rank().over(Window.partitionBy("v").orderBy("vec_id"))
    different = (
        vectors.select("v", "vec_id", place.alias("place"))
        .where(F.col("place") <= k + 1)
        .groupBy("v")
        .agg(F.collect_set("vec_id").alias("ids"))
        .select(F.monotonically_increasing_id().alias("row"), "v", "ids")
        .checkpoint()
    )
    asking = vectors.where("asks").select(F.col("vec_id").alias("query_id"), "v")
    asking = asking.join(different.select("row", "v"), "v").distinct().checkpoint()
    queries = asking.groupBy("row").agg(F.first("v").alias("v")).checkpoint()

    forest = plant(different, width)
    levels = ascend(different, queries, forest, enough(different, queries, forest, k))
    entry = "tree long, segment long, code long, row long, v array<double>, ids array<long>"
    entry = entry.replace("array<double>", different.schema["v"].dataType.simpleString())
    visit = entry.replace("code long", "first long, last long").replace(", ids array<long>", "")
    placed = different.mapInArrow(lambda batches: _placed(forest, batches), entry)
    visits = queries.join(levels, "row").mapInArrow(lambda batches: _visits(forest, batches), visit)
    found = (
        placed.groupBy("tree", "segment")
        .cogroup(visits.groupBy("tree", "segment"))
        .applyInArrow(_search(width, k + 1), "row long, ids array<long>, score double")
    )
    each = found.select("row", F.explode("ids").alias("vec_id"), "score")
    near = _ranked(each, "row", k + 1).drop("rank").join(asking, "row")
    return _ranked(near.where("vec_id != query_id"), "query_id", k)


def _ranked(scores: DataFrame, query: str, k: int) -> DataFrame:
    """The ``k`` vec_ids with the highest scores of each query, ties to the smaller vec_id."""
    best = scores.groupBy(query, "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy(query).orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(query, "rank", "vec_id", "score")


def close_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Twenty near embeddings for each one whose id is divisible by twenty.

    Null vectors, those with null or non-finite entries and zero vectors take no part.
    """
    prepare(spark)
    x = F.col("embedding")
    rows = spark.read.parquet(f"{root}/embeddings.parquet").where(
        F.col("vec_id").isNotNull() & sound(x) & F.exists(x, lambda c: c != 0)
    )
    return forest_neighbours(rows.select("vec_id", x.alias("v"), (F.col("vec_id") % 20 == 0).alias("asks")))
