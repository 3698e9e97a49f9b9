"""Join documents whose sets of word shingles are nearly equal.

Shingles are ordered with the most frequent last.  Two sets as similar as asked
share one of their first few, so only those enter the index lists.  An entry
carries its position; entries too far back to reach the similarity are skipped.
Equal sets are one entry, and the members of a list that are similar to its
first member take their group from it instead of being compared anew.

Texts are fetched only for pairs that a short sketch of each set can't tell
apart: shingles flip bits, and two sketches never differ in more bits than
their sets differ in shingles.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riparo.llm.groups import connect
from riparo.llm.words import mix, rows_of, window_hashes, word_hashes
from riparo.operators.sizing import broadcast_if_small
from riparo.session import prepare

FREQUENT = 1 << 17
#: Most doc_ids that are sent to every task to fetch their texts; beyond that the texts are shuffled.
FEW = 2_000_000


def shingle_sets(texts: list[str | None], length: int) -> list[np.ndarray]:
    """Per text the sorted hashes of its distinct shingles; a shorter text is one shingle."""
    out = []
    for words in word_hashes(texts, lower=True):
        size = min(length, len(words))
        out.append(np.unique(window_hashes(words, max(size, 1), size)))
    return out


def parities(found: np.ndarray) -> np.ndarray:
    """Bits that say whether an odd number of shingles fell on each, one to two bits a shingle."""
    size = max(64, 1 << len(found).bit_length())
    odd = np.bincount((found & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view("<i8")


def bits_apart(x: Column, y: Column) -> Column:
    """In how many bits two ``parities`` differ, the longer one folded to the shorter one's size."""

    def folded(bits: Column, other: Column) -> Column:
        size = F.size(other)
        folds = F.sequence(F.lit(0), F.greatest(F.floor(F.size(bits) / size).cast("int") - 1, F.lit(0)))
        return F.when(F.size(bits) <= size, bits).otherwise(
            F.transform(
                F.sequence(F.lit(1), size),
                lambda i: F.aggregate(folds, F.lit(0).cast("long"), lambda held, k: held.bitwiseXOR(F.get(bits, k * size + i - 1))),
            )
        )

    apart = F.zip_with(folded(x, y), folded(y, x), lambda a, b: F.bit_count(a.bitwiseXOR(b)))
    return F.aggregate(apart, F.lit(0), lambda held, n: held + n)


def _frequent(docs: DataFrame, length: int) -> np.ndarray:
    """Up to ``FREQUENT`` shingles of most documents, rarest first.

    Shingles seen fewer than four times in a run of half a million are left out.
    The list only sets the order of comparison, never the result.
    """

    def counted(batches):
        held, size = [], 0

        def flush():
            keys, n = np.unique(np.concatenate(held), return_counts=True)
            often = n >= 4
            return pa.RecordBatch.from_arrays(
                [pa.array(keys[often].view(np.int64)), pa.array(n[often])], ["h", "n"]
            )

        for rows in rows_of(batches):
            for found in shingle_sets([r["text"] for r in rows], length):
                held.append(found)
                size += len(found)
                if size > 500_000:
                    yield flush()
                    held, size = [], 0
        if held:
            yield flush()

    top = (
        docs.select("text")
        .mapInArrow(counted, "h long, n long")
        .groupBy("h")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "h")
        .limit(FREQUENT)
        .toPandas()
    )
    return top["h"].to_numpy(np.int64)[::-1].view(np.uint64)


def jaccard_groups(docs: DataFrame, length: int = 4, percent: int = 85) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    Two documents link when 100 * intersection >= percent * union of their
    shingle sets.  ``component_id`` is the smallest doc_id reachable by links.
    Null and empty texts have no shingles and link with nothing.  Rows with a
    null doc_id are counted but link with nothing.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
    often = _frequent(docs, length)
    order = np.argsort(often)
    shared = docs.sparkSession.sparkContext.broadcast((often[order], order))

    def heads(batches):
        known, rank = shared.value
        for rows in rows_of(batches):
            out = []
            for r, found in zip(rows, shingle_sets([r["text"] for r in rows], length), strict=True):
                n = len(found)
                first = n - (percent * n + 99) // 100 + 1 if n else 0
                late = np.zeros(n, np.int64)
                if len(known) and n:
                    at = np.minimum(np.searchsorted(known, found), len(known) - 1)
                    late = np.where(known[at] == found, rank[at] + 1, 0)
                keys = found[np.lexsort((found, late))[:first]]
                out.append(
                    (
                        r["doc_id"],
                        n,
                        int(found.sum().view(np.int64)) if n else None,
                        int(np.bitwise_xor.reduce(mix(found)).view(np.int64)) if n else None,
                        keys.view(np.int64),
                        parities(found),
                    )
                )
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out, strict=True), _HEADS.types, strict=True)],
                schema=_HEADS,
            )

    sets = docs.mapInArrow(
        heads, "doc_id long, n long, f1 long, f2 long, keys array<long>, bits array<long>"
    ).checkpoint()
    same = ["n", "f1", "f2"]
    firsts = sets.where("n > 0").groupBy(*same).agg(F.min("doc_id").alias("first_id"))
    # Sets this small link only when they are equal.
    least = -(-percent // (100 - percent))
    entries = (
        sets.where(F.col("n") >= least)
        .join(firsts.select("first_id").distinct(), F.col("doc_id") == F.col("first_id"), "left_semi")
        .select(F.col("doc_id").alias("id"), "n", F.posexplode("keys").alias("at", "key"))
        .select("key", F.struct("id", "n", "at").alias("entry"))
    )

    def fits(x: Column, y: Column) -> Column:
        reach = F.least(x["n"] - x["at"], y["n"] - y["at"])
        return reach * (100 + percent) >= percent * (x["n"] + y["n"])

    def compared(batches):
        for rows in rows_of(batches, 100):
            sets = zip(*(shingle_sets([r[c] for r in rows], length) for c in "xy"), strict=True)
            both = [(len(np.intersect1d(x, y, assume_unique=True)), len(x) + len(y)) for x, y in sets]
            linked = [r for r, (n, size) in zip(rows, both, strict=True) if n * (100 + percent) >= percent * size]
            yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in linked], pa.int64()) for c in "ab"], ["a", "b"])

    # Rows that share a doc_id have a sketch each.
    sketches = sets.where(F.col("n") >= least).select("doc_id", F.struct("n", "bits").alias("sketch")).distinct()

    def close(x: Column, y: Column) -> Column:
        return bits_apart(x["bits"], y["bits"]) * (100 + percent) <= (100 - percent) * (x["n"] + y["n"])

    def verify(pairs: DataFrame) -> DataFrame:
        pairs = (
            pairs.join(sketches.toDF("a", "x"), "a")
            .join(sketches.toDF("b", "y"), "b")
            .where(close(F.col("x"), F.col("y")))
            .select("a", "b")
            .distinct()
            .checkpoint()
        )

        def texts(side: str) -> DataFrame:
            ids = broadcast_if_small(pairs.select(F.col(side).alias("doc_id")).distinct(), FEW)
            # Rows that share a doc_id may hold different texts.
            found = docs.join(ids, "doc_id", "left_semi").repartition("doc_id")
            return found.withColumn("same", F.xxhash64("text")).dropDuplicates(["doc_id", "same"]).drop("same")

        both = pairs.join(texts("a").toDF("a", "x"), "a").join(texts("b").toDF("b", "y"), "b")
        return both.mapInArrow(compared, "a long, b long").distinct()

    groups = connect(entries, fits, verify, sketches, close).toDF("first_id", "group")
    firsts = firsts.join(groups, "first_id", "left")
    return sets.join(firsts, same, "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("group", "first_id", "doc_id")).alias(
            "component_id"
        ),
    )


_HEADS = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n", pa.int64()),
        ("f1", pa.int64()),
        ("f2", pa.int64()),
        ("keys", pa.list_(pa.int64())),
        ("bits", pa.list_(pa.int64())),
    ]
)


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    prepare(spark)
    return jaccard_groups(spark.read.parquet(f"{root}/documents.parquet"))
