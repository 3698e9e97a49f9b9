"""Remove passages that an earlier document already holds.

Windows of half the asked length are compared first.  Only around those that
repeat are windows of the full length put together from two halves and compared
in turn, so the second comparison sees little of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riparo.llm.words import SPACED, mix, rows_of, window_hashes, word_hashes
from riparo.session import prepare

# Windows that a task looks at together before they are shuffled.
BLOCK = 1_000_000
# Stands for a null doc_id.
NO_ID = (1 << 63) - 1
PLACES = pa.schema(
    [("first", pa.int64()), ("nth", pa.int32()), ("at", pa.int32()), ("key", pa.int64()), ("check", pa.int32())]
    + [("later", pa.bool_()), ("shared", pa.bool_())]
)


def _sampled(halves: np.ndarray, span: int) -> np.ndarray:
    """Where half windows stand that are the smallest in some full window.

    Equal full windows pick equal halves, so no repeat is missed although only
    about a quarter of the halves is compared.
    """
    if len(halves) < span:
        return np.empty(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(halves, span)
    return np.unique(views.argmin(axis=1) + np.arange(len(views)))


def _dealt(blocks: Iterator[list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Windows (first, nth, at, key, check), compared with the others of the task.

    Of equal windows only those of the earliest document keep their key, and are
    ``shared``.  The others are known to come ``later`` and get keys of their own.
    So a passage that very many documents hold sends few rows to the task that
    compares its key.
    """

    def flush(held: list[list[np.ndarray]]) -> pa.RecordBatch:
        first, nth, at, key, check = (np.concatenate(x) for x in zip(*held, strict=True))
        order = np.lexsort([first, check, key])
        k, c, f = key[order], check[order], first[order]
        starts = np.concatenate([[True], (k[1:] != k[:-1]) | (c[1:] != c[:-1])])[: len(k)]
        run = np.cumsum(starts) - 1
        behind = f > f[starts][run]
        later, shared = np.empty(len(k), bool), np.empty(len(k), bool)
        later[order], shared[order] = behind, np.bincount(run, behind)[run] > 0
        own = mix(mix(first.view(np.uint64)) + (at.astype(np.uint64) << np.uint64(16)) + nth.astype(np.uint64))
        columns = (first, nth, at, np.where(later, own.view(np.int64), key), check, later, shared)
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, PLACES.types)], schema=PLACES)

    held, size = [], 0
    for block in blocks:
        held.append(block)
        size += len(block[0])
        if size > BLOCK:
            yield flush(held)
            held, size = [], 0
    if held:
        yield flush(held)


def _places(r: dict, at: np.ndarray, key: np.ndarray, check: np.ndarray) -> list[np.ndarray]:
    first, nth = np.full(len(at), r["first"], np.int64), np.full(len(at), r["nth"], np.int32)
    return [first, nth, at.astype(np.int32), key.view(np.int64), check]


def drop_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Per document the text left after repeated windows go, and word counts.

    A word goes when a window of ``window`` words around it also starts in a
    document with a smaller doc_id.  Null and empty texts have no words; texts
    shorter than a window stay whole.  Other columns are ignored.  Rows with a
    null doc_id take no part in the comparison and stay whole.  Rows that share
    a doc_id are each cut by what stands in smaller ones.
    """
    half = (window + 1) // 2
    span = window - half + 1
    places = "first long, nth int, at int, key long, check int, later boolean, shared boolean"
    # All three passes read the same columns, so that texts are shuffled once.
    keyed = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), "text", F.xxhash64("text").alias("hash")
    )
    # Copies of a whole text are compared once; texts under one doc_id are told apart by a number.
    texts = (
        docs.where("doc_id is not null and text is not null")
        .groupBy(F.xxhash64("text").alias("hash"))
        .agg(F.min(F.col("doc_id").cast("long")).alias("first"))
        .withColumn("nth", F.row_number().over(Window.partitionBy("first").orderBy("hash")))
    )

    def compared(batches, pick):
        def blocks():
            for rows in rows_of(batches):
                for r, words in zip(rows, word_hashes([r["text"] for r in rows]), strict=True):
                    yield _places(r, *pick(r, window_hashes(words, half)))

        yield from _dealt(blocks())

    def seeds(r: dict, halves: np.ndarray):
        at = _sampled(halves, span)
        return at, halves[at], np.zeros(len(at), np.int32)

    def extended(r: dict, halves: np.ndarray):
        """Whole windows around repeated halves, each put together from its first and last half."""
        near = np.zeros(max(len(halves), 1), bool)
        for back in range(span):
            near[np.maximum(np.array(r["found"], np.int64) - back, 0)] = True
        at = np.flatnonzero(near[: max(len(halves) - span + 1, 0)])
        one, two = halves[at], halves[at + span - 1]
        check = mix(one ^ mix(two)) >> np.uint64(33)
        return at, mix(one * np.uint64(0xD1342543DE82EF95) + two), check.astype(np.int32)

    def found(lists: DataFrame, pick, repeated: str) -> DataFrame:
        """(hash, found): where windows of each text stand that ``repeated`` keeps."""
        # A text is compared under its first document; ids are never below that.
        rows = keyed.join(lists, "hash").where("id <= first")
        same = Window.partitionBy("key", "check")
        windows = rows.mapInArrow(lambda batches: compared(batches, pick), places).withColumns(
            {"low": F.min("first").over(same), "high": F.max("first").over(same)}
        )
        kept = windows.where(repeated).groupBy("first", "nth").agg(F.collect_list("at").alias("found"))
        return texts.join(kept, ["first", "nth"], "left")

    halves = found(texts, seeds, "later or shared or low < high").where("found is not null")
    hits = found(halves, extended, "later or low < first")

    def cut(batches):
        for rows in rows_of(batches):
            out = []
            for r in rows:
                words = SPACED.findall(r["text"] or "")
                keep = np.ones(len(words), bool)
                if r["id"] != NO_ID and r["first"] is not None:
                    if r["id"] > r["first"] and len(words) >= window:
                        keep[:] = False
                    for at in r["found"] or ():
                        keep[at : at + window] = False
                kept = " ".join(w for w, k in zip(words, keep, strict=True) if k)
                doc_id = None if r["id"] == NO_ID else r["id"]
                out.append({"doc_id": doc_id, "n_words": len(words), "n_removed": int((~keep).sum()), "kept": kept})
            yield pa.RecordBatch.from_pylist(out, schema=_CUT)

    return keyed.join(hits, "hash", "left").mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")


_CUT = pa.schema(
    [("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())]
)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Digest of what stays of every document once repeated passages are removed."""
    prepare(spark)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return drop_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )
