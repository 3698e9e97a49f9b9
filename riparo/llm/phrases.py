"""Find test phrases in texts through a compressed index of each shard of documents."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from riparo.session import prepare

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}
ITEM_BLOCK = 10_000
# Texts that share one index.
SHARD = 500
SAMPLED = 8


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(LOWER))


class PhraseIndex:
    """FM-index of a sequence of small whole numbers; 0 separates passages."""

    def __init__(self, text: np.ndarray):
        # A smallest symbol that stands only at the end keeps the steps back in order.
        text = np.append(text + 1, 0)
        self.size = len(text)
        order, rank, step = None, np.unique(text, return_inverse=True)[1], 1
        while order is None or rank.max() + 1 < self.size:
            after = np.zeros(self.size, np.int64)
            after[:-step] = rank[step:] + 1
            key = rank * (self.size + 1) + after
            order = np.argsort(key, kind="stable")
            new = np.concatenate(([0], np.cumsum(np.diff(key[order]) != 0)))
            rank = np.empty(self.size, np.int64)
            rank[order] = new
            step *= 2
            if step >= self.size:
                break
        order = np.argsort(rank, kind="stable")
        last = text[order - 1]
        counts = np.bincount(text)
        self.first = np.concatenate(([0], np.cumsum(counts)))
        self.kept = order % SAMPLED == 0
        self.last = last
        # Wavelet matrix: per bit, from the highest, the count of ones before each place.
        self.ones, self.zeros, level = [], [], last
        for bit in range(int(text.max()).bit_length() - 1, -1, -1):
            on = (level >> bit) & 1
            self.ones.append((bit, np.concatenate(([0], np.cumsum(on)))))
            self.zeros.append(self.size - int(on.sum()))
            level = np.concatenate((level[on == 0], level[on == 1]))
        self.place = np.where(self.kept, order, -1)

    def rank(self, symbol: np.ndarray, upto: np.ndarray) -> np.ndarray:
        """How often each symbol stands before each place of the transformed text."""
        low = np.zeros_like(upto)
        for (bit, ones), zeros in zip(self.ones, self.zeros, strict=True):
            on = (symbol >> bit) & 1 == 1
            low = np.where(on, zeros + ones[low], low - ones[low])
            upto = np.where(on, zeros + ones[upto], upto - ones[upto])
        return upto - low

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, start) of all occurrences of phrases of one length."""
        phrases = phrases + 1
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self.size)
        known = (phrases < len(self.first) - 1).all(axis=1)
        high[~known] = 0
        for symbol in np.where(known[:, None], phrases, 0).T[::-1]:
            low = self.first[symbol] + self.rank(symbol, low)
            high = self.first[symbol] + self.rank(symbol, high)
        found = np.where(known, np.maximum(high - low, 0), 0)
        which = np.repeat(np.arange(len(phrases)), found)
        row = np.arange(len(which)) - np.repeat(np.cumsum(found) - found, found) + low[which]
        walked, live = np.zeros(len(row), np.int64), np.arange(len(row))
        while len(live := live[~self.kept[row[live]]]):
            symbol = self.last[row[live]]
            row[live] = self.first[symbol] + self.rank(symbol, row[live])
            walked[live] += 1
        return which, self.place[row] + walked


def _shard(texts: list[str | None], vocabulary: dict[str, int], phrases: dict, shortest: int) -> Iterator[dict]:
    """Spans found in one shard; only runs of phrase words enter its index."""
    parts, docs, places, counts = [], [], [], []
    for d, text in enumerate(texts):
        ids = np.array([vocabulary.get(w, 0) for w in words(text)], np.int64)
        counts.append(len(ids))
        edges = np.flatnonzero(np.diff(np.concatenate(([0], ids > 0, [0]))))
        for a, b in zip(edges[::2], edges[1::2], strict=True):
            if b - a >= shortest:
                parts.append(np.append(ids[a:b], 0))
                docs.append(np.full(b - a + 1, d))
                places.append(np.arange(a, b + 1))
    hit = [np.zeros(n, bool) for n in counts]
    items: list[set] = [set() for _ in texts]
    if parts:
        index = PhraseIndex(np.concatenate(parts))
        doc, place = np.concatenate(docs), np.concatenate(places)
        for length, (table, owners) in phrases.items():
            for p, at in zip(*index.find(table), strict=True):
                hit[doc[at]][place[at] : place[at] + length] = True
                items[doc[at]].update(owners[p])
    for marks, found in zip(hit, items, strict=True):
        edges = np.flatnonzero(np.diff(np.concatenate(([0], marks, [0]))))
        yield {
            "n_words": len(marks),
            "spans": edges.reshape(-1, 2).tolist(),
            "items": sorted(found),
        }


_FOUND = pa.struct(
    [("n_words", pa.int64()), ("spans", pa.list_(pa.list_(pa.int64()))), ("items", pa.list_(pa.string()))]
)


def _searched(text: Column, shared) -> Column:
    """What one block of test items has in each text."""

    @F.arrow_udf("n_words long, spans array<array<long>>, items array<string>")
    def search(texts: pa.Array) -> pa.Array:
        found = []
        for at in range(0, len(texts), SHARD):
            found += _shard(texts.slice(at, SHARD).to_pylist(), *shared.value)
        return pa.array(found, _FOUND)

    # So marked, the search is never run again for a filter on its result.
    return search.asNondeterministic()(text)


def phrase_spans(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` with ``_found``: words of the text, word spans that test items cover, and those items.

    Items (item_id, text) come in blocks of fixed size, each searched in all
    texts; spans of several blocks may overlap.  Null texts have no words.
    Every row stands for itself, whatever its doc_id.
    """
    parts, rows = [], items.select("item_id", "text").toLocalIterator()
    while (block := list(islice(rows, ITEM_BLOCK))) or not parts:
        vocabulary: dict[str, int] = {}
        owners: dict[tuple, set] = {}
        for r in block:
            ids = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in words(r.text)]
            for k in range(max(1, len(ids) - window + 1) if ids else 0):
                owners.setdefault(tuple(ids[k : k + window]), set()).add(str(r.item_id))
        phrases = {
            n: (np.array(own), [owners[p] for p in own])
            for n in {len(p) for p in owners}
            if (own := [p for p in owners if len(p) == n])
        }
        shared = docs.sparkSession.sparkContext.broadcast((vocabulary, phrases, min(phrases, default=1)))
        parts.append(f"_block{len(parts)}")
        docs = docs.withColumn(parts[-1], _searched(F.col("text"), shared))
        if len(block) < ITEM_BLOCK:
            break
    found = F.struct(
        F.col(f"{parts[0]}.n_words").alias("n_words"),
        F.flatten(F.array(*[F.col(f"{p}.spans") for p in parts])).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.array(*[F.col(f"{p}.items") for p in parts])))).alias("items"),
    )
    return docs.withColumn("_found", found).drop(*parts)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document consists of benchmark passages, and of which items."""
    prepare(spark)
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = phrase_spans(docs, spark.read.parquet(f"{root}/benchmark.parquet")).select("doc_id", "_found.*")
    covered = F.aggregate(
        F.array_sort("spans"),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda a, s: F.struct(
            (a["n"] + F.greatest(F.lit(0), s[1] - F.greatest(s[0], a["end"]))).alias("n"),
            F.greatest(a["end"], s[1]).alias("end"),
        ),
    )["n"]
    return found.select(
        "doc_id",
        "n_words",
        covered.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


@F.pandas_udf(StringType())
def _without(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """Texts with the given word spans cut out; null where there are none to cut."""
    out = []
    for text, cuts in zip(texts, spans, strict=True):
        if text is None:
            out.append(None)
            continue
        places = [m.span() for m in WORD.finditer(text.translate(LOWER))]
        parts, at = [], 0
        for first, end in sorted(tuple(c) for c in cuts):
            parts.append(text[at : max(at, places[first][0])])
            at = max(at, places[end - 1][1])
        out.append("".join([*parts, text[at:]]))
    return pd.Series(out, dtype=object)


_without = _without.asNondeterministic()


def cut_phrases(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` without the passages of ``items``; documents left without words go.

    Texts without such passages stay as they are, null and empty ones included.
    Every row is cut by what its own text holds, whatever its doc_id.
    """
    dirty = F.size("_found.spans") > 0
    cut = _without(F.when(dirty, F.col("text")), F.col("_found.spans"))
    found = phrase_spans(docs, items, window).withColumn("_cut", cut)
    return found.where(~dirty | F.col("_cut").rlike(r"[\p{L}\p{N}]")).select(
        *(F.when(dirty, F.col("_cut")).otherwise(F.col("text")).alias(c) if c == "text" else F.col(c) for c in docs.columns)
    )
