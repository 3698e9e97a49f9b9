"""Identify languages from texts, declared labels and where the texts come from.

The text gives a likelihood per language from its byte trigrams.  Declared
labels are as telling as they have proved against the texts.  A host's mix of
languages, smoothed towards its suffix's mix and that towards the whole
corpus's, is the prior.  Bayes' rule joins the three.
"""

from __future__ import annotations

import html
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riparo.llm.arrays import let
from riparo.llm.words import rows_of
from riparo.session import prepare

CLASSES = 1 << 15
#: Languages that a task counts before it passes its counts on, which bounds its memory.
HELD = 100
PIECE = 1 << 20
#: Trigrams overlap, so that each is about a third of an independent observation.
OVERLAP = 3.0
_LETTERS = re.compile(r"[\W\d_]+")
_HIDDEN = re.compile(r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>")


def _grams(text: str | None) -> np.ndarray:
    """Classes of the byte trigrams of a text's letters; none without letters."""
    plain = _LETTERS.sub(" ", (text or "").lower()).strip()
    data = np.frombuffer(f" {plain} ".encode() if plain else b"", np.uint8).astype(np.uint32)
    mixed = (data[:-2] * 961 + data[1:-1] * 31 + data[2:]) * np.uint32(2654435761) if len(data) else data
    return mixed >> np.uint32(17)


class Model(NamedTuple):
    """Log trigram shares per language, held only for trigrams that it has.

    ``unseen`` is each language's log share of any other trigram.  What class c
    adds to that stands at ``starts[c]`` to ``starts[c + 1]``, as the language's
    place in ``known`` (``at``) and the amount (``more``).
    """

    known: list[str]
    unseen: np.ndarray
    starts: np.ndarray
    at: np.ndarray
    more: np.ndarray

    def score(self, grams: np.ndarray) -> np.ndarray:
        """Log likelihood of the trigram classes in every language."""
        counts = np.bincount(grams, minlength=CLASSES)
        some = np.flatnonzero(counts)
        begin, size = self.starts[some], self.starts[some + 1] - self.starts[some]
        each = np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())
        added = self.more[each] * np.repeat(counts[some], size)
        return len(grams) * self.unseen + np.bincount(self.at[each], added, len(self.known))


def learn(docs: DataFrame) -> Model:
    """Every label of the (text, lang) rows as a language, with its trigram shares."""
    known = sorted(r.lang for r in docs.where("lang is not null").select("lang").distinct().collect())

    def counted(batches):
        held: dict[str, np.ndarray] = {}

        def passed_on():
            for lang, counts in held.items():
                at = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(counts[at])],
                    ["lang", "gram", "n"],
                )
            held.clear()

        for rows in rows_of(batches):
            for r in rows:
                if r["lang"] not in held and len(held) == HELD:
                    yield from passed_on()
                counts = held.setdefault(r["lang"], np.zeros(CLASSES, np.int64))
                counts += np.bincount(_grams(r["text"]), minlength=CLASSES)
        yield from passed_on()

    found = (
        docs.where("lang is not null")
        .select("lang", "text")
        .mapInArrow(counted, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .toPandas()
        .sort_values(["gram", "lang"])
    )
    place = {lang: k for k, lang in enumerate(known)}
    at = found["lang"].map(place).to_numpy(np.int32)
    n = found["n"].to_numpy(float)
    # Half an occurrence more for every class, so that none is impossible.
    unseen = np.log(0.5 / (np.bincount(at, n, len(known)) + 0.5 * CLASSES))
    starts = np.searchsorted(found["gram"].to_numpy(int), np.arange(CLASSES + 1))
    return Model(known, unseen, starts, at, np.log((n + 0.5) / 0.5).astype(np.float32))


def _shares(rows: DataFrame, by: list[str]) -> DataFrame:
    """Expected documents per language (``at``) within each group."""
    return rows.groupBy(*by, "at").agg(F.sum("p").alias("n"))


def identify(docs: DataFrame, model: Model, strength: float = 5.0) -> DataFrame:
    """(id, language, probability) for rows of (id, text, declared, host, suffix).

    ``strength`` is how many documents a wider group's mix counts for in the
    narrower group's.  Null labels, hosts and suffixes are values of their own.
    A text without letters has no language and probability 0; without any
    known language that holds for all.  Rows that share an id stay separate.
    """
    known = model.known
    if not known:
        return docs.select("id", F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("probability"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches):
        for rows in rows_of(batches, 100):
            out = []
            for r in rows:
                grams = _grams(r["text"])
                score = np.zeros(len(known))
                for at in range(0, len(grams), PIECE):
                    score += shared.value.score(grams[at : at + PIECE])
                score /= OVERLAP
                out.append(score - score.max() if len(grams) else None)
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[c] for r in rows], t) for c, t in zip(names, kinds, strict=True)]
                + [pa.array(out, pa.list_(pa.float64()))],
                [*names, "score"],
            )

    names = ["id", "declared", "host", "suffix"]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.string()]
    kept = docs.select(
        F.col("id").cast("long").alias("id"), *(F.coalesce(c, F.lit("")).alias(c) for c in names[1:]), "text"
    )
    text = kept.mapInArrow(
        scored, "id long, declared string, host string, suffix string, score array<double>"
    ).checkpoint()

    def softmax(scores: Column) -> Column:
        def shares(powers: Column) -> Column:
            whole = F.aggregate(powers, F.lit(0.0), lambda a, p: a + p)
            return let(whole, lambda w: F.transform(powers, lambda p: p / w))

        return let(
            scores, lambda v: let(F.array_max(v), lambda top: let(F.transform(v, lambda s: F.exp(s - top)), shares))
        )

    soft = text.where("score is not null").select("declared", "host", "suffix", F.posexplode(softmax(F.col("score"))).alias("at", "p"))
    cells = _shares(soft, ["declared", "host", "suffix"]).withColumnRenamed("n", "p").checkpoint()

    def mix_of(by: list[str]) -> DataFrame:
        """Per group an array of expected documents by language."""
        ordered = F.array_sort(F.collect_list(F.struct("at", "n")))
        found = _shares(cells, by)
        return found.groupBy(*by).agg(F.transform(ordered, lambda s: s["n"]).alias(f"n_{by[-1]}"))

    everything = _shares(cells, []).orderBy("at").collect()
    total = sum(r.n for r in everything)
    base = F.array(*(F.lit((r.n + 1) / (total + len(known))) for r in everything))
    each = F.array(*(F.lit(float(r.n)) for r in everything))

    def smoothed(counts: str, wider: Column) -> Column:
        whole = F.aggregate(counts, F.lit(0.0), lambda a, n: a + n)
        return let(whole, lambda all_n: F.zip_with(counts, wider, lambda n, w: (n + strength * w) / (all_n + strength)))

    # How often texts of a language carry the label, shrunk to a label that says nothing.
    told = F.zip_with("n_declared", each, lambda n, all_n: (n + 0.01) / (all_n + 1))
    joined = (
        text.join(mix_of(["suffix"]), "suffix", "left")
        .join(mix_of(["suffix", "host"]), ["suffix", "host"], "left")
        .join(mix_of(["declared"]), "declared", "left")
    )
    if not everything:
        return text.select("id", F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("probability"))
    prior = smoothed("n_host", smoothed("n_suffix", base))
    evidence = F.zip_with(prior, told, lambda p, t: F.log(p) + F.log(t))
    fused = joined.select("id", softmax(F.zip_with("score", evidence, lambda s, e: s + e)).alias("p"))
    best = F.array_max("p")
    names_of = F.array(*(F.lit(k) for k in known))
    return fused.select(
        "id",
        F.when(
            F.col("p").isNotNull(), F.element_at(names_of, F.array_position("p", best).cast("int"))
        ).alias("language"),
        F.coalesce(best, F.lit(0.0)).alias("probability"),
    )


def _page_texts(batches):
    for rows in rows_of(batches, 100):
        texts = [html.unescape(_HIDDEN.sub(" ", r["html"] or "")) for r in rows]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r["page_id"] for r in rows], pa.int64()), pa.array(texts, pa.string())]
            + [pa.array([r[c] for r in rows], pa.string()) for c in ("declared", "host", "suffix")],
            ["id", "text", "declared", "host", "suffix"],
        )


def page_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every web page, from its text, markup, address and host."""
    prepare(spark)
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://([^/:?#]*)", 1))
    declared = F.lower(F.regexp_extract("html", r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-zA-Z]+)", 1))
    pages = spark.read.parquet(f"{root}/pages.parquet").select(
        F.col("page_id").cast("long").alias("page_id"),
        "html",
        declared.alias("declared"),
        host.alias("host"),
        F.substring_index(host, ".", -1).alias("suffix"),
    )
    texts = pages.mapInArrow(
        _page_texts, "id long, text string, declared string, host string, suffix string"
    )
    model = learn(spark.read.parquet(f"{root}/documents.parquet"))
    return identify(texts, model).withColumnRenamed("id", "page_id")
