"""Top products and archives against brute force; mixture shares against their targets."""

from __future__ import annotations

import hashlib
import math

import numpy as np
from pyspark.sql import functions as F

from riparo.llm import mixing, nearest, warc


def test_products_match_brute_force(spark, root):
    rows = spark.read.parquet(f"{root}/embeddings.parquet").collect()
    sound = [r for r in rows if r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding)]
    ids = np.array([r.vec_id for r in sound])
    x = np.floor(64 * np.array([r.embedding for r in sound], np.float64)).astype(int)
    want = set()
    for i in np.flatnonzero(ids % 20 == 0):
        order = [j for j in np.lexsort((ids, -(x @ x[i]))) if j != i][:20]
        want |= {(ids[i], k + 1, ids[j], x[i] @ x[j]) for k, j in enumerate(order)}
    assert {tuple(r) for r in nearest.nearest_vectors(spark, root).collect()} == want


def test_archives_round_trip(spark):
    rows = [(1, "u", None), (2, None, ""), (3, "u v", "é" * 600), (4, "u", "é" * 600), (5, "u", "x"), (6, "u", "x")]
    pages = warc.with_owners(spark.createDataFrame(rows, "page_id long, url string, html string"))
    folder = warc.run_dir(spark, "test-archives")
    got = {r.page_id: r for r in warc.read_archives(warc.write_archives(pages, folder)).collect()}
    assert {i: r.refers_to for i, r in got.items()} == {1: None, 2: None, 3: 4, 4: None, 5: None, 6: None}
    assert got[3].payload_bytes == 1200 and got[4].payload == "é" * 600
    assert got[5].payload_digest == hashlib.sha1(b"x").hexdigest()


def test_archives_of_repeated_and_null_ids(spark, tmp_path):
    long, other = "x" * 1200, "y" * 1200
    rows = [(1, "u", long), (1, "u", long), (2, "u", long), (2, "u", other), (None, None, long), (None, None, None)]
    table = spark.createDataFrame([(*r, "k") for r in rows], "page_id long, url string, html string, key string")
    table.write.parquet(f"{tmp_path}/pages.parquet")
    got = warc.page_archives(spark, str(tmp_path)).collect()
    kinds = sorted((r.page_id or 0, r.payload_bytes, r.record_type, r.refers_to) for r in got)
    assert kinds == [
        (0, 0, "response", None), (0, 1200, "response", None), (1, 1200, "revisit", 2), (1, 1200, "revisit", 2),
        (2, 1200, "response", None), (2, 1200, "response", None),
    ]
    table.limit(0).write.parquet(f"{tmp_path}/none/pages.parquet")
    assert warc.page_archives(spark, f"{tmp_path}/none").count() == 0


def test_weights_reach_the_marginals(spark):
    cells = spark.createDataFrame(
        [(s, g, t, 10.0 * (i + 1) * (j + 1) + k) for i, s in enumerate("ab") for j, g in enumerate("xy") for k, t in enumerate("pq")],
        "source string, lang string, topic string, tokens double",
    )
    fitted = mixing.mix_weights(cells)
    for side in mixing.SIDES:
        raw = {r[0]: r[1] ** mixing.TEMPER for r in cells.groupBy(side).agg(F.sum("tokens")).collect()}
        for r in fitted.groupBy(side).agg(F.sum("weight")).collect():
            assert abs(r[1] - raw[r[0]] / sum(raw.values())) < 1e-6


def test_expected_shares_of_the_sample_reach_their_targets(spark):
    """Uneven cells, of which some can't give what their share asks for, so that others have to."""
    rows = []
    for i in range(6000):
        source, lang = ("big", "mid", "rare")[(i % 50 > 40) + (i % 50 == 49)], "xy"[i % 7 == 0]
        rows.append((i, "w" * (40 if i % 3 else 1200), lang, source, 0.5))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, keep_probability double")
    tokens = F.length("text") / 4
    chance = mixing.sample_mix(docs, keep=0.3)
    assert chance.columns == docs.columns
    known = {(r.source, r.lang, r.text): r.keep_probability for r in chance.distinct().drop("doc_id").distinct().collect()}
    kept = docs.groupBy("source", "lang", "text").agg(F.sum(tokens).alias("tokens")).collect()
    total = sum(r.tokens for r in kept)
    for side in ("source", "lang"):
        raw, got = {}, {}
        for r in kept:
            raw[r[side]] = raw.get(r[side], 0) + r.tokens
            got[r[side]] = got.get(r[side], 0) + r.tokens * known.get((r.source, r.lang, r.text), 0)
        aim = {k: v**mixing.TEMPER for k, v in raw.items()}
        for k, v in got.items():
            want = 0.3 * total * aim[k] / sum(aim.values())
            assert abs(v / want - 1) < 0.01
    assert any(p > 0.999 for p in known.values())


def test_mix_of_odd_rows(spark):
    docs = spark.createDataFrame(
        [(i, None if i % 3 else "text " * i, None, "s" if i % 2 else None, i) for i in range(60)],
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    got = mixing.sample_mix(docs).collect()
    assert 0 < len(got) < 60 and all(0 < r.keep_probability <= 1 for r in got)
    assert mixing.sample_mix(docs.limit(0)).count() == 0


def test_topics_follow_the_words_in_every_language(spark):
    # Made-up texts of two languages; each has two themes with words of their own, whatever the length.
    draw = np.random.default_rng(11)
    rows = []
    for i in range(400):
        lang, theme = "xy"[i % 2], i // 2 % 2
        common = [f"{lang}{k}" for k in draw.integers(0, 30, 60 + 200 * (i % 3))]
        rows.append((i, " ".join(common + [f"{lang}theme{theme}w{k}" for k in draw.integers(0, 8, len(common))]), lang, theme))
    docs = spark.createDataFrame(rows, "doc_id long, text string, _lang string, theme int")
    counted = mixing.word_counts(docs).checkpoint()
    found = mixing.learn_topics(counted)(counted).groupBy("_lang", "_topic").agg(F.countDistinct("theme").alias("themes"), F.count("*").alias("n")).collect()
    assert sum(r.n for r in found) == 400
    assert sum(r.n for r in found if r.themes == 1) >= 390
