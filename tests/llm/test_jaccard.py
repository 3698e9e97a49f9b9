"""Groups of near copies against a comparison of all pairs."""

from __future__ import annotations

import re
from collections import defaultdict
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from riparo.llm import jaccard
from riparo.llm.groups import components, connect
from riparo.llm.jaccard import bits_apart, jaccard_groups, parities

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _expected(docs):
    sets = {}
    for i, t in docs:
        w = WORD.findall((t or "").translate(LOWER))
        k = min(4, len(w))
        sets[i] = {tuple(w[j : j + k]) for j in range(len(w) - k + 1)} if w else set()
    shared, holders = defaultdict(int), defaultdict(list)
    for i, s in sets.items():
        for g in s:
            for j in holders[g]:
                shared[j, i] += 1
            holders[g].append(i)
    low = {i: i for i in sets}

    def find(i):
        while low[i] != i:
            i = low[i]
        return i

    for (i, j), n in shared.items():
        if 100 * n >= 85 * (len(sets[i]) + len(sets[j]) - n):
            a, b = sorted((find(i), find(j)))
            low[b] = a
    return {i: (len(s), find(i)) for i, s in sets.items()}


def _got(docs):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_groups(docs).collect()}


def test_groups_match_brute_force(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    want = _expected([(r.doc_id, r.text) for r in docs.collect()])
    assert _got(docs) == want
    assert any(c != i for i, (_, c) in want.items())


def test_chains_of_small_changes_and_odd_rows(spark):
    words = [f"w{k}" for k in range(200)]
    rows = [(90, None, 1), (91, "", 1), (92, " \t", 1), (93, "One two", 1), (94, "one  TWO", 1), (95, "one", 1)]
    for i in range(30):
        words[6 * i] = f"new{i}"
        rows.append((i, " ".join(words), 0))
    docs = spark.createDataFrame(rows, "doc_id int, text string, n int")
    want = _expected([r[:2] for r in rows])
    assert _got(docs) == want
    assert want[29][1] == 0 and want[94][1] == 93
    assert _got(docs.limit(0)) == {}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 99), (5, 5)], "a long, b long")
    got = {r.id: r.group for r in components(links).collect()}
    assert got == {**{i: 0 for i in range(1, 61)}, 100: 99}


def test_sketches_never_differ_by_more_than_the_sets(spark):
    draw = np.random.default_rng(5)
    rows, want = [], []
    for size in (1, 4, 63, 64, 100, 1000):
        for new in (0, 1, size // 8, size):
            # Made-up hashes: two sets that share all but the last ones, the second one a little longer.
            found = draw.integers(0, 1 << 63, size + 2 * new, dtype=np.uint64)
            x, y = found[:size], found[new:]
            rows.append((parities(x).tolist(), parities(y).tolist()))
            want.append(len(np.setxor1d(x, y)))
    table = spark.createDataFrame(rows, "x array<long>, y array<long>").coalesce(1)
    got = [r[0] for r in table.select(bits_apart(F.col("x"), F.col("y"))).collect()]
    assert all(a <= b and a % 2 == b % 2 for a, b in zip(got, want, strict=True))
    assert got[-1] > 500


def test_similar_documents_write_little(spark):
    """Texts that share a passage but are not alike are told apart without shuffling them."""
    draw = np.random.default_rng(3)
    words = np.array([f"w{k}" for k in range(50_000)])
    # Made-up texts: every third one is a near copy, and all of ten in a row start alike.
    rows = []
    for i in range(600):
        text = list(words[draw.integers(0, len(words), 1500)])
        text = [*rows[i - i % 10][1].split(" ")[:500], *text[500:]] if i % 10 else text
        rows.append((i, " ".join([*rows[i - 1][1].split(" ")[:-1], "end"] if i % 3 == 1 else text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    folders = set(Path(checkpoints := spark.sparkContext.getCheckpointDir().removeprefix("file:")).glob("rdd-*"))
    assert _got(docs) == _expected(rows)
    made = set(Path(checkpoints).glob("rdd-*")) - folders
    written = sum(f.stat().st_size for d in made for f in d.glob("part-*"))
    assert written < sum(len(t) for _, t in rows)


def test_a_shared_passage_lists_no_pairs(spark, monkeypatch):
    """Otherwise pairs would grow with the square of the texts that hold it."""
    # Made-up texts: 80 of them start alike, and two of those are near copies.
    rows = [(i, " ".join([*(f"p{k}" for k in range(150)), *(f"own{i}x{k}" for k in range(250))])) for i in range(80)]
    rows.append((80, rows[50][1] + " end"))
    listed = []

    def counted(entries, fits, verify, *more):
        def seen(pairs):
            listed.append(pairs.count())
            return verify(pairs)

        return connect(entries, fits, seen, *more)

    monkeypatch.setattr(jaccard, "connect", counted)
    # As in large tables, the passage is too rare to be put last.
    monkeypatch.setattr(jaccard, "FREQUENT", 0)
    assert _got(spark.createDataFrame(rows, "doc_id long, text string")) == _expected(rows)
    assert listed[-1] < 80
