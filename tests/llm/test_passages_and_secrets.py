"""Repeated passages and credentials against plain statements of the same rules."""

from __future__ import annotations

import hashlib
import random
import re
import string

from riparo.llm import secrets, substrings

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _expected_cut(docs, window=13):
    words = {i: WORD.findall(t or "") for i, t in docs}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][k : k + window]), i)
    out = {}
    for i, ws in words.items():
        gone = set()
        for k in range(len(ws) - window + 1):
            if first[tuple(ws[k : k + window])] < i:
                gone.update(range(k, k + window))
        kept = " ".join(w for k, w in enumerate(ws) if k not in gone)
        out[i] = (len(ws), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def test_passages_match_brute_force(spark, root):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{root}/documents.parquet").collect()]
    got = {r[0]: tuple(r[1:]) for r in substrings.repeated_passages(spark, root).collect()}
    assert got == _expected_cut(docs)
    assert sum(x[1] for x in got.values()) > 0


def test_passages_of_odd_rows(spark):
    same = " ".join(f"w{k}" for k in range(20))
    rows = [(1, None), (2, ""), (3, same), (4, "x " + same + " y"), (5, "a " * 40), (6, "short")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, at int")
    got = {r.doc_id: (r.n_words, r.n_removed) for r in substrings.drop_repeated_passages(docs).collect()}
    assert got == {1: (0, 0), 2: (0, 0), 3: (20, 0), 4: (22, 20), 5: (40, 0), 6: (1, 0)}
    assert substrings.drop_repeated_passages(docs.limit(0)).count() == 0


def test_passages_under_repeated_and_null_ids(spark):
    long = " ".join(f"w{k}" for k in range(30))
    rows = [(1, long), (1, "short"), (1, None), (2, "a " + long), (2, long), (2, long), (2, "b"), (None, long), (3, long[:60])]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, hash string, first int")
    got = sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in substrings.drop_repeated_passages(docs).collect())
    n = len(long[:60].split())
    assert got == [(0, 30, 0), (1, 0, 0), (1, 1, 0), (1, 30, 0), (2, 1, 0), (2, 30, 30), (2, 30, 30), (2, 31, 30), (3, n, n - 1)]


def test_passages_shared_by_many_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(substrings, "BLOCK", 50)
    rng = random.Random(4)
    shared = [[f"s{i}-{k}" for k in range(25)] for i in range(5)]
    texts = []
    for _ in range(200):
        parts = [[str(rng.randrange(10**6)) for _ in range(rng.randrange(20))] for _ in range(2)]
        passage = rng.choice(shared)
        texts.append(" ".join(parts[0] + passage[rng.randrange(8) :] + parts[1] + passage[: rng.randrange(25)]))
    docs = list(enumerate(texts + texts[:40]))
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(6)
    got = {
        r.doc_id: (r.n_words, r.n_removed, hashlib.sha256(r.kept.encode()).hexdigest())
        for r in substrings.drop_repeated_passages(table).collect()
    }
    assert got == _expected_cut(docs)


ASSIGN = re.compile(
    r"""((?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.I | re.A,
)


def _base(text):
    out = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    out += [(m.start(), 1, m.end(), "access") for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    out += [(m.start(), 2, m.end(), "hex") for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 32]
    return ",".join(f"{k}:{a}:{b}" for a, _, b, k in sorted(out))


def test_secrets_match_plain_patterns(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    want = {r.doc_id: _base(r.text or "") for r in docs.collect()}
    got = {r.doc_id: r.base for r in secrets.secret_spans(docs).collect()}
    assert got == want and any(want.values())


def test_random_strings_are_found_and_placeholders_are_not(spark):
    # Credentials made up for the test.
    rows = [
        (1, "é key Zq8vT2mXp4Lr9KcW7bNd3Hs6 end"),
        (2, "key EXAMPLEq8vT2mXp4Lr9KcW7bNd end"),
        (3, "a" * 60),
        (4, None),
        (5, "token: short then token=longenough1"),
    ]
    got = {r.doc_id: r.spans for r in secrets.secret_spans(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: "entropy:6:30", 2: "", 3: "hex:0:60", 4: "", 5: "assign:18:35"}


def test_random_strings_of_every_alphabet_are_found(spark):
    # Credentials made up for the test.
    draw = random.Random(2)
    low, up, digits = string.ascii_lowercase, string.ascii_uppercase, string.digits
    least = {low + digits: 0.9, up + digits: 0.9, up + "234567": 0.9, low + up + digits: 0.9, low + up: 0.8}
    rows = [(a, n, "key " + "".join(draw.choices(a, k=n))) for a in least for n in (20, 24, 32) for _ in range(200)]
    docs = spark.createDataFrame([(i, r[2]) for i, r in enumerate(rows)], "doc_id long, text string")
    found = {}
    for r in secrets.secret_spans(docs).collect():
        found.setdefault(rows[r.doc_id][:2], []).append("entropy:4:" in r.spans)
    assert {k: sum(v) / 200 for k, v in found.items() if sum(v) / 200 < least[k[0]]} == {}
    words = "internationalization Donaudampfschifffahrt https://a.example/news/the-longest-day-of-the-year"
    assert secrets.secret_spans(spark.createDataFrame([(1, words)], docs.schema)).first().spans == ""
