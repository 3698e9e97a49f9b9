"""Benchmark passages in documents against a plain search of every window."""

from __future__ import annotations

import hashlib

import pytest

from riparo.llm import phrases


def test_contamination_matches_brute_force(spark, root):
    windows = {}
    for r in spark.read.parquet(f"{root}/benchmark.parquet").collect():
        ws = phrases.words(r.text)
        for k in range(max(1, len(ws) - 9) if ws else 0):
            windows.setdefault(tuple(ws[k : k + 10]), set()).add(str(r.item_id))
    lengths = {len(w) for w in windows}
    want = {}
    for r in spark.read.parquet(f"{root}/documents.parquet").collect():
        ws, hit, items = phrases.words(r.text), set(), set()
        for n in lengths:
            for k in range(len(ws) - n + 1):
                if own := windows.get(tuple(ws[k : k + n])):
                    hit.update(range(k, k + n))
                    items |= own
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        want[r.doc_id] = (len(ws), len(hit), len(items), digest, bool(hit))
    got = {r[0]: tuple(r[1:]) for r in phrases.contaminated_documents(spark, root).collect()}
    assert got == want and any(x[4] for x in want.values())


def test_odd_texts_and_short_items(spark):
    docs = spark.createDataFrame(
        [(1, None), (2, ""), (3, "One two one TWO one"), (4, "é" * 9), (5, "two one")], "doc_id long, text string"
    )
    items = spark.createDataFrame([(1, "one two"), (2, None), (3, "é" * 9)], "item_id long, text string")
    got = {r.doc_id: (r._found.spans, r._found.items) for r in phrases.phrase_spans(docs, items).collect()}
    assert got == {1: ([], []), 2: ([], []), 3: ([[0, 4]], ["1"]), 4: ([[0, 1]], ["3"]), 5: ([], [])}
    assert all(not r._found.items for r in phrases.phrase_spans(docs, items.limit(0)).collect())


def test_passages_are_cut_out_of_texts(spark):
    leak = "one two three four five six seven eight nine ten eleven"
    rows = [(1, f"Before: {leak.upper()}, after."), (2, leak), (3, None), (4, ""), (5, "clean text"), (None, leak), (None, "too")]
    docs = spark.createDataFrame([(*r, "x") for r in rows + [(5, f"a {leak}"), (5, "b")]], "doc_id long, text string, spans string")
    items = spark.createDataFrame([(7, leak), (8, None)], "item_id long, text string")
    got = phrases.cut_phrases(docs, items)
    assert got.columns == docs.columns
    want = [(1, "Before: , after."), (3, None), (4, ""), (5, "clean text"), (None, "too"), (5, "a "), (5, "b")]
    assert [(r.doc_id, r.text) for r in got.collect()] == want


@pytest.mark.parametrize("block", [1, 2, 10_000])
def test_blocks_of_items_make_no_difference(spark, tmp_path, monkeypatch, block):
    monkeypatch.setattr(phrases, "ITEM_BLOCK", block)
    docs = [(1, "a b c d"), (1, "c d"), (1, "c d"), (None, "a b"), (None, None)]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    items = [(1, "a b c"), (2, "c d"), (3, "b c"), (3, "z")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = sorted((r.doc_id or 0, r.n_words, r.n_hit, r.n_items) for r in phrases.contaminated_documents(spark, str(tmp_path)).collect())
    assert got == [(0, 0, 0, 0), (0, 2, 0, 0), (1, 2, 2, 1), (1, 2, 2, 1), (1, 4, 4, 3)]
