"""Shared operators: numbering, latest per key, patches, CSV rendering."""

from __future__ import annotations

import contextlib
import csv
import io
import os
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riparo.functions.csvtext import csv_line
from riparo.operators import patch
from riparo.operators.latest import latest_first, pick_top
from riparo.operators.numbering import number_rows
from riparo.operators.patch import apply_patch, one_per_key, patched_keys
from riparo.operators.sizing import broadcast_if_small
from riparo.sinks.csv_files import render_csv_lines, write_lines


def test_number_rows_is_consecutive_per_group(spark):
    rnd = random.Random(7)
    data = [(rnd.choice("abc"), rnd.randint(0, 50)) for _ in range(500)]
    df = spark.createDataFrame(data, "g string, v int").repartition(7)
    got = number_rows(df, [F.col("v")], groups=["g"], name="n").collect()
    for g in "abc":
        ns = sorted((r.v, r.n) for r in got if r.g == g)
        assert [n for _, n in ns] == list(range(1, len(ns) + 1))
        assert [v for v, _ in ns] == sorted(v for v, _ in ns)


def test_pick_top_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["k1", "k2", "k3"]), rnd.choice([None, 1, 2, 3]), f"id{rnd.randint(0, 9)}") for _ in range(200)]
    df = spark.createDataFrame(rows, "k string, t int, id string")
    got = {r.k: (r.t, r.id) for r in pick_top(df, ["k"], latest_first(F.col("t"), F.col("id")), ["t", "id"]).collect()}
    for k in {r[0] for r in rows}:
        cands = [(t, i) for kk, t, i in rows if kk == k]
        best = max(cands, key=lambda x: (x[0] is not None, x[0] if x[0] is not None else 0, x[1]))
        assert got[k] == best


def test_patch_keeps_unmatched_rows_and_never_writes_null(spark):
    table = spark.createDataFrame([("a", "x"), ("b", "y"), ("a", "x")], "id string, v string")
    feed = spark.createDataFrame([("a", "z"), ("a", "q"), ("b", None), ("c", "w")], "k string, p string")
    got = {r.id: r.v for r in apply_patch(table, feed, key="id", feed_key="k", patches={"v": F.col("p")}).collect()}
    assert got == {"a": "q", "b": "y"}


cells = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list('ab ,"\r\nè')), max_size=6))


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(cells, cells), min_size=1, max_size=5))
def test_csv_line_matches_python_writer(spark, rows):
    df = spark.createDataFrame(rows, "a string, b string")
    got = [r.line for r in df.select(csv_line([F.col("a"), F.col("b")]).alias("line")).collect()]
    for (a, b), line in zip(rows, got):
        buf = io.StringIO()
        csv.writer(buf, lineterminator="\r\n").writerow(["" if a is None else a, "" if b is None else b])
        assert line == buf.getvalue()[:-2]


def test_csv_file_round_trip_bytes(spark, scratch):
    # Made-up cells with the characters that need quoting.
    rows = [("1", None), ("2", ""), ("3", "a,b"), ("4", 'say "hi"'), ("5", "  padded "), ("6", "two\nlines")]
    df = spark.createDataFrame(rows, "k string, v string").repartition(3)
    path = os.path.join(scratch, "out.csv")
    write_lines(render_csv_lines(df, ["k", "v"]), path)
    assert os.listdir(scratch) == ["out.csv"]
    data = open(path, "rb").read()
    buf = io.StringIO()
    w = csv.writer(buf, lineterminator="\r\n")
    w.writerow(["k", "v"])
    for k, v in rows:
        w.writerow([k, "" if v is None else v])
    assert data == buf.getvalue().encode("utf-8")


def test_empty_csv_still_has_header(spark, scratch):
    df = spark.createDataFrame([], "k string, v string")
    lines = render_csv_lines(df, ["k", "v"]).collect()
    assert [(r.line_no, r.line) for r in lines] == [(0, "k,v")]


def _hinted(df) -> bool:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(extended=True)
    return "strategy=broadcast" in out.getvalue()


def test_broadcast_only_within_row_and_byte_bounds(spark):
    small = spark.createDataFrame([(i, "x") for i in range(10)], "k int, v string")
    wide = spark.createDataFrame([(i, "x" * 1000) for i in range(10)], "k int, v string")
    assert _hinted(broadcast_if_small(small, max_rows=10))
    assert not _hinted(broadcast_if_small(small, max_rows=9))
    assert not _hinted(broadcast_if_small(wide, max_rows=10, max_bytes=5_000))
    assert _hinted(broadcast_if_small(spark.createDataFrame([], "k int"), max_rows=0))


def test_patched_keys_are_those_whose_row_the_patch_changes(spark):
    table = spark.createDataFrame(
        [("a", "old", 1), ("b", "new", 2), ("c", None, 3), ("c", None, 3), ("d", "old", 4), (None, "old", 5)], "id string, v string, n int"
    )
    feed = spark.createDataFrame(
        [("a", "new"), ("b", "new"), ("c", "new"), ("d", None), (None, "new"), ("x", "new")], "k string, p string"
    )
    how = {"key": "id", "feed_key": "k", "patches": {"v": F.col("p")}}
    got = [r.id for r in patched_keys(table, feed, **how).collect()]
    after = apply_patch(table, feed, **how)
    assert sorted(got) == sorted(r.id for r in after.exceptAll(table).collect()) == ["a", "c"]


def test_one_row_per_key_stays_however_many_keys_repeat(spark, monkeypatch):
    rows = [("a", 1), ("a", 1), ("b", 2), (None, 3), (None, 3), ("c", 4), ("c", 4), ("c", 4)]
    table = spark.createDataFrame(rows, "id string, n int")
    for few in (10, 1):
        monkeypatch.setattr(patch, "FEW_REPEATED", few)
        assert sorted(r.n for r in one_per_key(table, "id").collect()) == [1, 2, 3, 4]
