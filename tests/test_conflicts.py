"""Conflicting instructions, contradicting statuses and repeated repair runs."""

from __future__ import annotations

import tempfile
from collections import defaultdict

import pytest

from riparo import config as C
from riparo.plans.intake.uploads import conflicting_instructions, repricing_conflicts, upload_rows
from riparo.plans.quality.checks import contract_status_conflicts, status_conflicts


def test_instructions_differ_by_cells_and_length(spark):
    rows = [
        ("1", "a", ["a", "x"]), ("2", "a", ["a", "x"]), ("2", "a", ["a", "x", ""]),
        ("1", "b", ["b", "x"]), ("2", "b", ["b ", "x"]),
        ("1", "c", ["c"]), ("1", "c", ["c", None]),
    ]
    df = spark.createDataFrame(rows, "sequencer string, contractid string, cells array<string>")
    assert sorted(map(tuple, conflicting_instructions(df).collect())) == [("a", 2, 3, 2), ("c", 2, 2, 1)]


def test_repricing_conflicts_equal_a_plain_count(spark, root):
    found = defaultdict(list)
    for r in upload_rows(spark, root).collect():
        found[r.contractid].append((tuple(r.cells[1:]), r.sequencer))
    want = {
        (c, len({i for i, _ in v}), len(v), len({s for _, s in v}))
        for c, v in found.items()
        if len({i for i, _ in v}) > 1
    }
    assert {tuple(r) for r in repricing_conflicts(spark, root).collect()} == want


def test_only_the_latest_completed_order_contradicts_a_status(spark, root):
    contracts = [("c1", C.ATTIVO), ("c2", C.CESSATO), ("c3", C.ATTIVO), ("c4", C.ATTIVO), ("c1", C.ATTIVO)]
    contract = spark.createDataFrame([(*c, "rt") for c in contracts], "id string, status string, recordtypeid string")
    types = spark.createDataFrame([("rt", "TV")], "id string, name string")
    closed, back = "CLOSE_CONTRACT", C.RECONNECTION_TYPE
    orders = [
        ("o1", closed, "COMPLETED", "TV", "2024-01-02 00:00:00", "c1"),
        ("o2", back, "Completato", "TV", "2024-01-02 00:00:00", "c2"),
        ("o3", closed, "COMPLETED", "TV", "2024-01-01 00:00:00", "c3"),
        ("o4", back, "COMPLETED", "TV", "2024-01-02 00:00:00", "c3"),
        ("o5", closed, "COMPLETED", "BB", "2024-01-02 00:00:00", "c4"),
    ]
    order = spark.createDataFrame(
        [(i, t, s, None, o, d, None, c, None) for i, t, s, o, d, c in orders],
        "id string, type string, status string, og_action__c string, offertype__c string, createddate string, "
        "og_schedulateddate__c string, childcontracttv__c string, childcontractbb__c string",
    )
    got = sorted((r.id, r.conflict, r.order_id) for r in status_conflicts(contract, types, order).collect())
    assert got == [("c1", "active_after_closure", "o1"), ("c2", "ceased_after_reconnection", "o2")]
    assert contract_status_conflicts(spark, root).count() > 0
