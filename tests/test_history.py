"""Change log, feed history, silent failures, contract periods and archive gaps."""

from __future__ import annotations

import csv
import datetime as dt
import io
import tracemalloc
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riparo.plans.archive import duckdb_sql as archive_sql
from riparo.plans.archive.delivery import archive_gaps
from riparo.plans.ledger.reports import reject_rates
from riparo.plans.repair import duckdb_sql as repair_sql
from riparo.plans.repair import history as H
from riparo.plans.repair import rules as R
from riparo.plans.repair.feeds import FEED_TARGETS, apply_feed
from riparo.sources.tables import Catalog
from tests.helpers import assert_same


@pytest.mark.parametrize("folder", ["root", "odd_root"])
def test_periods_and_gaps_equal_sql(spark, folder, request):
    where = request.getfixturevalue(folder)
    assert_same(H.contract_state_history(spark, where), where, repair_sql.CONTRACT_STATE_HISTORY)
    assert_same(H.unrepaired_records(spark, where), where, repair_sql.UNREPAIRED_RECORDS)
    assert_same(archive_gaps(spark, where), where, archive_sql.ARCHIVE_GAPS)


def test_change_log_holds_every_difference_that_write_back_makes(spark, root):
    tables = R.crm_tables(spark, root)
    want = set()
    for automation, rule in H.UNLIMITED.items():
        target, _, patches = FEED_TARGETS[rule]
        after = apply_feed(rule, tables[target], R.run_rule(rule, tables))
        before = {r.id: r for r in tables[target].select("id", *patches).collect()}
        for r in after.select("id", *patches).collect():
            want |= {(automation, target, r.id, c, before[r.id][c], r[c]) for c in patches if before[r.id][c] != r[c]}
    got = [tuple(r) for r in H.repair_change_log(spark, root).collect()]
    assert len(got) == len(set(got)) and set(got) == want and want


def test_reject_rates_weigh_runs_by_their_records(spark):
    day = dt.datetime(2024, 1, 2, 23, 59)
    rows = [
        (1, "a", "STARTED", day, 100, None),
        (2, "a", "PARTIAL_FAILURE", day, 10, 5),
        (3, "a", "COMPLETED", day, 90, 7),
        (4, "b", "FAILURE", day, None, None),
        (5, "b", "SKIPPED", day, 0, None),
    ]
    schema = "id long, automation_name string, status string, start_date timestamp_ntz, total_records long, failed_records long"
    ledger = spark.createDataFrame(rows, schema)
    # The open run is closed with other totals; what was fed still counts.
    closed = spark.createDataFrame([(1, "a", "FAILURE", day, 40, 35), *rows[1:]], schema)
    got = {tuple(r) for r in reject_rates(ledger, closed).collect()}
    assert got == {("a", day.date(), 3, 200, 40, 0.2), ("b", day.date(), 1, 0, 0, None)}


def test_null_and_equal_patches_change_nothing(spark):
    contact = spark.createDataFrame([("a", None), ("b", ""), ("c", "x"), ("d", None), ("d", None)], "id string, email string")
    feed = spark.createDataFrame(
        [("a", None), ("b", "y"), ("c", "x"), ("d", "z"), ("d", "q"), (None, "n")], "id string, email_to_update string"
    )
    got = {tuple(r) for r in H.field_changes("contact_email_backfill", contact, feed).collect()}
    assert got == {("b", "email", "", "y"), ("d", "email", None, "q")}


def _files(spark, root):
    """Current audit files, read plainly: (bucket, key) to time, header and records."""
    latest = {}
    for r in Catalog(spark, root).table("audit_put").collect():
        latest[r.bucket, r.key] = max(latest.get((r.bucket, r.key), ()), (r.event_time, r.sequencer, bytes(r.body)))
    out = {}
    for name, (time, _, body) in latest.items():
        header, *rows = [x for x in csv.reader(io.StringIO(body.decode(), newline="")) if x]
        out[name] = time, header, rows
    return out


@pytest.mark.parametrize("folder", ["root", "odd_root"])
def test_history_equals_a_plain_reading_of_the_audit_files(spark, folder, request):
    where = request.getfixturevalue(folder)
    seen = defaultdict(dict)
    for (bucket, key), (time, _, rows) in _files(spark, where).items():
        for row in rows:
            if row[0]:
                seen[key.split("/")[1], row[0]][bucket, key] = time
    want = {(*k, len(v), min(v.values()), max(v.values())) for k, v in seen.items()}
    assert {tuple(r) for r in H.repair_history(spark, where).collect()} == want


def test_files_with_odd_records(spark):
    # Made-up audit files: a quoted line break, an empty id, an empty patch, an older version.
    body = 'id,email_to_update\r\n"a\nb",x\r\n,x\r\nc,\r\nc,\r\nd\r\n'
    rows = [
        ("1", 1, "b", "audit/mail/f.csv", "id,email_to_update\r\nold,x\r\n"),
        ("2", 2, "b", "audit/mail/f.csv", body),
        ("2", 2, "b", "audit/mail/f.csv", body),
        ("3", 3, "b", "audit/mail/g.csv", "id\r\nc\r\n"),
        ("4", 4, "b", "audit/mail/deeper/g.csv", "id\r\nc\r\n"),
        ("5", 5, "b", "audit/mail/empty.csv", ""),
    ]
    puts = spark.createDataFrame(rows, "sequencer string, t long, bucket string, key string, text string").select(
        "sequencer", F.timestamp_seconds("t").alias("event_time"), "bucket", "key", F.col("text").cast(T.BinaryType()).alias("body")
    )
    assert {(r.record_id, r.runs) for r in H.record_history(puts).collect()} == {("a\nb", 1), ("c", 2), ("d", 1)}
    assert H.record_history(puts.limit(0)).count() == 0
    patched = {(r.record_id, r.patched) for r in H.fed_records(puts, puts.where("sequencer = '2'")).collect()}
    assert patched == {("a\nb", True), ("c", False), ("d", False)}


def test_long_audit_files_are_read_record_by_record():
    # A made-up audit file; its parsed cells would take some thirty times its bytes.
    body = ("id,email_to_update\r\n" + "a,b\r\n" * 400_000).encode()
    tracemalloc.start()
    count = sum(patched for _, patched in H._fed_cells(body))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert count == 400_000 and peak < 8 * len(body)
