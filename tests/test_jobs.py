"""Repair jobs end to end: written files read back exactly, ledger rows, rounds."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riparo import config as C
from riparo.plans.repair import feeds, jobs, workflow
from riparo.plans.repair import rules as R
from riparo.sources.tables import read_table


def _as_text(v) -> str:
    return "" if v is None else str(v)


@pytest.mark.parametrize("automation", sorted(C.AUTOMATIONS))
def test_written_audit_and_feed_read_back_as_the_rule_rows(spark, root, automation):
    rule = C.AUTOMATIONS[automation]
    out = tempfile.mkdtemp(prefix="riparo-job-")
    result = jobs.run_repair_job(spark, root, automation, out_root=out).first()
    rows = R.run_rule(rule, R.crm_tables(spark, root), C.DEFAULT_AS_OF)
    n = rows.count()
    assert result.total_records == n
    if n == 0:
        assert result.status == C.LEDGER_SKIPPED and result.s3_file_name is None
        return
    assert result.status == C.LEDGER_STARTED
    feed = jobs.feed_path(out, rule)
    for path, columns, kind in (
        (result.s3_file_name, R.RULE_COLUMNS[rule], "audit"),
        (feed, R.FEED_COLUMNS[rule], "feed"),
    ):
        text = open(path, encoding="utf-8", newline="").read()
        parsed = list(csv.reader(io.StringIO(text, newline="")))
        assert parsed[0] == list(columns)
        expected = Counter(tuple(_as_text(r[c]) for c in columns) for r in rows.select(*columns).collect())
        assert Counter(tuple(p) for p in parsed[1:]) == expected
        other = tempfile.mkdtemp(prefix="riparo-feed-")
        lines = feeds.feed_csv_lines(spark, root, rules=(rule,), kinds=(kind,), out_root=other).orderBy("line_no").collect()
        assert open(path.replace(out, other), encoding="utf-8", newline="").read() == text
        assert text.split("\r\n")[:-1] == [r.line for r in lines]


def test_second_run_into_the_same_folder_is_refused(spark, root, scratch):
    jobs.run_repair_job(spark, root, "contact_email_fix", out_root=scratch)
    with pytest.raises(FileExistsError):
        jobs.run_repair_job(spark, root, "contact_email_fix", out_root=scratch, as_of="2024-02-11 12:00:00")


def test_ledger_open_appends_one_row_per_automation_after_the_last_id(spark, root):
    before = read_table(spark, root, "run_ledger")
    last = before.agg(F.max("id")).first()[0]
    after = jobs.run_ledger_open(spark, root, out_root=tempfile.mkdtemp(prefix="riparo-open-"))
    new = after.where(F.col("id") > last).collect()
    assert sorted(r.id for r in new) == list(range(last + 1, last + 1 + len(C.AUTOMATIONS)))
    assert sorted(r.automation_name for r in new) == sorted(C.AUTOMATIONS)
    assert after.count() == before.count() + len(C.AUTOMATIONS)
    assert after.where(F.col("id") <= last).exceptAll(before.select(*after.columns)).count() == 0


def test_rounds_stop_when_nothing_changes_and_first_round_is_the_defects(spark, root):
    report = jobs.repair_until_stable(spark, root, out_root=tempfile.mkdtemp(prefix="riparo-rounds-")).collect()
    last = max(r["round"] for r in report)
    assert all(r.changed == 0 for r in report if r["round"] == last)
    assert all(any(r.changed > 0 for r in report if r["round"] == k) for k in range(1, last))
    summary = {r.defect: r.rows for r in feeds.defect_summary(spark, root).collect()}
    assert {r.defect: r.feed_rows for r in report if r["round"] == 1} == summary


def test_workflow_closes_runs_from_their_executions_and_its_feeds_stick(spark, root):
    out = tempfile.mkdtemp(prefix="riparo-flow-")
    given, root = root, tempfile.mkdtemp(prefix="riparo-flow-tables-")
    for name in os.listdir(given):
        if name != "writeback_execution.parquet":
            os.symlink(f"{given}/{name}", f"{root}/{name}")
    # One run each: successful, rejected as a whole, still running, and not captured.
    first = read_table(spark, given, "run_ledger").agg(F.max("id")).first()[0] + 1
    captured = [(C.EXECUTION_SUCCESSFUL, 7), ("Error", 0), (C.EXECUTION_IN_PROGRESS, 0)]
    at = dt.datetime(2030, 1, 1)
    spark.createDataFrame(
        [(f"run-{k}", "flow", first + k, status, at, at, (n, None, 0)) for k, (status, n) in enumerate(captured)],
        "executionId string, flowName string, ledger_id bigint, executionStatus string, startedAt timestamp, lastUpdatedAt"
        " timestamp, executionResult struct<recordsProcessed:bigint,bytesProcessed:bigint,putFailuresCount:bigint>",
    ).write.parquet(f"{root}/writeback_execution.parquet")
    ends = [(C.LEDGER_COMPLETED, "run-0"), (C.LEDGER_FAILURE, "run-1"), (C.LEDGER_STARTED, None), (C.LEDGER_STARTED, None)]
    report = {r.automation_name: r for r in workflow.repair_workflow(spark, root, out_root=out).collect()}
    assert set(report) == set(C.AUTOMATIONS)
    tables = R.crm_tables(spark, root)
    for name, rule in C.AUTOMATIONS.items():
        r = report[name]
        assert r.feed_rows == R.run_rule(rule, tables, C.DEFAULT_AS_OF).count()
        if r.feed_rows:
            assert (r.status, r.execution_id) == ends[r.ledger_id - first]
    patched = dict(tables)
    patched["crm_asset"] = spark.read.parquet(f"{out}/crm/activation_date_fix/crm_asset")
    assert R.run_rule("activation_date_backfill", patched, C.DEFAULT_AS_OF).where(
        F.col("date_to_update").isNotNull()
    ).count() == 0


def test_workflow_runs_a_rule_again_only_when_its_tables_were_patched(spark, root, monkeypatch):
    ran, run = [], R.run_rule

    def counted(name, *args, **more):
        ran.append(name)
        return run(name, *args, **more)

    monkeypatch.setattr(R, "run_rule", counted)
    workflow.repair_workflow(spark, root, out_root=tempfile.mkdtemp(prefix="riparo-again-"))
    # Activation dates are written into the assets, which termination reads.
    assert sorted(ran) == sorted([*C.AUTOMATIONS.values(), "asset_termination"])
