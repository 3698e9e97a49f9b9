"""Running repair rules end to end: audit and feed files, run-ledger rows, rounds.

A run computes the rule's rows once (checkpointed to the shared folder),
writes the dated audit CSV and the fixed-path feed CSV from them, and opens a
run-ledger row with the feed's row count.  The ledger is append-only: new
rows go to their own folder next to the ledger that was read.
"""

from __future__ import annotations

import datetime as dt
import traceback
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riparo import config as C
from riparo.functions.dates import as_of_text
from riparo.operators.patch import one_per_key
from riparo.plans.repair import rules as R
from riparo.plans.repair.feeds import FEED_TARGETS, apply_feed, audit_path, changed_by_feed, feed_path
from riparo.session import is_dir, run_dir
from riparo.sinks.csv_files import render_csv_lines, write_lines
from riparo.sinks.stores import Store
from riparo.sources.tables import read_table

LEDGER_SCHEMA = (
    "id bigint, automation_name string, status string, start_date timestamp_ntz, "
    "end_date timestamp_ntz, stack_trace string, total_records bigint, s3_file_name string, "
    "execution_id string, passed_records bigint, failed_records bigint"
)
RUN_RESULT_SCHEMA = (
    "automation_name string, status string, total_records bigint, s3_file_name string, "
    "stack_trace string"
)


def _as_of_dt(as_of: str) -> dt.datetime:
    return dt.datetime.strptime(as_of_text(as_of), "%Y-%m-%d %H:%M:%S")


def write_rule_files(rows: DataFrame, rule: str, out_root: str, as_of: str) -> tuple[str, int]:
    """Write the audit and feed CSV of ``rows``; returns (audit path, feed row count).

    ``rows`` should be materialised (checkpointed) so both files and the count
    read the same rows without recomputing the rule.
    """
    audit = audit_path(out_root, rule, as_of)
    lines = render_csv_lines(rows, R.RULE_COLUMNS[rule])
    write_lines(lines, audit)
    if R.FEED_COLUMNS[rule] != R.RULE_COLUMNS[rule]:
        lines = render_csv_lines(rows, R.FEED_COLUMNS[rule])
    write_lines(lines, feed_path(out_root, rule))
    return audit, rows.count()


def run_rule_to_files(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    automation_name: str,
    out_root: str,
    as_of: str = C.DEFAULT_AS_OF,
) -> dict:
    """Run one automation; returns its run record (status, total_records, ...).

    A run that gave rows also holds them, under ``rows``.

    Each run of a rule needs an ``out_root`` of its own: FileExistsError says
    that it already holds a feed.
    """
    if automation_name not in C.AUTOMATIONS:
        raise ValueError(f"unknown automation: {automation_name}")
    rule = C.AUTOMATIONS[automation_name]
    for path in (audit_path(out_root, rule, as_of), feed_path(out_root, rule)):
        if Store(out_root).exists(path):
            raise FileExistsError(path)
    record = {"automation_name": automation_name}
    try:
        rows = R.run_rule(rule, tables, as_of).checkpoint(eager=True)
        audit, total = write_rule_files(rows, rule, out_root, as_of)
    except Exception as exc:  # a failing rule is recorded, not raised
        record.update(
            status=C.LEDGER_FAILED,
            total_records=None,
            s3_file_name=None,
            stack_trace="".join(traceback.format_exception_only(type(exc), exc)).strip(),
        )
        return record
    if total == 0:
        record.update(
            status=C.LEDGER_SKIPPED, total_records=0, s3_file_name=None, stack_trace=C.NO_RECORDS_NOTE
        )
    else:
        record.update(status=C.LEDGER_STARTED, total_records=total, s3_file_name=audit, stack_trace=None, rows=rows)
    return record


def ledger_rows(spark: SparkSession, records: list[dict], first_id: int, as_of: str) -> DataFrame:
    """New ledger rows for run records, with ids from ``first_id`` on."""
    start = _as_of_dt(as_of)
    rows = []
    for i, r in enumerate(records):
        skipped = r["status"] == C.LEDGER_SKIPPED
        rows.append(
            (
                first_id + i,
                r["automation_name"],
                r["status"],
                start,
                start if skipped else None,
                r["stack_trace"],
                r["total_records"],
                r["s3_file_name"],
                None,
                None,
                None,
            )
        )
    return spark.createDataFrame(rows, LEDGER_SCHEMA)


def open_runs(
    spark: SparkSession,
    root: str,
    automation_names: list[str],
    as_of: str = C.DEFAULT_AS_OF,
    out_root: str | None = None,
) -> tuple[list[dict], DataFrame, DataFrame]:
    """Run automations, append their ledger rows; returns (records, ledger read, new rows).

    New ids follow those of the ledger and of earlier runs into ``out_root``.
    """
    out_root = out_root or run_dir(spark, "repair")
    tables = R.crm_tables(spark, root)
    ledger = read_table(spark, root, "run_ledger")
    records = [run_rule_to_files(spark, tables, n, out_root, as_of) for n in automation_names]
    appended = f"{out_root.rstrip('/')}/run_ledger_appended"
    ids = ledger.select("id")
    if is_dir(spark, appended):
        ids = ids.union(spark.read.schema(LEDGER_SCHEMA).parquet(appended).select("id"))
    last = ids.agg(F.max("id")).first()[0]
    new = ledger_rows(spark, records, int(last or 0) + 1, as_of)
    new.write.mode("append").parquet(appended)
    return records, ledger, new


def run_repair_job(
    spark: SparkSession,
    root: str,
    automation_name: str = "activation_date_fix",
    as_of: str = C.DEFAULT_AS_OF,
    out_root: str | None = None,
) -> DataFrame:
    """Run one named repair end to end and return its run record as one row."""
    records, _, _ = open_runs(spark, root, [automation_name], as_of, out_root)
    r = records[0]
    return spark.createDataFrame(
        [(r["automation_name"], r["status"], r["total_records"], r["s3_file_name"], r["stack_trace"])],
        RUN_RESULT_SCHEMA,
    )


def run_ledger_open(
    spark: SparkSession, root: str, as_of: str = C.DEFAULT_AS_OF, out_root: str | None = None
) -> DataFrame:
    """The ledger after opening one row for each of the four repair automations."""
    _, ledger, new = open_runs(spark, root, list(C.AUTOMATIONS), as_of, out_root)
    return ledger.select(*new.columns).unionByName(new)


# ------------------------------------------------------------- until stable

ROUND_RULES = {
    "activation_date": "activation_date_backfill",
    "asset_termination": "asset_termination",
    "contact_email": "contact_email_backfill",
    "termination_reason": "termination_reason_candidates",
}


def repair_until_stable(
    spark: SparkSession,
    root: str,
    as_of: str = C.DEFAULT_AS_OF,
    out_root: str | None = None,
) -> DataFrame:
    """Apply all four repairs round after round until a round changes nothing.

    Each round's table states are written to their own folder and read back,
    so no round reads a table it is writing and lineage stays short.  The tables
    are first stored with one row per id, which every round then relies on.
    Returns (round, defect, feed_rows, changed) per round and rule.
    """
    out_root = (out_root or run_dir(spark, "until_stable")).rstrip("/")
    state = R.crm_tables(spark, root)
    patched = ("crm_asset", "crm_contact", "crm_contract")

    def stored(table: DataFrame, path: str) -> DataFrame:
        table.write.mode("errorifexists").parquet(path)
        return spark.read.schema(table.schema).parquet(path)

    for name in patched:
        state[name] = stored(one_per_key(state[name], "id"), f"{out_root}/start/{name}")
    report = []
    for rnd in count(1):
        feeds = {d: R.run_rule(rule, state, as_of).checkpoint(eager=True) for d, rule in ROUND_RULES.items()}
        nxt, total_changed = dict(state), 0
        for defect, rule in ROUND_RULES.items():
            table = FEED_TARGETS[rule][0]
            # No two rules patch the same column, so each is held against the state before the round.
            changed = changed_by_feed(rule, state[table], feeds[defect]).count()
            total_changed += changed
            report.append((rnd, defect, feeds[defect].count(), changed))
            if changed:
                nxt[table] = apply_feed(rule, nxt[table], feeds[defect], unique=True)
        for name in patched:
            nxt[name] = stored(nxt[name], f"{out_root}/round_{rnd}/{name}")
        state = nxt
        if total_changed == 0:
            break
    return spark.createDataFrame(report, "round int, defect string, feed_rows bigint, changed bigint")
