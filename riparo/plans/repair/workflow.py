"""The scheduled repair chain, end to end, as Spark jobs.

For each automation: run the rule and write audit and feed, open a ledger
row, and apply the feed to the CRM tables (the next table states).  Ledger rows
are then closed from the captured write-back executions and their error logs;
a run whose execution is not captured or not finished stays open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riparo import config as C
from riparo.operators.patch import one_per_key
from riparo.plans.ledger.reports import close_ledger, closing_logs
from riparo.plans.repair import rules as R
from riparo.plans.repair.feeds import FEED_TARGETS, apply_feed, changed_by_feed
from riparo.plans.repair.jobs import open_runs
from riparo.session import run_dir
from riparo.sources.tables import Catalog


def repair_workflow(spark: SparkSession, root: str, as_of: str = C.DEFAULT_AS_OF, out_root: str | None = None) -> DataFrame:
    """Run the four repairs, apply their feeds and close the runs that are finished.

    Returns one row per automation: automation_name, ledger_id, status,
    feed_rows, changed (records whose stored values the feed changes),
    execution_id (null while the run is open).
    """
    out_root = (out_root or run_dir(spark, "repair_workflow")).rstrip("/")
    records, ledger, new = open_runs(spark, root, list(C.AUTOMATIONS), as_of, f"{out_root}/runs")
    tables = R.crm_tables(spark, root)
    state, patched = dict(tables), set()
    report = []
    new_rows = {r.automation_name: r.id for r in new.select("automation_name", "id").collect()}
    for rec in records:
        name = rec["automation_name"]
        rule = C.AUTOMATIONS[name]
        ledger_id = new_rows[name]
        if rec["status"] != C.LEDGER_STARTED:
            report.append((name, ledger_id, rec["status"], rec["total_records"] or 0, 0))
            continue
        # The rows of the run still hold unless an earlier repair patched a table that the rule reads.
        stale = patched.intersection(R.RULE_TABLES[rule])
        feed = R.run_rule(rule, state, as_of).checkpoint() if stale else rec["rows"]
        target = FEED_TARGETS[rule][0]
        changed = changed_by_feed(rule, state[target], feed).count()
        single = state[target] if target in patched else one_per_key(state[target], "id")
        nxt = apply_feed(rule, single, feed, unique=True)
        path = f"{out_root}/crm/{name}/{target}"
        nxt.write.mode("errorifexists").parquet(path)
        state[target] = spark.read.parquet(path)
        patched.add(target)
        report.append((name, ledger_id, None, rec["total_records"], changed))
    cat = Catalog(spark, root)
    full = ledger.select(*new.columns).unionByName(new)
    logs = closing_logs(cat.object_put, cat.writeback_execution, full)
    closed = close_ledger(full, cat.writeback_execution, logs.counts())
    closed.write.mode("errorifexists").parquet(f"{out_root}/run_ledger")
    final = spark.read.parquet(f"{out_root}/run_ledger").select(
        "id", F.col("status").alias("final_status"), "execution_id"
    )
    out = spark.createDataFrame(
        report, "automation_name string, ledger_id bigint, status string, feed_rows bigint, changed bigint"
    )
    return out.join(final, out.ledger_id == final.id, "left").select(
        "automation_name", "ledger_id", F.coalesce("final_status", "status").alias("status"), "feed_rows", "changed", "execution_id"
    )
