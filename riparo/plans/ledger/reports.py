"""Error-log reports, write-back execution state and run-ledger reconciliation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riparo import config as C
from riparo.functions.csvtext import csv_cell
from riparo.functions.dates import as_of_ntz, as_of_text, whole_units_between
from riparo.operators.latest import pick_top
from riparo.operators.numbering import number_rows
from riparo.session import run_dir
from riparo.sinks.batches import append_changes, committed, read_changes
from riparo.sinks.delivery import write_text_files
from riparo.sources.error_logs import ErrorLogs, error_log_objects
from riparo.sources.tables import Catalog

FLAT_COLUMNS = ["executionId", "object_key", "line_no", "detail_no", "error_no", "field", "value"]
LEDGER_COLUMNS = [
    "id", "automation_name", "status", "start_date", "end_date", "stack_trace", "total_records",
    "s3_file_name", "execution_id", "passed_records", "failed_records",
]


# ---------------------------------------------------------------- error logs


def error_log_flatten(spark: SparkSession, root: str) -> DataFrame:
    """One row per merged failed record, error and field (long form)."""
    return ErrorLogs(Catalog(spark, root).object_put).flatten().select(*FLAT_COLUMNS)


def error_log_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Error-log lines and details that could not be read, with the reason."""
    return ErrorLogs(Catalog(spark, root).object_put).rejects()


def writeback_error_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per execution with logs: error rows, failed records, bad lines and details."""
    return ErrorLogs(Catalog(spark, root).object_put).counts()


def key_union(flat: DataFrame) -> DataFrame:
    """Per execution, the distinct field names ranked in code-point order.

    The window runs over distinct names only, which are few per execution.
    """
    names = flat.select("executionId", "field").distinct()
    w = Window.partitionBy("executionId").orderBy("field")
    return names.withColumn("position", F.row_number().over(w).cast("int"))


def error_key_union(spark: SparkSession, root: str) -> DataFrame:
    """The failed-record report header of each execution: (executionId, field, position)."""
    return key_union(ErrorLogs(Catalog(spark, root).object_put).flatten())


def report_lines(logs: ErrorLogs) -> DataFrame:
    """(executionId, line_no, line) of each execution's failed-record CSV."""
    keys = key_union(logs.flatten())
    headers = keys.groupBy("executionId").agg(
        F.array_sort(F.collect_list(F.struct("position", "field"))).alias("_h")
    ).select("executionId", F.transform("_h", lambda s: s["field"]).alias("fields"))
    header_lines = headers.select(
        "executionId",
        F.lit(0).cast("int").alias("line_no"),
        F.array_join(F.transform("fields", lambda f: csv_cell(f)), ",").alias("line"),
    )
    rows = logs.merged.join(headers, "executionId")
    cells = F.transform("fields", lambda f: csv_cell(F.coalesce(F.try_element_at(F.col("merged"), f), F.lit(""))))
    data = rows.select(
        "executionId", "object_key", "line_no", "detail_no", "error_no",
        F.array_join(cells, ",").alias("line"),
    )
    numbered = number_rows(
        data,
        [F.col("object_key"), F.col("line_no"), F.col("detail_no"), F.col("error_no")],
        groups=["executionId"],
        name="_n",
    )
    return header_lines.unionByName(numbered.select("executionId", F.col("_n").alias("line_no"), "line"))


def failed_records_report(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write each execution's failed-record CSV; returns their lines."""
    lines = report_lines(ErrorLogs(Catalog(spark, root).object_put)).checkpoint()
    write_failed_record_files(lines, out_root or run_dir(spark, "failed_records"))
    return lines


def write_failed_record_files(lines: DataFrame, out_root: str) -> str:
    """Write ``failed_records_<executionId>.csv`` (CRLF line ends) for each execution; returns their folder."""
    folder = f"{out_root.rstrip('/')}/failed_records"
    path = F.concat(F.lit(f"{folder}/failed_records_"), F.col("executionId"), F.lit(".csv"))
    write_text_files(lines.withColumn("path", path), folder)
    return folder


def approx_failed_record_ids(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct rejected record ids (field Id) per write-back flow."""
    cat = Catalog(spark, root)
    ids = ErrorLogs(cat.object_put).flatten().where(F.col("field") == "Id").select("executionId", "value")
    flows = cat.writeback_execution.select("executionId", "flowName").distinct()
    j = ids.join(flows, "executionId", "left")
    return j.groupBy(F.coalesce(F.col("flowName"), F.lit("unknown")).alias("flow")).agg(
        F.approx_count_distinct("value", rsd).cast("double").alias("approx_ids")
    )


# ----------------------------------------------------------------- executions


def _capture_rank() -> list[Column]:
    """Smallest for the latest capture; ties prefer a final status, then the smaller status text."""
    return [
        -F.unix_micros(F.col("lastUpdatedAt")),
        F.col("executionStatus") == C.EXECUTION_IN_PROGRESS,
        F.col("executionStatus"),
    ]


def merge_captures(execution: DataFrame) -> DataFrame:
    """The latest capture of each execution, with the columns of the captures."""
    payload = [c for c in execution.columns if c != "executionId"]
    latest = pick_top(execution, ["executionId"], _capture_rank(), payload, smallest=True)
    return latest.select(*execution.columns)


def latest_captures(execution: DataFrame) -> DataFrame:
    """Current state per execution, as its latest capture gives it."""
    e = execution.select(
        "executionId", "flowName", "ledger_id", "executionStatus", "startedAt", "lastUpdatedAt",
        F.col("executionResult.recordsProcessed").alias("records_processed"),
        F.col("executionResult.putFailuresCount").alias("put_failures"),
    )
    return pick_top(
        e, ["executionId"], _capture_rank(),
        ["flowName", "ledger_id", "executionStatus", "startedAt", "lastUpdatedAt", "records_processed", "put_failures"],
        smallest=True,
    )


def execution_latest_state(spark: SparkSession, root: str) -> DataFrame:
    return latest_captures(Catalog(spark, root).writeback_execution).select(
        "executionId", "flowName", "ledger_id", "executionStatus", "startedAt", "lastUpdatedAt",
        "records_processed", "put_failures",
    )


def run_execution(execution: DataFrame) -> DataFrame:
    """Per ledger id, the current state of its most recently updated execution."""
    cur = latest_captures(execution)
    return pick_top(
        cur, ["ledger_id"], [F.col("lastUpdatedAt"), F.col("executionId")],
        ["executionId", "executionStatus", "lastUpdatedAt", "startedAt", "records_processed"],
    )


def recent_executions_per_flow(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` most recently started executions of each flow.

    ``row_number`` with a rank filter becomes a group limit that keeps at most
    ``n`` rows per flow in each task before the shuffle.
    """
    cur = latest_captures(Catalog(spark, root).writeback_execution)
    w = Window.partitionBy("flowName").orderBy(F.col("startedAt").desc(), F.col("executionId").asc())
    ranked = cur.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
    return ranked.select("flowName", "rank", "executionId", "executionStatus", "startedAt")


# --------------------------------------------------------------------- ledger


def _day_bounds(as_of: str) -> tuple[str, str]:
    d = dt.datetime.strptime(as_of_text(as_of), "%Y-%m-%d %H:%M:%S").date()
    return f"{d} 00:00:00", f"{d + dt.timedelta(days=1)} 00:00:00"


def latest_run_today(spark: SparkSession, root: str, as_of: str = C.DEFAULT_AS_OF) -> DataFrame:
    """Per automation, the newest ledger row started on the as_of day."""
    lo, hi = _day_bounds(as_of)
    ledger = Catalog(spark, root).run_ledger.where(
        (F.col("start_date") >= as_of_ntz(lo)) & (F.col("start_date") < as_of_ntz(hi))
    )
    return pick_top(
        ledger, ["automation_name"], [F.col("start_date"), F.col("id")], ["id", "start_date", "status"]
    ).select("automation_name", "id", "start_date", "status")


def ledger_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Runs by status and record totals per automation and UTC day."""
    ledger = Catalog(spark, root).run_ledger
    s = F.col("status")
    counts = [
        F.count_if(s == v).alias(name)
        for name, v in (
            ("started", C.LEDGER_STARTED), ("completed", C.LEDGER_COMPLETED), ("partial", C.LEDGER_PARTIAL),
            ("failure", C.LEDGER_FAILURE), ("skipped", C.LEDGER_SKIPPED), ("failed", C.LEDGER_FAILED),
        )
    ]
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("total_records", "passed_records", "failed_records")]
    return ledger.groupBy("automation_name", F.to_date("start_date").alias("day")).agg(
        F.count(F.lit(1)).alias("runs"), *counts, *sums
    )


def stale_open_runs(spark: SparkSession, root: str, as_of: str = C.DEFAULT_AS_OF, max_age_hours: int = 24) -> DataFrame:
    """Open ledger rows older than ``max_age_hours`` with no execution or one still in progress."""
    cat = Catalog(spark, root)
    cutoff = as_of_ntz(as_of) - F.expr(f"INTERVAL {int(max_age_hours)} HOURS")
    open_rows = cat.run_ledger.where((F.col("status") == C.LEDGER_STARTED) & (F.col("start_date") < cutoff))
    ex = run_execution(cat.writeback_execution)
    j = open_rows.join(ex, open_rows.id == ex.ledger_id, "left")
    state = F.when(F.col("executionId").isNull(), F.lit("none")).when(
        F.col("executionStatus") == C.EXECUTION_IN_PROGRESS, F.lit(C.EXECUTION_IN_PROGRESS)
    )
    return j.select(
        "id", "automation_name", "start_date", state.alias("state"),
        whole_units_between(F.col("start_date"), as_of_ntz(as_of), 3600).alias("age_hours"),
    ).where(F.col("state").isNotNull())


def close_ledger(ledger: DataFrame, execution: DataFrame, counts: DataFrame) -> DataFrame:
    """Next ledger state: open rows with a finished execution get their outcome.

    ``counts`` has executionId and failed_records (details with at least one
    error row).  Other rows are returned unchanged.
    """
    ex = run_execution(execution).join(
        counts.select("executionId", F.col("failed_records").alias("_failed")), "executionId", "left"
    ).select(
        F.col("ledger_id").alias("_lid"), F.col("executionId").alias("_eid"), F.col("executionStatus").alias("_st"),
        F.col("lastUpdatedAt").alias("_upd"), F.coalesce(F.col("records_processed"), F.lit(0)).alias("_processed"),
        F.coalesce(F.col("_failed"), F.lit(0)).alias("_failed"),
    )
    j = ledger.join(ex, ledger.id == ex._lid, "left")
    closing = (F.col("status") == C.LEDGER_STARTED) & F.col("_eid").isNotNull() & (F.col("_st") != C.EXECUTION_IN_PROGRESS)
    ok = (F.col("_failed") == 0) & (F.col("_st") == C.EXECUTION_SUCCESSFUL)
    passed_bad = F.col("_processed") - F.col("_failed")
    status = F.when(~closing, F.col("status")).when(ok, F.lit(C.LEDGER_COMPLETED)).when(
        passed_bad == 0, F.lit(C.LEDGER_FAILURE)
    ).otherwise(F.lit(C.LEDGER_PARTIAL))
    return j.select(
        "id",
        "automation_name",
        status.alias("status"),
        "start_date",
        F.when(closing, F.col("_upd").cast("timestamp_ntz")).otherwise(F.col("end_date")).alias("end_date"),
        F.when(~closing, F.col("stack_trace")).when(ok, F.lit(C.SUCCESS_NOTE)).otherwise(F.lit(C.FAILURE_NOTE)).alias("stack_trace"),
        F.when(closing, F.col("_processed")).otherwise(F.col("total_records")).cast("bigint").alias("total_records"),
        "s3_file_name",
        F.when(closing, F.col("_eid")).otherwise(F.col("execution_id")).alias("execution_id"),
        F.when(~closing, F.col("passed_records")).when(ok, F.col("_processed")).otherwise(passed_bad).cast("bigint").alias("passed_records"),
        F.when(~closing | ok, F.col("failed_records")).otherwise(F.col("_failed")).cast("bigint").alias("failed_records"),
    )


def closing_logs(object_put: DataFrame, execution: DataFrame, ledger: DataFrame) -> ErrorLogs:
    """Error logs of the finished executions of open ledger rows."""
    finished = run_execution(execution).where(F.col("executionStatus") != C.EXECUTION_IN_PROGRESS)
    open_runs = ledger.where(F.col("status") == C.LEDGER_STARTED).select(F.col("id").alias("ledger_id"))
    closable = finished.join(open_runs, "ledger_id", "left_semi")
    return ErrorLogs(objects=error_log_objects(object_put, executions=closable)).checkpointed()


def merge_closings(found: DataFrame) -> DataFrame:
    """One closing per ledger row."""
    return found.dropDuplicates(["id"])


def with_closings(ledger: DataFrame, closings: DataFrame | None) -> DataFrame:
    """The ledger with its open rows closed as earlier runs found."""
    if closings is None:
        return ledger.select(*LEDGER_COLUMNS)
    known = closings.select("id", F.struct(*LEDGER_COLUMNS).alias("_closed"))
    closed = (F.col("status") == C.LEDGER_STARTED) & F.col("_closed").isNotNull()
    columns = [F.when(closed, F.col("_closed")[c]).otherwise(F.col(c)).alias(c) for c in LEDGER_COLUMNS]
    return ledger.join(known, "id", "left").select(*columns)


def run_ledger_close(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Reconcile open ledger rows with finished executions and their error logs.

    Writes the failed-record CSV of each closed execution with errors, then
    appends the closings under ``out_root``, and returns the whole ledger.  A
    later run there starts from these closings, so that it reads the logs of
    newly finished executions alone.
    """
    cat = Catalog(spark, root)
    out_root = (out_root or run_dir(spark, "ledger_close")).rstrip("/")
    base = f"{out_root}/closings"
    ledger = with_closings(cat.run_ledger, read_changes(spark, base, merge_closings))
    logs = closing_logs(cat.object_put, cat.writeback_execution, ledger)
    started = ledger.where(F.col("status") == C.LEDGER_STARTED)
    closed = close_ledger(started, cat.writeback_execution, logs.counts()).where(F.col("status") != C.LEDGER_STARTED)
    closed = closed.checkpoint()
    lines = report_lines(logs).join(closed.select(F.col("execution_id").alias("executionId")).distinct(), "executionId", "left_semi")
    write_failed_record_files(lines, out_root)
    append_changes(closed, base, max(committed(spark, base, "batch"), default=-1) + 1, merge_closings)
    return with_closings(cat.run_ledger, read_changes(spark, base, merge_closings))


def reject_rates(ledger: DataFrame, closed: DataFrame) -> DataFrame:
    """Per flow and day, how many of the fed records the CRM rejected.

    ``ledger`` gives the records fed, ``closed`` (the ledger after closing) the
    outcome of each run.
    """
    fed = ledger.select("id", F.coalesce("total_records", F.lit(0)).alias("fed"))
    done = closed.where(F.col("status").isin(C.LEDGER_COMPLETED, C.LEDGER_PARTIAL, C.LEDGER_FAILURE))
    rejected = F.when(F.col("status") != C.LEDGER_COMPLETED, F.col("failed_records"))
    days = done.join(fed, "id").groupBy(F.col("automation_name").alias("flow"), F.to_date("start_date").alias("day"))
    sums = days.agg(
        F.count("*").alias("runs"),
        F.sum("fed").alias("fed_records"),
        F.sum(F.coalesce(rejected, F.lit(0))).alias("rejected_records"),
    )
    return sums.withColumn("reject_rate", F.try_divide(F.col("rejected_records").cast("double"), F.col("fed_records")))


def writeback_reject_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of fed records that the CRM rejected, per flow and day."""
    return reject_rates(Catalog(spark, root).run_ledger, run_ledger_close(spark, root))
