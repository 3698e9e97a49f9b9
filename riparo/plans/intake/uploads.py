"""Upload intake: judge each arriving CSV, register it, quarantine the rejects.

Every file is judged alone, so one bad upload never stops the others.  The
first failing check decides the status, cut to 50 characters.  The same
verdict function serves the batch job and the streaming job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riparo import config as C
from riparo.functions.dates import as_of_text
from riparo.functions.ids import five_digits, uuid_from
from riparo.functions.text import strip_space, truncate
from riparo.plans.intake.quarantine import journal, move
from riparo.session import run_dir
from riparo.sinks.batches import append_changes, committed, read_committed, write_batch_once
from riparo.sources.tables import Catalog
from riparo.sources.uploads import arrivals, counted_rows, file_stats, first_cell, with_records

NAME_PATTERN = r"^(.+?)_(\d{4}_\d{2}_\d{2}_\d{2}_\d{2})\.csv$"
STAMP_PATTERN = "yyyy_MM_dd_HH_mm"
VERDICT_COLUMNS = ["sequencer", "file_name", "job_status", "total_rows"]


def _today(as_of: str) -> str:
    return dt.datetime.strptime(as_of_text(as_of), "%Y-%m-%d %H:%M:%S").strftime("%Y-%m-%d")


def name_parts(file_name: Column) -> tuple[Column, Column, Column, Column]:
    """(matches, prefix, stamp, file_time) of an upload name."""
    matches = file_name.rlike(NAME_PATTERN)
    prefix = F.when(matches, F.regexp_extract(file_name, NAME_PATTERN, 1))
    stamp = F.when(matches, F.regexp_extract(file_name, NAME_PATTERN, 2))
    file_time = F.try_to_timestamp(stamp, F.lit(STAMP_PATTERN)).cast("timestamp_ntz")
    return matches, prefix, stamp, file_time


def judge(arr: DataFrame, as_of: str = C.DEFAULT_AS_OF, row_limit: int = C.DEFAULT_ROW_LIMIT) -> DataFrame:
    """Verdict per arrival: sequencer, file_name, job_status, total_rows, event_time, key."""
    today = _today(as_of)
    r = with_records(arr)
    matches, _, _, file_time = name_parts(F.col("file_name"))
    header_cell = F.lower(strip_space(first_cell(F.col("header"))))
    n = F.size(counted_rows(F.col("data")))
    status = (
        F.when(~matches, F.lit("ERROR: Invalid file name format. Expected <prefix>_yyyy_MM_dd_HH_mm.csv"))
        .when(file_time.isNull(), F.lit("ERROR: Invalid datetime in file name"))
        .when(F.date_format(file_time, "yyyy-MM-dd") != today, F.lit(f"ERROR: File date must match today's date ({today})"))
        .when(F.coalesce(~header_cell.contains("contractid"), F.lit(True)), F.lit("ERROR: CSV must have 'contractid' column"))
        .when(n > row_limit, F.concat(F.lit("ERROR: Row count "), n.cast("string"), F.lit(f" exceeds limit {row_limit}")))
        .otherwise(F.lit(C.UPLOADED))
    )
    out = r.select(
        "sequencer", "file_name", "event_time", "key", "data",
        truncate(status, 50).alias("job_status"),
        n.cast("bigint").alias("_n"),
    )
    return out.select(
        "sequencer", "file_name",
        "job_status",
        F.when(F.col("job_status") == C.UPLOADED, F.col("_n")).otherwise(F.lit(0)).cast("bigint").alias("total_rows"),
        "event_time", "key", "data",
    )


def quarantine_name(file_name: Column, as_of: str) -> Column:
    """``<stem>_error<5 digits><ext>``; stem and ext split at the last dot."""
    has_dot = F.instr(file_name, ".") > 0
    ext = F.when(has_dot, F.concat(F.lit("."), F.substring_index(file_name, ".", -1))).otherwise(F.lit(""))
    stem = file_name.substr(F.lit(1), F.length(file_name) - F.length(ext))
    digits = five_digits(file_name, F.lit(as_of_text(as_of)))
    return F.concat(stem, F.lit("_error"), digits.cast("string"), ext)


def registered_names(verdicts: DataFrame, as_of: str) -> DataFrame:
    """Verdicts with the name they are registered under."""
    name = F.when(F.col("job_status") == C.UPLOADED, F.col("file_name")).otherwise(quarantine_name(F.col("file_name"), as_of))
    return verdicts.withColumn("input_file_name", name)


def registry_changes(verdicts: DataFrame, as_of: str) -> DataFrame:
    """Per registered name: its first verdict (sequencer) and its newest verdict.

    Both are kept with their (event_time, sequencer) order, so states built
    from different sets of verdicts combine in any order.
    """
    named = registered_names(verdicts, as_of)
    order = F.struct(F.col("event_time").alias("t"), F.col("sequencer").alias("s"))
    return named.groupBy("input_file_name").agg(
        F.min(F.struct(order.alias("o"), F.col("sequencer").alias("seq"))).alias("first"),
        F.max(F.struct(order.alias("o"), "job_status", "total_rows")).alias("last"),
    )


def merge_registry(changes: DataFrame) -> DataFrame:
    """One row per name from any collection of changes: the earliest first verdict and
    the newest last one.  Applying the same changes again makes no difference."""
    return changes.groupBy("input_file_name").agg(F.min("first").alias("first"), F.max("last").alias("last"))


def registry_view(state: DataFrame) -> DataFrame:
    """The registry table: (transaction_id, input_file_name, job_status, total_rows).

    The transaction id is fixed by the name and its first upload; status and
    row count come from the newest upload.
    """
    return state.select(
        uuid_from(F.col("input_file_name"), F.col("first.seq")).alias("transaction_id"),
        "input_file_name",
        truncate(F.col("last.job_status"), 50).alias("job_status"),
        F.col("last.total_rows").alias("total_rows"),
    )


def quarantine_moves(verdicts: DataFrame, as_of: str, error_prefix: str = C.UPLOADS_ERROR_PREFIX) -> DataFrame:
    """Rejected arrivals with their source and error-folder target keys."""
    rejected = verdicts.where(F.col("job_status") != C.UPLOADED)
    return rejected.select(
        "sequencer",
        "event_time",
        F.col("key").alias("source_key"),
        F.concat(F.lit(error_prefix), quarantine_name(F.col("file_name"), as_of)).alias("target_key"),
        "job_status",
    )


def accepted_rows(verdicts: DataFrame) -> DataFrame:
    """Data records of accepted uploads with the contract id each targets."""
    ok = verdicts.where(F.col("job_status") == C.UPLOADED)
    recs = ok.select("sequencer", "file_name", F.posexplode(counted_rows(F.col("data"))).alias("_pos", "cells"))
    return recs.select(
        "sequencer", "file_name",
        (F.col("_pos") + 1).cast("int").alias("record_no"),
        strip_space(first_cell(F.col("cells"))).alias("contractid"),
        "cells",
    )


# ------------------------------------------------------------------ queries


def _verdicts(spark: SparkSession, root: str, as_of: str, row_limit: int) -> DataFrame:
    return judge(arrivals(Catalog(spark, root).object_put), as_of, row_limit)


def take_in(arrived: DataFrame, out_root: str, batch_id: int, as_of: str, row_limit: int) -> None:
    """Judge a batch of arrivals, update the registry and move the rejected ones.

    Every step is stored under ``out_root`` once, so a batch that was cut short
    goes on where it stopped.
    """
    spark, base = arrived.sparkSession, f"{out_root}/verdicts"
    write_batch_once(judge(arrived, as_of, row_limit).drop("data"), base, batch_id, "batch")
    verdicts = spark.read.parquet(committed(spark, base, "batch")[batch_id])
    append_changes(registry_changes(verdicts, as_of), f"{out_root}/registry", batch_id, merge_registry)
    move(quarantine_moves(verdicts, as_of), arrived, out_root, batch_id)


def intake(
    spark: SparkSession,
    root: str,
    as_of: str = C.DEFAULT_AS_OF,
    row_limit: int = C.DEFAULT_ROW_LIMIT,
    out_root: str | None = None,
) -> str:
    """Take in the uploads that earlier runs into ``out_root`` have not; returns that folder."""
    out_root = (out_root or run_dir(spark, "intake")).rstrip("/")
    arrived = arrivals(Catalog(spark, root).object_put)
    done, moved = (committed(spark, f"{out_root}/{step}", "batch") for step in ("verdicts", "moves"))
    for batch_id in sorted(set(done) - set(moved)):
        take_in(arrived, out_root, batch_id, as_of, row_limit)
    if done:
        known = read_committed(spark, f"{out_root}/verdicts", "batch").select("sequencer")
        arrived = arrived.join(known, "sequencer", "left_anti")
    if not done or not arrived.isEmpty():
        take_in(arrived, out_root, max(done, default=-1) + 1, as_of, row_limit)
    return out_root


def upload_intake(
    spark: SparkSession,
    root: str,
    as_of: str = C.DEFAULT_AS_OF,
    row_limit: int = C.DEFAULT_ROW_LIMIT,
    out_root: str | None = None,
) -> DataFrame:
    """Take in all uploads; one verdict per arrival: sequencer, file_name, job_status, total_rows."""
    folder = intake(spark, root, as_of, row_limit, out_root)
    return read_committed(spark, f"{folder}/verdicts", "batch").select(*VERDICT_COLUMNS)


def upload_name_check(spark: SparkSession, root: str, as_of: str = C.DEFAULT_AS_OF) -> DataFrame:
    """Per distinct upload name: prefix, stamp, parsed time and verdict."""
    names = arrivals(Catalog(spark, root).object_put).select("file_name").distinct()
    matches, prefix, stamp, file_time = name_parts(F.col("file_name"))
    verdict = (
        F.when(~matches, F.lit("bad_name"))
        .when(file_time.isNull(), F.lit("bad_datetime"))
        .when(F.date_format(file_time, "yyyy-MM-dd") != _today(as_of), F.lit("not_today"))
        .otherwise(F.lit("ok"))
    )
    return names.select("file_name", prefix.alias("prefix"), stamp.alias("stamp"), file_time.alias("file_time"), verdict.alias("verdict"))


def upload_file_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival: header cell, records after the header, data rows and bytes."""
    return file_stats(arrivals(Catalog(spark, root).object_put))


def registry_upsert(spark: SparkSession, root: str, as_of: str = C.DEFAULT_AS_OF, row_limit: int = C.DEFAULT_ROW_LIMIT) -> DataFrame:
    """The upload registry built from an empty start by every verdict."""
    return registry_view(merge_registry(registry_changes(_verdicts(spark, root, as_of, row_limit), as_of)))


def quarantine_uploads(
    spark: SparkSession,
    root: str,
    as_of: str = C.DEFAULT_AS_OF,
    row_limit: int = C.DEFAULT_ROW_LIMIT,
    out_root: str | None = None,
) -> DataFrame:
    """Take in all uploads; the moves of rejected ones to the error folder."""
    moved = journal(spark, intake(spark, root, as_of, row_limit, out_root))
    return moved.select("sequencer", "source_key", "target_key", "job_status")


def upload_rows(spark: SparkSession, root: str, as_of: str = C.DEFAULT_AS_OF, row_limit: int = C.DEFAULT_ROW_LIMIT) -> DataFrame:
    """Data records of accepted uploads, ready for the repricing work."""
    return accepted_rows(_verdicts(spark, root, as_of, row_limit))


def conflicting_instructions(rows: DataFrame) -> DataFrame:
    """Contracts that upload records (sequencer, contractid, cells) target with different instructions.

    An instruction is the list of cells after the first.  Equal ones are
    counted together first, so a contract named very often costs no task more.
    """
    rest = F.slice("cells", F.lit(2), F.greatest(F.size("cells") - 1, F.lit(0)))
    each = rows.groupBy("contractid", rest.alias("instruction"), "sequencer").agg(F.count("*").alias("n"))
    return (
        each.groupBy("contractid")
        .agg(
            F.count_distinct("instruction").alias("instructions"),
            F.sum("n").alias("records"),
            F.count_distinct("sequencer").alias("uploads"),
        )
        .where("instructions > 1")
    )


def repricing_conflicts(spark: SparkSession, root: str, as_of: str = C.DEFAULT_AS_OF, row_limit: int = C.DEFAULT_ROW_LIMIT) -> DataFrame:
    """Contracts that accepted uploads would reprice in more than one way."""
    return conflicting_instructions(upload_rows(spark, root, as_of, row_limit))


def upload_unknown_contracts(spark: SparkSession, root: str, as_of: str = C.DEFAULT_AS_OF, row_limit: int = C.DEFAULT_ROW_LIMIT) -> DataFrame:
    """Contract ids of accepted uploads that match no CRM contract, per file."""
    cat = Catalog(spark, root)
    rows = accepted_rows(judge(arrivals(cat.object_put), as_of, row_limit))
    ids = cat.crm_contract.select(F.col("id").alias("contractid")).distinct()
    unknown = rows.join(ids, "contractid", "left_anti")
    return unknown.groupBy("file_name", "contractid").agg(F.count(F.lit(1)).alias("occurrences"))


def upload_daily_summary(spark: SparkSession, root: str, as_of: str = C.DEFAULT_AS_OF, row_limit: int = C.DEFAULT_ROW_LIMIT) -> DataFrame:
    """Per arrival day and status: files and accepted rows."""
    v = _verdicts(spark, root, as_of, row_limit)
    return v.groupBy(F.to_date("event_time").alias("day"), "job_status").agg(
        F.count(F.lit(1)).alias("files"), F.sum("total_rows").cast("bigint").alias("rows")
    )
