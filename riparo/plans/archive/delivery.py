"""Delivering selected documents and moving the document-job table forward.

A delivery writes the manifest, copies each selected document from the
object store to a folder named by the minute in Rome, stores the outcomes,
then writes the next job-table state and, last, an empty completion marker.  A
missing file never stops the others, and its job stays ready for the next run.

Selection, outcomes and job state are kept beside the delivered folder.  A
delivery that was cut short goes on from the last of them when it runs again,
and leaves files that already arrived in place.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riparo import config as C
from riparo.functions.dates import as_of_ntz, as_of_text, whole_units_between
from riparo.functions.text import base_name
from riparo.operators.numbering import number_rows
from riparo.operators.sizing import broadcast_if_small
from riparo.plans.archive.selection import (
    has_output,
    manifest_lines,
    select_template,
    window_start,
)
from riparo.session import run_dir
from riparo.sinks.batches import once
from riparo.sinks.delivery import copy_files, write_joined_text, write_marker
from riparo.sinks.stores import Store
from riparo.sources.object_store import in_folder, latest_bodies, list_files, store_usage
from riparo.sources.tables import Catalog

DELIVERY_COLUMNS = ["output_file_name", "source_key", "target_path", "outcome"]


def target_folder(as_of: str) -> str:
    """The delivery folder: ``as_of`` in Europe/Rome as yyyy-MM-dd-HH-mm."""
    t = dt.datetime.strptime(as_of_text(as_of), "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc)
    return t.astimezone(ZoneInfo(C.ARCHIVE_TZ)).strftime("%Y-%m-%d-%H-%M")


def planned_files(
    selection: DataFrame, source_prefix: str, target_root: str, folder: str
) -> DataFrame:
    """One row per distinct source key: output name, source key, target path."""
    out = F.col("output_file_name")
    files = selection.select(
        out,
        F.concat(F.lit(source_prefix), out).alias("source_key"),
        F.concat(F.lit(f"{target_root.rstrip('/')}/{folder}/"), base_name(out)).alias("target_path"),
    )
    return files.dropDuplicates(["source_key"])


def with_bodies(files: DataFrame, object_put: DataFrame, bucket: str) -> DataFrame:
    """Attach the current bytes of each source key (NULL when absent)."""
    keys = files.select(F.lit(bucket).alias("bucket"), F.col("source_key").alias("key"))
    found = latest_bodies(in_folder(object_put, bucket), keys).select(
        F.col("key").alias("source_key"), "body"
    )
    return files.join(found, "source_key", "left")


def deliver(
    spark: SparkSession,
    tables: Catalog,
    template: str,
    target_root: str,
    as_of: str = C.DEFAULT_AS_OF,
    source_bucket: str = C.DOCUMENTS_BUCKET,
    source_prefix: str = C.DOCUMENTS_PREFIX,
    limit: int | None = None,
    parallelism: int | None = None,
    state_root: str | None = None,
) -> dict:
    """Run one delivery end to end; returns outcomes, selection and the next job state.

    Steps, in order: manifest, copies, outcomes stored, job-table state
    written (unless CGA or nothing was transferred), completion marker.
    ``state_root`` keeps what a repeated run needs, by default next to the
    delivered folders.
    """
    target_root = target_root.rstrip("/")
    store, folder = Store(target_root), target_folder(as_of)
    folder_path = f"{target_root}/{folder}"
    state = f"{(state_root or f'{target_root}/_state').rstrip('/')}/{template}-{folder}"
    selection = once(spark, state, "selection", lambda: select_template(tables, template, as_of, limit))
    result = {"folder": folder, "selection": selection, "outcomes": None, "doc_job": None}
    if selection.isEmpty():
        result["outcomes"] = spark.createDataFrame(
            [], "output_file_name string, source_key string, target_path string, outcome string"
        )
        return result
    if not store.exists(f"{folder_path}/{C.MANIFEST_FILE}"):
        write_joined_text(manifest_lines(selection, template), f"{folder_path}/{C.MANIFEST_FILE}")

    def copied() -> DataFrame:
        files = planned_files(selection, source_prefix, target_root, folder)
        done = copy_files(with_bodies(files, tables.object_put, source_bucket), target_root, parallelism)
        return files.join(done.select("source_key", "outcome"), "source_key").select(*DELIVERY_COLUMNS)

    outcomes = result["outcomes"] = once(spark, state, "outcomes", copied)
    if template != "CGA" and not outcomes.where(F.col("outcome") == "transferred").isEmpty():
        result["doc_job"] = once(
            spark, state, "doc_job", lambda: next_job_state(tables.doc_job, selection, outcomes, as_of)
        )
    marker = f"{folder_path}/{C.COMPLETION_MARKER}"
    if not store.exists(marker):
        write_marker(marker)
    return result


def next_job_state(doc_job: DataFrame, selection: DataFrame, outcomes: DataFrame, as_of: str) -> DataFrame:
    """Job table after a delivery.

    Ready jobs whose output was transferred become ARCHIVED; other ready jobs
    of the selected inputs become ARCHIVAL SKIPPED, except the selected jobs
    whose file was missing, which stay READY.  Changed rows get
    ``archival_time = as_of``; everything else is unchanged.
    """
    done = broadcast_if_small(
        outcomes.where(F.col("outcome") == "transferred").select(F.col("output_file_name").alias("_done")).distinct()
    )
    missing = outcomes.where(F.col("outcome") != "transferred").select("output_file_name")
    keep = broadcast_if_small(
        selection.join(missing, "output_file_name", "left_semi").select(F.col("job_id").alias("_kept")).distinct()
    )
    inputs = broadcast_if_small(selection.select(F.col("input_file_name").alias("_sel_in")).distinct())
    j = (
        doc_job.join(done, F.col("output_file_name") == F.col("_done"), "left")
        .join(keep, F.col("id") == F.col("_kept"), "left")
        .join(inputs, F.col("input_file_name") == F.col("_sel_in"), "left")
    )
    ready = F.col("archival_status") == C.DOC_READY
    new_status = (
        F.when(ready & F.col("_done").isNotNull(), F.lit(C.DOC_ARCHIVED))
        .when(ready & F.col("_kept").isNotNull(), F.col("archival_status"))
        .when(ready & F.col("_sel_in").isNotNull(), F.lit(C.DOC_SKIPPED))
        .otherwise(F.col("archival_status"))
    )
    changed = new_status != F.col("archival_status")
    return j.select(
        "id",
        "input_file_name",
        "output_file_name",
        "description",
        "cga",
        new_status.alias("archival_status"),
        "start_date",
        F.when(changed, as_of_ntz(as_of)).otherwise(F.col("archival_time")).alias("archival_time"),
    )


# -------------------------------------------------------------- queries


def archive_delivery(
    spark: SparkSession,
    root: str,
    template: str = "CGA",
    as_of: str = C.DEFAULT_AS_OF,
    target_root: str | None = None,
) -> DataFrame:
    """Deliver a template's selection; one outcome row per distinct source key."""
    target_root = target_root or run_dir(spark, "archive")
    return deliver(spark, Catalog(spark, root), template, target_root, as_of)["outcomes"]


def archive_status_update(
    spark: SparkSession,
    root: str,
    template: str = "CONTRATTO",
    as_of: str = C.DEFAULT_AS_OF,
    target_root: str | None = None,
) -> DataFrame:
    """Next document-job table state after delivering ``template``."""
    if template not in ("CONTRATTO", "DIGITAL", "SOAS"):
        raise ValueError(f"status updates apply to CONTRATTO, DIGITAL or SOAS, not {template}")
    tables = Catalog(spark, root)
    target_root = target_root or run_dir(spark, "archive")
    res = deliver(spark, tables, template, target_root, as_of)
    return res["doc_job"] if res["doc_job"] is not None else tables.doc_job


def archive_delivery_summary(
    spark: SparkSession,
    root: str,
    template: str = "CGA",
    as_of: str = C.DEFAULT_AS_OF,
    target_root: str | None = None,
) -> DataFrame:
    """One row: template, folder, selected rows, transferred and missing files."""
    target_root = target_root or run_dir(spark, "archive")
    res = deliver(spark, Catalog(spark, root), template, target_root, as_of)
    o = res["outcomes"]
    return o.agg(
        F.lit(res["selection"].count()).alias("requested"),
        F.count_if(F.col("outcome") == "transferred").alias("transferred"),
        F.count_if(F.col("outcome") == "missing").alias("missing"),
    ).select(F.lit(template).alias("template"), F.lit(res["folder"]).alias("folder"), "requested", "transferred", "missing")


def archive_batches(spark: SparkSession, root: str, template: str = "CGA", n: int = 4, as_of: str = C.DEFAULT_AS_OF) -> DataFrame:
    """Selected rows cut into ``n`` balanced contiguous batches by source key.

    With q = rows // n and r = rows % n, the first r batches hold q + 1 rows.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    sel = select_template(Catalog(spark, root), template, as_of)
    files = sel.select(F.concat(F.lit(C.DOCUMENTS_PREFIX), F.col("output_file_name")).alias("source_key")).distinct()
    ranked = number_rows(files, [F.col("source_key")], name="_i", start=0)
    total = ranked.count()
    q, r = divmod(total, n)
    i = F.col("_i")
    big = r * (q + 1)
    batch = F.when(i < big, F.floor(i / F.lit(q + 1))).otherwise(
        F.lit(r) + F.floor((i - F.lit(big)) / F.lit(max(q, 1)))
    )
    return ranked.select("source_key", batch.cast("int").alias("batch"))


def archive_backlog(spark: SparkSession, root: str, as_of: str = C.DEFAULT_AS_OF) -> DataFrame:
    """Ready jobs no selection can return, with the first reason that applies.

    Reasons: no_output, no_template, too_old, superseded (a later eligible job
    of the same input and template exists).
    """
    job = Catalog(spark, root).doc_job.where(F.col("archival_status") == C.DOC_READY)
    prefixes = [t.description_prefix for t in C.TEMPLATES.values() if t.description_prefix]
    desc = F.col("description")
    template = F.lit(None).cast("string")
    for p in reversed(prefixes):
        template = F.when(desc.startswith(p), F.lit(p)).otherwise(template)
    job = job.withColumn("_template", template)
    eligible = job.where(has_output() & F.col("_template").isNotNull() & (F.col("start_date") >= window_start(as_of)))
    winners = eligible.groupBy("input_file_name", "_template").agg(
        F.max(F.struct("start_date", "id")).alias("_w")
    ).select("input_file_name", "_template", F.col("_w.id").alias("_winner"))
    j = job.join(winners, ["input_file_name", "_template"], "left")
    reason = (
        F.when(~has_output() | F.col("output_file_name").isNull(), F.lit("no_output"))
        .when(F.col("_template").isNull(), F.lit("no_template"))
        .when(F.col("start_date") < window_start(as_of), F.lit("too_old"))
        .when(F.col("_winner") != F.col("id"), F.lit("superseded"))
    )
    return j.select(
        "id",
        "input_file_name",
        "start_date",
        reason.alias("reason"),
        whole_units_between(F.col("start_date"), as_of_ntz(as_of), 86400).alias("age_days"),
    ).where(F.col("reason").isNotNull())


def missing_documents(spark: SparkSession, root: str) -> DataFrame:
    """Ready jobs whose rendered file is not in the document store."""
    cat = Catalog(spark, root)
    jobs = cat.doc_job.where((F.col("archival_status") == C.DOC_READY) & has_output())
    present = in_folder(cat.object_put, C.DOCUMENTS_BUCKET, C.DOCUMENTS_PREFIX).select("key").distinct()
    keyed = jobs.withColumn("_key", F.concat(F.lit(C.DOCUMENTS_PREFIX), F.col("output_file_name")))
    return keyed.join(present, keyed._key == present.key, "left_anti").select(
        "id", "input_file_name", "output_file_name", "description", "start_date"
    )


def undelivered_inputs(doc_job: DataFrame, object_put: DataFrame) -> DataFrame:
    """Settled inputs none of whose jobs can have been delivered.

    An input is settled when no job of it is ready and some are archived or
    skipped.  A job can have been delivered if it is archived and its document
    had been written by its archival time.
    """
    status = F.col("archival_status")
    written = (
        in_folder(object_put, C.DOCUMENTS_BUCKET, C.DOCUMENTS_PREFIX)
        .groupBy(F.col("key").alias("_key"))
        .agg(F.min("event_time").cast("timestamp_ntz").alias("_written"))
    )
    key = F.when(
        (status == C.DOC_ARCHIVED) & (F.col("output_file_name") != ""),
        F.concat(F.lit(C.DOCUMENTS_PREFIX), F.col("output_file_name")),
    )
    jobs = doc_job.withColumn("_key", key).join(written, "_key", "left")
    inputs = jobs.groupBy("input_file_name").agg(
        F.count_if(status == C.DOC_READY).alias("ready"),
        F.count_if(status == C.DOC_ARCHIVED).alias("archived"),
        F.count_if(status == C.DOC_SKIPPED).alias("skipped"),
        F.count_if(F.col("_written") <= F.col("archival_time")).alias("delivered"),
        F.count("*").alias("jobs"),
        F.max(F.struct("start_date", "id")).alias("last"),
        F.max("archival_time").alias("settled_at"),
    )
    return inputs.where("ready = 0 and archived + skipped > 0 and delivered = 0").select(
        "input_file_name",
        F.when(F.col("archived") == 0, F.lit("only_skipped")).otherwise(F.lit("no_document")).alias("reason"),
        "jobs",
        F.col("last.id").alias("last_job_id"),
        "settled_at",
    )


def archive_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Input files that count as archived although no document of theirs can have been sent."""
    cat = Catalog(spark, root)
    return undelivered_inputs(cat.doc_job, cat.object_put)


def orphan_doc_meta(spark: SparkSession, root: str) -> DataFrame:
    """Metadata rows of no job (orphan) and of jobs with several rows (multiple)."""
    cat = Catalog(spark, root)
    meta = cat.doc_meta.select("ds_id", "job_id").dropDuplicates(["ds_id"])
    per_job = meta.groupBy("job_id").agg(F.count(F.lit(1)).alias("_n"))
    jobs = cat.doc_job.select(F.col("id").alias("_job")).distinct()
    j = meta.join(per_job, "job_id").join(jobs, F.col("job_id") == F.col("_job"), "left")
    issue = F.when(F.col("_job").isNull(), F.lit("orphan")).when(F.col("_n") >= 2, F.lit("multiple"))
    return j.select("ds_id", "job_id", issue.alias("issue")).where(F.col("issue").isNotNull())


def document_store_usage(spark: SparkSession, root: str) -> DataFrame:
    """Current objects, bytes and superseded versions per bucket and top folder."""
    return store_usage(Catalog(spark, root).object_put)


def list_files_query(
    spark: SparkSession, root: str, bucket: str = C.DOCUMENTS_BUCKET, prefix: str = C.DOCUMENTS_PREFIX
) -> DataFrame:
    """Objects currently under ``bucket``/``prefix`` with size, etag, last write, versions."""
    return list_files(Catalog(spark, root).object_put, bucket, prefix)
