"""Archive selection, manifest bytes, delivery outcomes and the job-table update."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from riparo import config as C
from riparo.plans.archive import delivery as D
from riparo.plans.archive import duckdb_sql as SQL
from riparo.plans.archive import selection as S
from riparo.sinks.delivery import copy_files, write_joined_text
from tests.helpers import assert_same, rows_of_spark

CASES = [
    (S.archive_select_contract, SQL.ARCHIVE_SELECT_CONTRACT),
    (S.archive_select_digital, SQL.ARCHIVE_SELECT_DIGITAL),
    (S.archive_select_work_order, SQL.ARCHIVE_SELECT_WORK_ORDER),
    (S.archive_select_config, SQL.ARCHIVE_SELECT_CONFIG),
    (S.archive_manifest, SQL.ARCHIVE_MANIFEST),
    (D.archive_batches, SQL.ARCHIVE_BATCHES),
    (D.archive_delivery_summary, SQL.ARCHIVE_DELIVERY_SUMMARY),
    (D.archive_status_update, SQL.ARCHIVE_STATUS_UPDATE),
    (D.archive_backlog, SQL.ARCHIVE_BACKLOG),
    (D.missing_documents, SQL.MISSING_DOCUMENTS),
    (D.orphan_doc_meta, SQL.ORPHAN_DOC_META),
    (D.document_store_usage, SQL.DOCUMENT_STORE_USAGE),
    (D.list_files_query, SQL.LIST_FILES),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, root, query, sql):
    assert_same(query(spark, root), root, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_on_odd_rows(spark, odd_root, query, sql):
    assert_same(query(spark, odd_root), odd_root, sql)


JOB = (
    "id bigint, input_file_name string, output_file_name string, description string, cga string, "
    "archival_status string, start_date timestamp_ntz, archival_time timestamp_ntz"
)


def test_window_starts_at_midnight_thirty_days_back(spark):
    jobs = spark.createDataFrame(
        [
            (1, "in1", "a.pdf", "SIL x", "v1", "READY", dt.datetime(2024, 1, 11, 0, 0, 0), None),
            (2, "in2", "b.pdf", "SIL x", "v1", "READY", dt.datetime(2024, 1, 10, 23, 59, 59), None),
        ],
        JOB,
    )
    assert [r.input_file_name for r in S.select_contract(jobs).collect()] == ["in1"]


def test_config_without_version_starts_with_delimiter(spark, root):
    lines = S.archive_manifest(spark, root, "CGA").collect()
    sel = S.archive_select_config(spark, root).collect()
    no_version = [r for r in sel if r.cga_version is None]
    assert no_version, "the settings hold names with no version row"
    assert sum(1 for r in lines if r.line.startswith("|")) == len(no_version)


def test_manifest_file_has_no_header_or_final_newline(spark, scratch):
    lines = spark.createDataFrame([(2, "b|2"), (1, "a|1"), (3, "c|3")], "line_no int, line string").repartition(3)
    target = os.path.join(scratch, "index.csv")
    assert write_joined_text(lines, target) == 3
    assert open(target, "rb").read() == b"a|1\nb|2\nc|3"
    empty = spark.createDataFrame([], "line_no int, line string")
    other = os.path.join(scratch, "none.csv")
    assert write_joined_text(empty, other) == 0 and not os.path.exists(other)


def test_rome_folder_crosses_midnight():
    assert D.target_folder("2024-07-01 22:30:00") == "2024-07-02-00-30"


def test_delivery_archives_delivered_keeps_missing_ready_and_skips_superseded(spark, scratch):
    jobs = spark.createDataFrame(
        [
            (1, "inA", "a.pdf", "SIL", "v", "READY", dt.datetime(2024, 2, 1), None),  # delivered
            (2, "inB", "b.pdf", "SIL", "v", "READY", dt.datetime(2024, 2, 1), None),  # file missing
            (3, "inA", "old.pdf", "SIL", "v", "READY", dt.datetime(2023, 1, 1), None),  # superseded
            (4, "inC", "c.pdf", "Other", "v", "READY", dt.datetime(2024, 2, 1), None),  # untouched
        ],
        JOB,
    )
    puts = spark.createDataFrame(
        [("s1", dt.datetime(2024, 2, 2, tzinfo=dt.timezone.utc), "crm-ops-documents", "docs/output/a.pdf", 3, "e", b"PDF")],
        "sequencer string, event_time timestamp, bucket string, key string, size bigint, etag string, body binary",
    )

    class Tables:
        doc_job = jobs
        object_put = puts

    res = D.deliver(spark, Tables, "CONTRATTO", scratch, "2024-02-10 12:00:00")
    outcomes = {r.output_file_name: r.outcome for r in res["outcomes"].collect()}
    assert outcomes == {"a.pdf": "transferred", "b.pdf": "missing"}
    state = {r.id: (r.archival_status, r.archival_time is not None) for r in res["doc_job"].collect()}
    assert state == {1: ("ARCHIVED", True), 2: ("READY", False), 3: ("ARCHIVAL SKIPPED", True), 4: ("READY", False)}
    folder = os.path.join(scratch, "2024-02-10-13-00")
    assert open(os.path.join(folder, "a.pdf"), "rb").read() == b"PDF"
    assert open(os.path.join(folder, "index.csv"), "rb").read() == b"inA||v||a.pdf\ninB||v||b.pdf"
    assert os.path.getsize(os.path.join(folder, "STARTDMS")) == 0
    assert not [f for f in os.listdir(folder) if f.endswith(".part")]
    again = D.next_job_state(res["doc_job"], res["selection"], res["outcomes"], "2024-02-10 12:00:00")
    assert rows_of_spark(again) == rows_of_spark(res["doc_job"])


def _one_job(spark):
    class Tables:
        doc_job = spark.createDataFrame(
            [(i, f"in{i}", f"{i}.pdf", "SIL", "v", "READY", dt.datetime(2024, 2, 1), None) for i in range(3)], JOB
        )
        object_put = spark.createDataFrame(
            [(f"s{i}", dt.datetime(2024, 2, 2), C.DOCUMENTS_BUCKET, f"docs/output/{i}.pdf", b"PDF") for i in range(3)],
            "sequencer string, event_time timestamp, bucket string, key string, body binary",
        )

    return Tables


def test_delivery_cut_short_goes_on_and_ends_with_the_marker(spark, scratch, monkeypatch):
    tables, folder = _one_job(spark), os.path.join(scratch, "2024-02-10-13-00")

    def fail(*_):
        raise RuntimeError("stopped before the job state")

    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(D, "next_job_state", fail)
        D.deliver(spark, tables, "CONTRATTO", scratch)
    assert os.path.exists(f"{folder}/1.pdf") and not os.path.exists(f"{folder}/STARTDMS")
    before = os.stat(f"{folder}/1.pdf").st_ino
    again = D.deliver(spark, tables, "CONTRATTO", scratch)
    assert os.path.exists(f"{folder}/STARTDMS") and os.stat(f"{folder}/1.pdf").st_ino == before
    assert {r.archival_status for r in again["doc_job"].collect()} == {"ARCHIVED"}
    assert sorted(os.listdir(folder)) == ["0.pdf", "1.pdf", "2.pdf", "STARTDMS", "index.csv"]
    third = D.deliver(spark, tables, "CONTRATTO", scratch)
    assert rows_of_spark(third["outcomes"]) == rows_of_spark(again["outcomes"])


def test_unknown_file_system_is_refused_before_anything_is_written(spark, scratch):
    with pytest.raises(ValueError, match="no file system"):
        D.deliver(spark, _one_job(spark), "CONTRATTO", "sftp://host/in", state_root=scratch)
    assert os.listdir(scratch) == []


def test_copies_go_to_the_file_system_that_a_uri_names(spark, scratch):
    files = spark.createDataFrame(
        [("a", f"file://{scratch}/x y/a#1%", b"1"), ("b", f"file://{scratch}/b", None), ("c", f"file://{scratch}/b/c", b"")],
        "source_key string, target_path string, body binary",
    )
    open(f"{scratch}/b", "w").close()
    got = {r.source_key: r.outcome for r in copy_files(files, f"file://{scratch}").collect()}
    assert got == {"a": "transferred", "b": "missing", "c": "failed"}
    assert open(f"{scratch}/x y/a#1%", "rb").read() == b"1"


def test_other_jobs_with_the_names_of_a_missing_file_are_skipped(spark):
    at = dt.datetime(2024, 2, 1)
    jobs = spark.createDataFrame([(i, "in", "a.pdf", "SIL", "v", "READY", at, None) for i in (1, 2)], JOB)
    selection = spark.createDataFrame([(2, "in", "a.pdf")], "job_id long, input_file_name string, output_file_name string")
    outcomes = spark.createDataFrame([("a.pdf", "missing")], "output_file_name string, outcome string")
    state = D.next_job_state(jobs, selection, outcomes, "2024-02-10 12:00:00").collect()
    assert {r.id: r.archival_status for r in state} == {1: "ARCHIVAL SKIPPED", 2: "READY"}


def test_batches_are_contiguous_and_balanced(spark, root):
    for n in (1, 2, 4, 20):
        rows = sorted((r.source_key, r.batch) for r in D.archive_batches(spark, root, "CONTRATTO", n).collect())
        batches = [b for _, b in rows]
        assert batches == sorted(batches)
        sizes = [batches.count(b) for b in range(n)]
        assert max(sizes) - min(sizes) <= 1 and sizes == sorted(sizes, reverse=True)
        assert sum(sizes) == len(rows)
