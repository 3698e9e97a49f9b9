"""Upload intake: verdicts against a plain-Python statement of the checks."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riparo.plans.intake import uploads as U
from riparo.plans.intake.quarantine import journal, removable_sources
from riparo.sources.uploads import arrivals, file_stats
from tests.upload_model import verdict


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_verdicts_match_python(spark, which):
    import os

    root = os.path.join(os.environ["TEST_DATA_DIR"], which)
    rows = pq.read_table(f"{root}/object_put.parquet").to_pylist()
    seen = {r["sequencer"]: r for r in rows if r["bucket"] == "crm-ops-uploads" and r["key"].startswith("repricing/incoming/")}
    expected = {}
    for s, r in seen.items():
        name = r["key"].split("/")[-1]
        expected[s] = (name, *verdict(name, r["body"], "2024-02-10", 1000))
    got = {r.sequencer: (r.file_name, r.job_status, r.total_rows) for r in U.upload_intake(spark, root).collect()}
    assert got == expected


PUT = "sequencer string, event_time timestamp, bucket string, key string, size bigint, etag string, body binary"


def uploads(spark, files):
    rows = []
    for i, (name, body) in enumerate(files):
        t = dt.datetime(2024, 2, 10, 8, i, tzinfo=dt.timezone.utc)
        rows.append((f"s{i:03d}", t, "crm-ops-uploads", "repricing/incoming/" + name, len(body), "e", body))
    return spark.createDataFrame(rows, PUT)


def test_each_check_and_edge_case(spark):
    ok_rows = "".join(f"C{i},1\r\n" for i in range(3))
    files = [
        ("bad.csv", b"contractid,x\r\nC1,1\r\n"),
        ("a_2024_02_30_10_00.csv", b"contractid,x\r\nC1,1\r\n"),
        ("a_2024_02_09_10_00.csv", b"contractid,x\r\nC1,1\r\n"),
        ("b_2024_02_10_10_00.csv", b"id,contractid\r\nC1,1\r\n"),
        ("c_2024_02_10_10_00.csv", ("contractid,x\r\n" + ok_rows + "C9,1\r\n").encode()),
        # exactly the limit, with blank lines and a quoted line break
        ("d_2024_02_10_10_00.csv", ("\r\n﻿ ContractId ,x\r\n" + ok_rows.replace("C1,1", 'C1,"two\nlines"') + "\r\n  ,z\r\n").encode()),
        ("e_2024_02_10_10_00.csv", b""),
    ]
    got = {r.file_name: (r.job_status, r.total_rows) for r in U.judge(arrivals(uploads(spark, files)), "2024-02-10 12:00:00", 3).collect()}
    assert got == {
        "bad.csv": ("ERROR: Invalid file name format. Expected <prefix>", 0),
        "a_2024_02_30_10_00.csv": ("ERROR: Invalid datetime in file name", 0),
        "a_2024_02_09_10_00.csv": ("ERROR: File date must match today's date (2024-02-", 0),
        "b_2024_02_10_10_00.csv": ("ERROR: CSV must have 'contractid' column", 0),
        "c_2024_02_10_10_00.csv": ("ERROR: Row count 4 exceeds limit 3", 0),
        "d_2024_02_10_10_00.csv": ("UPLOADED", 3),
        "e_2024_02_10_10_00.csv": ("ERROR: CSV must have 'contractid' column", 0),
    }
    stats = {r.file_name: (r.header_cell, r.records, r.data_rows) for r in file_stats(arrivals(uploads(spark, files))).collect()}
    assert stats["d_2024_02_10_10_00.csv"] == ("\ufeff contractid", 5, 3)
    assert stats["e_2024_02_10_10_00.csv"] == (None, 0, 0)


def test_name_uploaded_twice_keeps_first_transaction(spark):
    files = [
        ("f_2024_02_10_10_00.csv", b"contractid\r\nC1\r\n"),
        ("f_2024_02_10_10_00.csv", b"contractid\r\nC1\r\nC2\r\n"),
    ]
    v = U.judge(arrivals(uploads(spark, files)), "2024-02-10 12:00:00", 10)
    first_only = U.registry_view(U.merge_registry(U.registry_changes(v.where(F.col("sequencer") == "s000"), "2024-02-10 12:00:00"))).collect()
    both = U.registry_view(U.merge_registry(U.registry_changes(v, "2024-02-10 12:00:00"))).collect()
    assert len(both) == 1 and both[0].total_rows == 2 and both[0].transaction_id == first_only[0].transaction_id
    changes = U.registry_changes(v, "2024-02-10 12:00:00")
    twice = U.registry_view(U.merge_registry(U.merge_registry(changes).union(changes))).collect()
    assert [tuple(r) for r in twice] == [tuple(r) for r in both]


def test_quarantine_name_and_rows_of_accepted_files(spark, root):
    moves = U.quarantine_uploads(spark, root).collect()
    assert moves and all(m.target_key.startswith("repricing/error-files/") for m in moves)
    for m in moves:
        stem = m.source_key.split("/")[-1].rsplit(".", 1)[0]
        tail = m.target_key.split("/")[-1]
        digits = tail[len(stem) + len("_error"):][:5]
        assert tail.startswith(stem + "_error") and digits.isdigit() and 10000 <= int(digits) <= 99999
    rows = U.upload_rows(spark, root)
    accepted = {r.sequencer: r.total_rows for r in U.upload_intake(spark, root).where("job_status = 'UPLOADED'").collect()}
    per_file = {r.sequencer: r["count"] for r in rows.groupBy("sequencer").count().collect()}
    assert per_file == accepted


def _arrivals(root):
    rows = pq.read_table(f"{root}/object_put.parquet").to_pylist()
    return {
        r["sequencer"]: r
        for r in rows
        if r["bucket"] == "crm-ops-uploads" and r["key"].startswith("repricing/incoming/")
    }


@pytest.fixture(params=["sf0.01", "odd"])
def upload_root(request):
    import os

    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_name_check_matches_python(spark, upload_root):
    from tests.upload_model import NAME

    expected = {}
    for r in _arrivals(upload_root).values():
        name = r["key"].split("/")[-1]
        m = NAME.match(name)
        prefix, stamp = (m.group(1), m.group(2)) if m else (None, None)
        try:
            t = dt.datetime.strptime(stamp, "%Y_%m_%d_%H_%M") if stamp else None
        except ValueError:
            t = None
        if not m:
            v = "bad_name"
        elif t is None:
            v = "bad_datetime"
        elif t.date() != dt.date(2024, 2, 10):
            v = "not_today"
        else:
            v = "ok"
        expected[name] = (prefix, stamp, t, v)
    got = {r.file_name: (r.prefix, r.stamp, r.file_time, r.verdict) for r in U.upload_name_check(spark, upload_root).collect()}
    assert got == expected


def test_file_stats_match_python_csv(spark, upload_root):
    from tests.upload_model import records, split_header

    expected = {}
    for s, r in _arrivals(upload_root).items():
        body = r["body"] or b""
        header, data = split_header(records(body))
        cell = header[0].strip().lower() if header else None
        n = sum(1 for rec in data if rec and rec[0].strip())
        expected[s] = (r["key"].split("/")[-1], cell, len(data), n, len(body))
    got = {
        r.sequencer: (r.file_name, r.header_cell, r.records, r.data_rows, r.bytes)
        for r in U.upload_file_stats(spark, upload_root).collect()
    }
    assert got == expected


def test_daily_summary_adds_up_the_verdicts(spark, upload_root):
    expected = {}
    for r in _arrivals(upload_root).values():
        name = r["key"].split("/")[-1]
        status, n = verdict(name, r["body"] or b"", "2024-02-10", 1000)
        k = (r["event_time"].astimezone(dt.timezone.utc).date(), status)
        files, rows = expected.get(k, (0, 0))
        expected[k] = (files + 1, rows + n)
    got = {(r.day, r.job_status): (r.files, r.rows) for r in U.upload_daily_summary(spark, upload_root).collect()}
    assert got == expected


def test_unknown_contracts_are_upload_ids_missing_from_the_crm(spark, upload_root):
    from collections import Counter

    known = {r["id"] for r in pq.read_table(f"{upload_root}/crm_contract.parquet", columns=["id"]).to_pylist()}
    counts = Counter((r.file_name, r.contractid) for r in U.upload_rows(spark, upload_root).collect())
    expected = {k: n for k, n in counts.items() if k[1] not in known}
    got = {(r.file_name, r.contractid): r.occurrences for r in U.upload_unknown_contracts(spark, upload_root).collect()}
    assert got == expected


def test_quarantine_copies_hold_the_rejected_bytes(spark, upload_root, scratch):
    moves = {r.sequencer: r for r in U.quarantine_uploads(spark, upload_root, out_root=scratch).collect()}
    assert moves and len(list(os.scandir(f"{scratch}/moves"))) == 1
    bodies = {r["sequencer"]: r["body"] for r in _arrivals(upload_root).values()}
    for r in journal(spark, scratch).collect():
        assert open(r.path, "rb").read() == bodies[r.sequencer]
        assert r.path.removeprefix(f"{scratch}/store/") in (moves[r.sequencer].target_key, f"{moves[r.sequencer].target_key}.{r.sequencer}")
    files = sorted(p for d, _, names in os.walk(f"{scratch}/store") for p in names)
    assert len(files) == len(moves)
    again = U.quarantine_uploads(spark, upload_root, out_root=scratch)
    assert again.count() == len(moves) and len(list(os.scandir(f"{scratch}/moves"))) == 1


def test_intake_cut_short_goes_on_and_takes_in_only_what_is_new(spark, scratch, monkeypatch):
    root, out = f"{scratch}/tables", f"{scratch}/out"
    # Made-up uploads: two rejected versions of one name, and an accepted file that replaced a rejected one.
    files = [("bad.csv", b"one"), ("bad.csv", b"two"), ("a_2024_02_10_10_00.csv", b"id\n1"), ("a_2024_02_10_10_00.csv", b"contractid\n1")]
    table = uploads(spark, files)
    table.where("sequencer != 's003'").write.parquet(f"{root}/object_put.parquet")
    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(U, "move", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped before the moves")))
        U.upload_intake(spark, root, out_root=out)
    assert U.upload_intake(spark, root, out_root=out).count() == 3
    moved = {r.sequencer: r.path for r in journal(spark, out).collect()}
    assert [open(moved[s], "rb").read() for s in ("s000", "s001", "s002")] == [b"one", b"two", b"id\n1"]
    table.where("sequencer = 's003'").write.mode("append").parquet(f"{root}/object_put.parquet")
    verdicts = {r.sequencer: r.job_status for r in U.upload_intake(spark, root, out_root=out).collect()}
    assert len(verdicts) == 4 and verdicts["s003"] == "UPLOADED"
    gone = removable_sources(journal(spark, out), spark.read.parquet(f"{root}/object_put.parquet")).collect()
    assert [r.key for r in gone] == ["repricing/incoming/bad.csv"]


def test_long_cells_and_open_quotes_stay_readable():
    from riparo.sources.uploads import _split_records

    long = "x" * 200_000
    assert _split_records(f"id,{long}\n1,2\n".encode()) == [["id", long], ["1", "2"]]
    assert _split_records(f'id\n"{long}'.encode()) == [["id"], [long]]
