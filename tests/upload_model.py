"""A plain-Python statement of the upload checks, used to test the Spark jobs."""

from __future__ import annotations

import csv
import io
import re
from datetime import datetime

NAME = re.compile(r"^(.+?)_(\d{4}_\d{2}_\d{2}_\d{2}_\d{2})\.csv$")


def records(body: bytes) -> list[list[str]]:
    return list(csv.reader(io.StringIO(body.decode("utf-8", errors="replace"), newline="")))


def split_header(recs):
    for i, r in enumerate(recs):
        if any(c.strip() for c in r):
            return r, recs[i + 1:]
    return None, []


def verdict(file_name: str, body: bytes, today: str, row_limit: int) -> tuple[str, int]:
    m = NAME.match(file_name)
    if not m:
        status = "ERROR: Invalid file name format. Expected <prefix>_yyyy_MM_dd_HH_mm.csv"
    else:
        try:
            t = datetime.strptime(m.group(2), "%Y_%m_%d_%H_%M")
        except ValueError:
            t = None
        header, data = split_header(records(body))
        n = sum(1 for r in data if r and r[0].strip())
        if t is None:
            status = "ERROR: Invalid datetime in file name"
        elif t.strftime("%Y-%m-%d") != today:
            status = f"ERROR: File date must match today's date ({today})"
        elif header is None or "contractid" not in header[0].strip().lower():
            status = "ERROR: CSV must have 'contractid' column"
        elif n > row_limit:
            status = f"ERROR: Row count {n} exceeds limit {row_limit}"
        else:
            return "UPLOADED", n
    return status[:50], 0
