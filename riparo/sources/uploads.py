"""CSV uploads held in the object store, parsed into records.

A body is split into records the way Python's csv module reads a file
opened with ``newline=''``: quoted fields may span lines, doubled quotes
inside quotes are undone, and an empty line is a record with no cells.  The
split runs in an Arrow-batched pandas UDF, one body per value; everything
after it (headers, counts, checks) is built-in expressions.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riparo import config as C
from riparo.functions.text import base_name, strip_space
from riparo.sources.object_store import distinct_notifications, in_folder

RECORDS_TYPE = T.ArrayType(T.ArrayType(T.StringType()))


def csv_rows(body: bytes | None) -> Iterator[list[str]]:
    """Records of one CSV body, one at a time."""
    text = bytes(body or b"").decode("utf-8", errors="replace")
    csv.field_size_limit(max(len(text), 131_072))  # one cell may be as long as its file
    return csv.reader(io.StringIO(text, newline=""))


def _split_records(body: bytes | None) -> list[list[str]]:
    return list(csv_rows(body))


@F.pandas_udf(RECORDS_TYPE)
def csv_records(bodies: pd.Series) -> pd.Series:
    """Records of each CSV body (array of cell arrays)."""
    return bodies.map(_split_records)


def arrivals(object_put: DataFrame, bucket: str = C.UPLOADS_BUCKET, prefix: str = C.UPLOADS_PREFIX) -> DataFrame:
    """One row per upload notification: sequencer, event_time, key, file_name, size, body."""
    ups = distinct_notifications(
        in_folder(object_put, bucket, prefix).select("sequencer", "event_time", "key", "size", "body")
    )
    return ups.withColumn("file_name", base_name(F.col("key")))


def _blank(record: Column) -> Column:
    return F.forall(record, lambda c: strip_space(c) == "")


def with_records(arr: DataFrame) -> DataFrame:
    """Adds ``header`` (first non-blank record) and ``data`` (records after it)."""
    recs = arr.withColumn("_records", csv_records(F.col("body")))
    first = F.array_position(F.transform("_records", lambda r: ~_blank(r)), F.lit(True))
    return recs.select(
        "*",
        F.when(first > 0, F.element_at("_records", first.cast("int"))).alias("header"),
        F.when(first > 0, F.slice("_records", (first + 1).cast("int"), F.size("_records"))).otherwise(
            F.array().cast(RECORDS_TYPE)
        ).alias("data"),
    ).drop("_records")


def first_cell(record: Column) -> Column:
    return F.try_element_at(record, F.lit(1))


def counted_rows(data: Column) -> Column:
    """Data records whose trimmed first cell is not empty."""
    return F.filter(data, lambda r: F.coalesce(strip_space(first_cell(r)), F.lit("")) != "")


def file_stats(arr: DataFrame) -> DataFrame:
    """Per arrival: header cell, records after the header, data rows, bytes."""
    r = with_records(arr)
    header_cell = F.lower(strip_space(first_cell(F.col("header"))))
    return r.select(
        "sequencer",
        "file_name",
        header_cell.alias("header_cell"),
        F.size("data").cast("bigint").alias("records"),
        F.size(counted_rows(F.col("data"))).cast("bigint").alias("data_rows"),
        F.length(F.col("body")).cast("bigint").alias("bytes"),
    )
