"""Delivering files to a target folder from executors, on any file system its path names.

A failing file is reported without stopping the others.  A file that already
stands at its place with the same bytes is left alone, so a delivery that was
cut short can run again.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riparo.sinks.stores import Store

OUTCOME_SCHEMA = "source_key string, target_path string, outcome string"


def _deliver(store: Store, path: str, data: bytes | None) -> str:
    if data is None:
        return "missing"
    try:
        if not store.holds(path, data):
            with store.create(path) as out:
                out.write(data)
    except OSError:
        return "failed"
    return "transferred"


def copy_files(files: DataFrame, root: str, parallelism: int | None = None) -> DataFrame:
    """Copy ``body`` to ``target_path`` under ``root`` for each row; NULL body means missing.

    ``files`` has source_key, target_path, body.  Returns one outcome row per
    input row.  The copy runs on executors, spread over ``parallelism`` tasks.
    A ``root`` whose file system is not known is refused before any task runs.
    """
    Store(root)
    src = files.select("source_key", "target_path", "body")
    if parallelism:
        src = src.repartition(parallelism, "source_key")

    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = Store(root)
        for b in batches:
            outcomes = [_deliver(store, t.as_py(), d.as_py()) for t, d in zip(b.column("target_path"), b.column("body"))]
            names = ["source_key", "target_path", "outcome"]
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(outcomes, pa.string())], names)

    return src.mapInArrow(copy, OUTCOME_SCHEMA)


def write_text_files(lines: DataFrame, root: str, *, ending: str = "\r\n", order: str = "line_no") -> int:
    """Write ``line`` of every row, in ``order``, to the file ``path`` under ``root``; returns the number of files.

    Each file has one writer, which streams its lines; files are spread over tasks.
    """
    Store(root)
    one = lines.select("path", order, "line").repartition("path").sortWithinPartitions("path", order)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, written = Store(root), 0
        pairs = (pair for b in batches for pair in zip(b.column("path").to_pylist(), b.column("line").to_pylist()))
        for path, group in groupby(pairs, itemgetter(0)):
            with store.create(path) as out:
                for _, line in group:
                    out.write(f"{line or ''}{ending}".encode())
            written += 1
        yield pa.RecordBatch.from_pydict({"written": [written]})

    return int(one.mapInArrow(write, "written bigint").agg(F.sum("written")).first()[0] or 0)


def write_joined_text(lines: DataFrame, target: str, *, separator: str = "\n", order: str = "line_no") -> int:
    """Write ``lines.line`` in ``order`` as one file joined by ``separator``, with
    no final separator.  Nothing is written when there are no lines.

    One file is one writer: the lines are brought to a single task in order.
    """
    root = target.rpartition("/")[0]
    Store(root)
    one = lines.select(order, "line").coalesce(1).sortWithinPartitions(order).select("line")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (line or "" for b in batches for line in b.column("line").to_pylist())
        first, written = next(texts, None), 0
        if first is not None:
            with Store(root).create(target) as out:
                out.write(first.encode())
                for written, line in enumerate(texts, 1):
                    out.write(f"{separator}{line}".encode())
            written += 1
        yield pa.RecordBatch.from_pydict({"written": [written]})

    return int(one.mapInArrow(write, "written bigint").agg(F.sum("written")).first()[0] or 0)


def write_marker(target: str) -> None:
    """Create an empty marker file (the last step of a delivery)."""
    with Store(target.rpartition("/")[0]).create(target):
        pass
