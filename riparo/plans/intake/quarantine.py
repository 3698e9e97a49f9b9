"""Moving rejected uploads to the error folder, so that nothing is lost at any moment.

A move copies the bytes, reads them back and compares them, and only then
enters the journal.  Sources are never deleted here: ``removable_sources`` lists
those that may go, because a verified copy of their current version exists.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riparo.sinks.batches import read_committed, write_batch_once
from riparo.sinks.stores import Store
from riparo.sources.object_store import current_versions

JOURNAL = "sequencer string, source_key string, target_key string, job_status string, path string, bytes long, sha256 string"


def _place(store: Store, paths: list[str], data: bytes) -> str | None:
    """The first of ``paths`` that holds ``data`` after this call; files with other bytes stay."""
    for path in paths:
        try:
            if not store.exists(path):
                with store.create(path) as out:
                    out.write(data)
            if store.holds(path, data):
                return path
        except OSError:
            continue
    return None


def move(moves: DataFrame, arrived: DataFrame, out_root: str, batch_id: int) -> None:
    """Copy rejected uploads under ``out_root`` and enter them in the journal, once per batch.

    ``moves`` has sequencer, event_time, source_key, target_key and job_status,
    ``arrived`` the bodies by sequencer.  An upload whose error name is taken by
    other bytes gets its sequencer appended.  ``path`` is null in the journal if
    no place could be written.
    """
    store_root = f"{out_root}/store"
    Store(store_root)
    taken = F.row_number().over(Window.partitionBy("target_key").orderBy("event_time", "sequencer")) > 1
    named = F.concat(F.lit(f"{store_root}/"), "target_key")
    files = moves.join(arrived.select("sequencer", "body"), "sequencer").select(
        "sequencer", "source_key", "target_key", "job_status",
        F.when(taken, F.lit(None)).otherwise(named).alias("named"),
        F.concat(named, F.lit("."), "sequencer").alias("spare"),
        F.coalesce("body", F.lit(b"")).alias("body"),
    )

    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = Store(store_root)
        for b in batches:
            paths = [
                _place(store, [p for p in (n.as_py(), s.as_py()) if p], d.as_py())
                for n, s, d in zip(b.column("named"), b.column("spare"), b.column("body"))
            ]
            kept = {c: b.column(c) for c in ("sequencer", "source_key", "target_key", "job_status")}
            yield pa.RecordBatch.from_pydict(
                kept | {"path": pa.array(paths, pa.string()), "bytes": b.column("bytes"), "sha256": b.column("sha256")}
            )

    sized = files.withColumns({"bytes": F.length("body").cast("long"), "sha256": F.sha2("body", 256)})
    write_batch_once(sized.mapInArrow(copy, JOURNAL), f"{out_root}/moves", batch_id, "batch")


def journal(spark: SparkSession, out_root: str) -> DataFrame:
    """All moves made under ``out_root``."""
    found = read_committed(spark, f"{out_root}/moves", "batch", JOURNAL)
    return found if found is not None else spark.createDataFrame([], JOURNAL)


def removable_sources(moved: DataFrame, object_put: DataFrame) -> DataFrame:
    """Source keys whose current version has a verified copy in the error folder."""
    current = current_versions(object_put.select("bucket", "key", "sequencer", "event_time"), [])
    return current.join(moved.where("path is not null").select("sequencer"), "sequencer", "left_semi").select("bucket", "key")
