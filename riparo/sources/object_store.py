"""The object store as seen through its write log (``object_put``).

Each row is one write notification with the object's bytes.  A repeated
notification has the same sequencer; the current version of a key is its
latest write (event time, then sequencer).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riparo.operators.latest import pick_top
from riparo.operators.sizing import broadcast_if_small
from riparo.session import checkpoint_dir


def in_folder(object_put: DataFrame, bucket: str, prefix: str = "") -> DataFrame:
    """Notifications of ``bucket`` whose key starts with ``prefix`` (case-sensitive)."""
    cond = F.col("bucket") == bucket
    if prefix:
        cond = cond & F.col("key").startswith(prefix)
    return object_put.where(cond)


def distinct_notifications(object_put: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per sequencer (rows with equal sequencers are copies)."""
    df = object_put.select(*columns) if columns else object_put
    return df.dropDuplicates(["sequencer"])


def current_versions(object_put: DataFrame, payload: list[str] = ("size", "etag")) -> DataFrame:
    """Per (bucket, key): the latest version's sequencer, event time and ``payload``,
    and the number of distinct versions written."""
    payload = list(payload)
    latest = F.max(
        F.struct(
            F.col("event_time").alias("_t"),
            F.col("sequencer").alias("_s"),
            *[F.col(p).alias(p) for p in payload],
        )
    ).alias("_w")
    agg = object_put.groupBy("bucket", "key").agg(
        latest, F.count_distinct("sequencer").alias("versions")
    )
    return agg.select(
        "bucket",
        "key",
        F.col("_w._s").alias("sequencer"),
        F.col("_w._t").alias("event_time"),
        *[F.col(f"_w.{p}").alias(p) for p in payload],
        "versions",
    )


def latest_bodies(object_put: DataFrame, keys: DataFrame) -> DataFrame:
    """(bucket, key, sequencer, event_time, body) of the current version of each
    (bucket, key) in ``keys``.

    The latest version is chosen on metadata only.  Other bodies are left out
    before any shuffle, provided the list of winners is small enough to broadcast.
    """
    meta = object_put.select("bucket", "key", "sequencer", "event_time").join(
        keys.select("bucket", "key").distinct(), ["bucket", "key"], "left_semi"
    )
    winners = pick_top(meta, ["bucket", "key"], [F.col("event_time"), F.col("sequencer")], ["sequencer", "event_time"])
    checkpoint_dir(object_put.sparkSession)
    winners = winners.checkpoint()
    bodies = object_put.select("sequencer", "body").join(
        broadcast_if_small(winners.select("sequencer")), "sequencer", "left_semi"
    ).dropDuplicates(["sequencer"])
    return winners.join(bodies, "sequencer").select("bucket", "key", "sequencer", "event_time", "body")


def list_files(object_put: DataFrame, bucket: str, prefix: str = "") -> DataFrame:
    """Objects under ``bucket``/``prefix``: key, size, etag, last_write, versions."""
    cur = current_versions(in_folder(object_put, bucket, prefix).select(
        "bucket", "key", "sequencer", "event_time", "size", "etag"
    ))
    return cur.select(
        "key",
        "size",
        "etag",
        F.col("event_time").alias("last_write"),
        F.col("versions").cast("bigint"),
    )


def store_usage(object_put: DataFrame) -> DataFrame:
    """Per (bucket, top-level folder): current objects, their bytes, superseded versions."""
    cur = current_versions(object_put.select("bucket", "key", "sequencer", "event_time", "size"), ["size"])
    folder = F.substring_index(F.col("key"), "/", 1)
    return cur.groupBy("bucket", folder.alias("folder")).agg(
        F.count(F.lit(1)).alias("objects"),
        F.sum("size").cast("bigint").alias("bytes"),
        F.sum(F.col("versions") - 1).cast("bigint").alias("superseded"),
    )
