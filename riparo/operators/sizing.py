"""Broadcast a join side only when its size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 100_000
# Largest side, in bytes of its rows written as JSON text, that is broadcast.
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024


def broadcast_if_small(
    df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, max_bytes: int = BROADCAST_BYTE_LIMIT
) -> DataFrame:
    """Hint a broadcast when ``df`` has at most ``max_rows`` rows and ``max_bytes`` bytes.

    One job reads at most ``max_rows + 1`` rows and measures them as JSON
    text, which over-states the in-memory size of most rows.  A larger side is
    returned unchanged and the planner chooses a shuffle join for it.
    """
    width = F.length(F.to_json(F.struct(*[F.col(c) for c in df.columns])))
    probe = df.limit(max_rows + 1).agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(width), F.lit(0)).alias("bytes")
    ).first()
    if probe["rows"] <= max_rows and probe["bytes"] <= max_bytes:
        return F.broadcast(df)
    return df
