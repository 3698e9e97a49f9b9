"""Keep one winning row per key.

Instead of a ``row_number`` window, which sends every row of a key to one
task, the winner is the maximum of a struct whose leading fields are the rank
keys.  That is an ordinary aggregate: partial maxima are taken map-side
before the shuffle, so a key holding a third of the rows costs no more than
any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pick_top(
    df: DataFrame,
    keys: Sequence[str],
    rank: Sequence[Column],
    payload: Sequence[str],
    *,
    smallest: bool = False,
) -> DataFrame:
    """One row per ``keys``: the row whose ``rank`` tuple is largest.

    ``rank`` columns are compared left to right; the first is the most
    significant.  With ``smallest=True`` the smallest tuple wins.  ``payload``
    columns of the winning row are returned next to the keys.
    """
    rank_fields = [r.alias(f"_rank{i}") for i, r in enumerate(rank)]
    value_fields = [F.col(p).alias(p) for p in payload]
    agg = F.min if smallest else F.max
    winner = agg(F.struct(*rank_fields, *value_fields)).alias("_win")
    return df.groupBy(*keys).agg(winner).select(
        *keys, *[F.col(f"_win.{p}").alias(p) for p in payload]
    )


def latest_first(ts: Column, *tie_breakers: Column) -> list[Column]:
    """Rank keys for "latest ``ts`` first, NULL times last, then tie breakers"."""
    return [ts.isNotNull(), ts, *tie_breakers]
