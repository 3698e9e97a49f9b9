"""Apply a patch feed to a table by key, giving the next table state."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riparo.operators.sizing import broadcast_if_small

#: Most repeated keys that are sent to every task.
FEW_REPEATED = 1_000_000


def _patch_per_key(feed: DataFrame, feed_key: str, patches: Mapping[str, Column]) -> DataFrame:
    """The smallest non-NULL value of each patch per target key."""
    return feed.where(F.col(feed_key).isNotNull()).groupBy(
        F.col(feed_key).alias("_patch_key")
    ).agg(*[F.min(expr).alias(f"_patch_{col}") for col, expr in patches.items()])


def one_per_key(table: DataFrame, key: str) -> DataFrame:
    """``table`` with one row per ``key``; null is a key like any other.

    Repeated keys are found from the keys alone.  While they are few, only
    their rows are shuffled whole.
    """
    repeated = table.groupBy(F.col(key).alias("_repeated")).agg(F.count("*").alias("_n")).where("_n > 1").select("_repeated")
    few = broadcast_if_small(repeated, FEW_REPEATED)
    if few is repeated:
        return table.dropDuplicates([key])
    same = F.col(key).eqNullSafe(F.col("_repeated"))
    return table.join(few, same, "left_anti").union(table.join(few, same, "left_semi").dropDuplicates([key]))


def apply_patch(
    table: DataFrame,
    feed: DataFrame,
    *,
    key: str,
    feed_key: str,
    patches: Mapping[str, Column],
    unique: bool = False,
) -> DataFrame:
    """Next state of ``table`` after writing ``feed``.

    Each distinct table row appears once, in the table's columns.  ``patches``
    maps a table column to the feed expression written into it.  Per target
    key the smallest non-NULL value of each patch wins, and a NULL patch never
    overwrites.  Unmatched rows and unpatched columns are unchanged, so
    applying the same feed twice gives the same table.

    Rows with equal keys are copies, so the table is deduplicated by key; that
    hash partitioning on ``key`` is reused by the join to the per-key patches.
    ``unique`` says that no key repeats, which spares that work.
    """
    per_key = _patch_per_key(feed, feed_key, patches)
    base = (table if unique else table.dropDuplicates([key])).alias("_t")
    joined = base.join(per_key, F.col(f"_t.{key}") == F.col("_patch_key"), "left")
    out = []
    for name in table.columns:
        if name in patches:
            out.append(F.coalesce(F.col(f"_patch_{name}"), F.col(f"_t.{name}")).alias(name))
        else:
            out.append(F.col(f"_t.{name}").alias(name))
    return joined.select(*out)


def patched_keys(
    table: DataFrame, feed: DataFrame, *, key: str, feed_key: str, patches: Mapping[str, Column]
) -> DataFrame:
    """Keys of the rows in which ``apply_patch`` changes a stored value.

    Only fed rows can change, so the two table states need not be compared.
    """
    changed = F.lit(False)
    for col in patches:
        patch = F.col(f"_patch_{col}")
        changed = changed | (patch.isNotNull() & ~patch.eqNullSafe(F.col(col)))
    per_key = _patch_per_key(feed, feed_key, patches)
    fed = table.select(key, *patches).join(per_key, F.col(key) == F.col("_patch_key"))
    return fed.where(changed).select(key).distinct()
