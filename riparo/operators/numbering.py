"""Consecutive row numbers in a total order, without a single-partition window.

A ``row_number`` window with no partition (or partitioned by a hot key) moves
all rows to one task.  Here the rows are range-sorted across partitions and
checkpointed so the partitioning is fixed; each partition's row count per
group gives an offset, and a row's number is its group offset in earlier
partitions plus its position inside its own partition.  Only the small table
of (partition, group) counts is combined with a window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riparo.session import checkpoint_dir
from riparo.operators.sizing import broadcast_if_small

# Partition ids are bits 33 and up of monotonically_increasing_id.
_PARTITION_SHIFT = 33


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    *,
    groups: Sequence[str] = (),
    name: str = "row_no",
    start: int = 1,
) -> DataFrame:
    """Add ``name``: 1-based (or ``start``-based) position in ``order`` within ``groups``."""
    checkpoint_dir(df.sparkSession)
    group_cols = [F.col(g) for g in groups]
    sorted_df = df.orderBy(*group_cols, *order).withColumn(
        "_mid", F.monotonically_increasing_id()
    )
    # Fix the partitioning so both uses below see identical partitions.
    fixed = sorted_df.checkpoint(eager=True)
    fixed = fixed.withColumn("_pid", F.shiftright(F.col("_mid"), _PARTITION_SHIFT))
    counts = fixed.groupBy("_pid", *groups).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    w = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0))).select(
        "_pid", *groups, "_offset", "_first"
    )
    joined = fixed.join(broadcast_if_small(offsets), ["_pid", *groups], "inner")
    number = F.col("_offset") + (F.col("_mid") - F.col("_first")) + F.lit(start)
    return joined.withColumn(name, number.cast("int")).drop("_pid", "_mid", "_offset", "_first")
