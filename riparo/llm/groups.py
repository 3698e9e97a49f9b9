"""Connected groups of similar rows, found without listing all pairs of a group."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """(id, group) for every id in ``links`` (a, b); the group is its smallest id.

    Each turn hangs every node's larger neighbours, then the node itself, on
    its smallest neighbour, which halves the depth of long chains.
    """
    edges = (
        links.where("a != b")
        .select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("group"))
        .distinct()
        .checkpoint()
    )
    seen = None
    while True:
        both = edges.union(edges.select("group", "id"))
        lowest = both.groupBy("id").agg(F.min("group").alias("low"))
        lowest = lowest.select("id", F.least("id", "low").alias("low"))
        large = both.join(lowest, "id").where("group > id").select(F.col("group").alias("id"), "low")
        large = large.where("id != low").distinct()
        lowest = large.groupBy("id").agg(F.min("low").alias("group"))
        small = (
            large.join(lowest, "id")
            .select(F.col("low").alias("id"), "group")
            .where("id != group")
            .union(lowest)
            .distinct()
        )
        edges = small.checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("id", "group").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges
        seen = state


def shared_lists(entries: DataFrame) -> DataFrame:
    """The rows of ``entries`` (key, id, ...) whose key belongs to several ids.

    Most keys belong to one id only.  They go after one shuffle, which serves
    both the search for shared keys and the choice of their rows.
    """
    lists = Window.partitionBy("key")
    spread = entries.withColumns({"_low": F.min("id").over(lists), "_high": F.max("id").over(lists)})
    return spread.where("_low < _high").drop("_low", "_high")


def connect(
    entries: DataFrame,
    fits: Callable[[Column, Column], Column],
    verify: Callable[[DataFrame], DataFrame],
    sketches: DataFrame | None = None,
    close: Callable[[Column, Column], Column] | None = None,
) -> DataFrame:
    """Groups of linked rows, as ``components`` gives them.

    ``entries`` (key, entry) are index lists whose entries are structs that
    start with ``id``; linked rows share a key.  ``fits`` says of two entries
    whether they can be linked at all, ``verify`` keeps the linked pairs
    (a, b).  Every list is first compared with one of its members.  Lists that
    this joins into one group need no more work: each member's group follows
    from the shared member's.  Of the others, only pairs across groups are
    compared, so no link that would join two groups is missed; pairs with the
    first member are known by then.

    Many members of a list can share a passage and no more.  ``sketches``
    (id, sketch) and ``close``, which says of two sketches whether their rows
    can be linked, keep such pairs from being listed.
    """
    lists = Window.partitionBy("key")
    firsts = {"first": F.min("entry").over(lists), "last": F.max("entry.id").over(lists)}
    listed = entries.withColumns(firsts).where("first.id < last").drop("last").checkpoint()

    def pairs(found: DataFrame, x: str, y: str) -> DataFrame:
        fit = found.where(fits(F.col(x), F.col(y)))
        return fit.select(F.col(f"{x}.id").alias("a"), F.col(f"{y}.id").alias("b")).distinct()

    links = verify(pairs(listed.where("entry.id != first.id"), "first", "entry")).checkpoint()
    group = components(links)
    labelled = listed.join(
        group.select(F.col("id").alias("_id"), "group"), F.col("entry.id") == F.col("_id"), "left"
    ).select("key", "entry", (F.col("entry.id") == F.col("first.id")).alias("known"), F.coalesce("group", "entry.id").alias("group"))
    open_keys = (
        labelled.groupBy("key")
        .agg(F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("n"))
        .where("low < high and n > 2")
        .select("key")
    )
    rest = labelled.where("not known").drop("known").join(open_keys, "key").checkpoint()
    if sketches is None:
        rest = rest.withColumn("sketch", F.lit(None))
    else:
        rest = rest.join(sketches.toDF("_id", "sketch"), F.col("entry.id") == F.col("_id")).drop("_id")
    other = rest.toDF("key", "other", "other_group", "other_sketch")
    across = rest.join(other, "key").where("group < other_group")
    if close:
        across = across.where(fits(F.col("entry"), F.col("other"))).where(close(F.col("sketch"), F.col("other_sketch")))
    more = verify(pairs(across, "entry", "other"))
    return components(links.union(more))
