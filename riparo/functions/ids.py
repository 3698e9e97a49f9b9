"""Deterministic identifiers derived from data, so reruns give the same ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hex_digest(*cols: Column) -> Column:
    """md5 over the values joined by a unit separator."""
    return F.md5(F.concat_ws("\u001f", *[F.coalesce(c.cast("string"), F.lit("")) for c in cols]))


def uuid_from(*cols: Column) -> Column:
    """A UUID-shaped text built from the md5 of the values."""
    h = hex_digest(*cols)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def five_digits(*cols: Column) -> Column:
    """A number from 10000 to 99999 fixed by the values."""
    h = F.conv(F.substring(hex_digest(*cols), 1, 12), 16, 10).cast("bigint")
    return (F.lit(10000) + F.pmod(h, F.lit(90000))).cast("bigint")
