"""Text expressions whose NULL handling matches the jobs' needs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: Unicode spaces plus the
# information separators U+001C..U+001F.
_PY_SPACE = r"[\s\x{1c}-\x{1f}]"
_STRIP_PATTERN = rf"(?U)^{_PY_SPACE}+|{_PY_SPACE}+$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_space(col: Column | str) -> Column:
    """Remove leading and trailing white space, tabs and line breaks included."""
    return F.regexp_replace(_c(col), _STRIP_PATTERN, "")


def token(col: Column | str, delimiter: str, n: int) -> Column:
    """The ``n``-th ``delimiter``-separated token, or '' when absent or NULL."""
    return F.coalesce(F.split_part(_c(col), F.lit(delimiter), F.lit(n)), F.lit(""))


def base_name(col: Column | str) -> Column:
    """The part of a path after its last slash."""
    return F.substring_index(_c(col), "/", -1)


def short_id(col: Column | str) -> Column:
    """15-character short form of an 18-character CRM id: drop the last three.

    Ids shorter than four characters are kept whole.
    """
    c = _c(col)
    return F.when(F.length(c) < 4, c).otherwise(c.substr(F.lit(1), F.length(c) - 3))


def truncate(col: Column, n: int) -> Column:
    """At most ``n`` characters."""
    return F.substring(col, 1, n)
