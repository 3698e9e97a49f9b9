"""CSV cells and lines rendered the way Python's csv writer renders them.

NULL and the empty string become bare empty cells; a value holding a comma,
a double quote, CR or LF is wrapped in double quotes with inner quotes
doubled; everything else, spaces included, is written as is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def csv_cell(col: Column) -> Column:
    text = col.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), F.lit("")).when(text.rlike('[,"\r\n]'), quoted).otherwise(text)


def csv_line(cols: list[Column]) -> Column:
    """One CSV record without its line terminator."""
    return F.concat_ws(",", *[csv_cell(c) for c in cols])


def csv_header(names: list[str]) -> str:
    """Header record of column names."""
    out = []
    for n in names:
        if any(ch in n for ch in ',"\r\n'):
            out.append('"' + n.replace('"', '""') + '"')
        else:
            out.append(n)
    return ",".join(out)
