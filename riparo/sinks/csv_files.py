"""CSV files as the CRM write-back consumes them.

A file is rendered as numbered lines (line 0 the header).  Sorting and writing
run in parallel, into parts that follow each other; one task then joins the
parts into the named file.
"""

from __future__ import annotations

import shutil
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riparo.functions.csvtext import csv_header, csv_line
from riparo.operators.numbering import number_rows
from riparo.session import file_system
from riparo.sinks.stores import Store


def render_csv_lines(df: DataFrame, columns: list[str]) -> DataFrame:
    """(line_no int, line string): header of ``columns``, then one line per row.

    Data lines are numbered from 1 in the order of all columns ascending,
    left to right, NULLs first.  An empty ``df`` still gives its header.
    """
    spark = df.sparkSession
    data = df.select(*[F.col(c) for c in columns])
    numbered = number_rows(data, [F.col(c).asc_nulls_first() for c in columns], name="line_no")
    lines = numbered.select(
        F.col("line_no"), csv_line([F.col(c) for c in columns]).alias("line")
    )
    header = spark.createDataFrame([(0, csv_header(columns))], "line_no int, line string")
    return header.unionByName(lines)


def write_lines(lines: DataFrame, path: str, *, ending: str = "\r\n", order: str = "line_no") -> str:
    """Write ``lines.line`` in ``order`` as the one file ``path``; returns ``path``.

    The file must not exist yet.  Each line ends with ``ending``.
    """
    spark, root = lines.sparkSession, path.rpartition("/")[0]
    if Store(root).exists(path):
        raise FileExistsError(path)
    parts = f"{path}.{uuid.uuid4().hex}.parts"
    lines.orderBy(order).select("line").write.option("lineSep", ending).text(parts)
    folder, files = file_system(spark, parts)
    names = sorted(f.getPath().getName() for f in files.listStatus(folder) if f.getPath().getName().startswith("part-"))

    def join(batches):
        store = Store(root)
        with store.create(path) as out:
            for b in batches:
                for name in b.column("name").to_pylist():
                    with store.files.open_input_stream(store.inner(f"{parts}/{name}")) as part:
                        shutil.copyfileobj(part, out, 1 << 20)
        yield pa.RecordBatch.from_pydict({"path": [path]})

    listed = spark.createDataFrame([(n,) for n in names], "name string").coalesce(1).sortWithinPartitions("name")
    listed.mapInArrow(join, "path string").collect()
    files.delete(folder, True)
    return path
