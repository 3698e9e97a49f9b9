"""Selecting documents for archival, and the manifest that accompanies a batch.

Per template, ready jobs with an output file, started inside the look-back
window and carrying the template's description prefix compete per input
file; the newest wins.  Digital and work-order jobs join their signature
metadata before ranking, so a newer job without metadata never hides an
older one that has it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riparo import config as C
from riparo.functions.dates import as_of_text
from riparo.functions.text import token
from riparo.operators.latest import pick_top
from riparo.operators.numbering import number_rows
from riparo.operators.sizing import broadcast_if_small
from riparo.sources.tables import Catalog

CONTRACT_COLUMNS = ["input_file_name", "cga", "output_file_name"]
DIGITAL_META = [
    "ds_mode",
    "ds_date_time",
    "ds_id_cgs",
    "contract_type",
    "tv_order_number",
    "bb_order_number",
    "hw_order_number",
    "offer_type",
]
DIGITAL_COLUMNS = ["input_file_name", "output_file_name", *DIGITAL_META]
WORK_ORDER_COLUMNS = ["input_file_name", "contract_code_tv", "work_order_number", "odl_type", "output_file_name"]
CONFIG_COLUMNS = ["cga_version", "file_name", "output_file_name"]
SELECTION_COLUMNS = {
    "CONTRATTO": CONTRACT_COLUMNS,
    "DIGITAL": DIGITAL_COLUMNS,
    "SOAS": WORK_ORDER_COLUMNS,
    "CGA": CONFIG_COLUMNS,
}


def _day(as_of: str, days_back: int = 0) -> str:
    d = dt.datetime.strptime(as_of_text(as_of), "%Y-%m-%d %H:%M:%S").date() - dt.timedelta(days=days_back)
    return d.strftime("%Y-%m-%d 00:00:00")


def _ntz(text: str) -> Column:
    return F.to_timestamp_ntz(F.lit(text), F.lit("yyyy-MM-dd HH:mm:ss"))


def window_start(as_of: str) -> Column:
    """Midnight of the as_of date minus the look-back days."""
    return _ntz(_day(as_of, C.LOOKBACK_DAYS))


def has_output() -> Column:
    out = F.col("output_file_name")
    return out.isNotNull() & (out != "")


def eligible_jobs(doc_job: DataFrame, template: str, as_of: str) -> DataFrame:
    """Ready jobs of ``template`` that selection may pick at ``as_of``."""
    prefix = C.TEMPLATES[template].description_prefix
    return doc_job.where(
        (F.col("archival_status") == C.DOC_READY)
        & has_output()
        & (F.col("start_date") >= window_start(as_of))
        & F.col("description").startswith(prefix)
    )


def _limited(df: DataFrame, limit: int | None) -> DataFrame:
    return df if limit is None else df.orderBy("input_file_name").limit(limit)


def select_contract(doc_job: DataFrame, as_of: str = C.DEFAULT_AS_OF, limit: int | None = None) -> DataFrame:
    """Latest ready signed-contract document per input file."""
    jobs = eligible_jobs(doc_job, "CONTRATTO", as_of)
    top = pick_top(
        jobs,
        ["input_file_name"],
        [F.col("start_date"), F.col("id")],
        ["id", "cga", "output_file_name"],
    ).withColumnRenamed("id", "job_id")
    return _limited(top.select("job_id", *CONTRACT_COLUMNS), limit)


def _with_meta(doc_job: DataFrame, doc_meta: DataFrame, template: str, as_of: str, meta: list[str]) -> DataFrame:
    jobs = eligible_jobs(doc_job, template, as_of).select("id", "input_file_name", "output_file_name", "start_date")
    m = doc_meta.select(F.col("job_id"), "ds_id", *meta).dropDuplicates(["ds_id"])
    joined = jobs.join(m, jobs.id == m.job_id)
    return pick_top(
        joined,
        ["input_file_name"],
        [F.col("start_date"), F.col("id"), F.col("ds_id")],
        ["job_id", "output_file_name", *meta],
    )


def select_digital(
    doc_job: DataFrame, doc_meta: DataFrame, as_of: str = C.DEFAULT_AS_OF, limit: int | None = None
) -> DataFrame:
    """Latest ready digitally signed document per input file, with its metadata."""
    top = _with_meta(doc_job, doc_meta, "DIGITAL", as_of, DIGITAL_META)
    return _limited(top.select("job_id", *DIGITAL_COLUMNS), limit)


def select_work_order(
    doc_job: DataFrame, doc_meta: DataFrame, as_of: str = C.DEFAULT_AS_OF, limit: int | None = None
) -> DataFrame:
    """Latest ready work-order report per input file, tagged SOAS."""
    top = _with_meta(doc_job, doc_meta, "SOAS", as_of, ["contract_code_tv", "work_order_number"])
    top = top.withColumn("odl_type", F.lit(C.WORK_ORDER_TAG))
    return _limited(top.select("job_id", *WORK_ORDER_COLUMNS), limit)


def select_config(doc_config: DataFrame, as_of: str = C.DEFAULT_AS_OF) -> DataFrame:
    """Today's active terms documents with their version and target path.

    Each settings row is paired with every ``<name>_version`` row, which may
    be inactive or old; the settings table is small and fixed, and is
    broadcast after a size check.
    """
    name = F.col("config_name")
    today = (
        F.col("active")
        & name.contains("CGA")
        & ~name.contains("version")
        & (F.col("created_date") >= _ntz(_day(as_of)))
        & (F.col("created_date") < _ntz(_day(as_of, -1)))
    )
    t = doc_config.where(today).select(
        F.concat(name, F.lit("_version")).alias("_version_name"),
        F.col("config_name").alias("t_name"),
        F.col("config_value").alias("file_name"),
    )
    v = broadcast_if_small(
        doc_config.select(F.col("config_name").alias("v_name"), F.col("config_value").alias("cga_version"))
    )
    joined = t.join(v, t._version_name == v.v_name, "left")
    out_name = F.concat(token(F.col("t_name"), "_", 2), F.lit("/"), F.coalesce(F.col("file_name"), F.lit("")))
    return joined.select("cga_version", "file_name", out_name.alias("output_file_name"))


def select_template(tables: Catalog, template: str, as_of: str = C.DEFAULT_AS_OF, limit: int | None = None) -> DataFrame:
    """A template's selection; all but terms documents carry the ``job_id`` they come from."""
    if template == "CONTRATTO":
        return select_contract(tables.doc_job, as_of, limit)
    if template == "DIGITAL":
        return select_digital(tables.doc_job, tables.doc_meta, as_of, limit)
    if template == "SOAS":
        return select_work_order(tables.doc_job, tables.doc_meta, as_of, limit)
    if template == "CGA":
        return select_config(tables.doc_config, as_of)
    raise ValueError(f"unknown template: {template}")


# ------------------------------------------------------------------ manifest


def manifest_value(col: Column, dtype: str) -> Column:
    """A manifest field: NULL is empty; timestamps print seconds, plus the
    six-digit fraction when it is not zero."""
    if dtype.startswith("timestamp"):
        whole = F.date_format(col, "yyyy-MM-dd HH:mm:ss")
        frac = F.date_format(col, "SSSSSS")
        return F.when(col.isNull(), F.lit("")).when(frac == "000000", whole).otherwise(
            F.concat(whole, F.lit("."), frac)
        )
    return F.coalesce(col.cast("string"), F.lit(""))


def manifest_lines(selection: DataFrame, template: str) -> DataFrame:
    """(template, line_no, line) of the manifest for a template's selection."""
    spec = C.TEMPLATES[template]
    types = dict(selection.dtypes)
    cols = [c for c in SELECTION_COLUMNS[template] if c != spec.manifest_skips]
    line = F.concat_ws(spec.delimiter, *[manifest_value(F.col(c), types[c]) for c in cols])
    if template == "CGA":
        order = [F.col("file_name").asc_nulls_first(), F.col("cga_version").asc_nulls_first()]
    else:
        order = [F.col("input_file_name").asc_nulls_first()]
    numbered = number_rows(selection.withColumn("line", line), order, name="line_no")
    return numbered.select(F.lit(template).alias("template"), "line_no", "line")


# -------------------------------------------------------- queries over a root


def archive_select_contract(spark: SparkSession, root: str, as_of: str = C.DEFAULT_AS_OF, limit: int | None = None) -> DataFrame:
    return select_contract(Catalog(spark, root).doc_job, as_of, limit).select(*CONTRACT_COLUMNS)


def archive_select_digital(spark: SparkSession, root: str, as_of: str = C.DEFAULT_AS_OF, limit: int | None = None) -> DataFrame:
    cat = Catalog(spark, root)
    return select_digital(cat.doc_job, cat.doc_meta, as_of, limit).select(*DIGITAL_COLUMNS)


def archive_select_work_order(spark: SparkSession, root: str, as_of: str = C.DEFAULT_AS_OF, limit: int | None = None) -> DataFrame:
    cat = Catalog(spark, root)
    return select_work_order(cat.doc_job, cat.doc_meta, as_of, limit).select(*WORK_ORDER_COLUMNS)


def archive_select_config(spark: SparkSession, root: str, as_of: str = C.DEFAULT_AS_OF) -> DataFrame:
    return select_config(Catalog(spark, root).doc_config, as_of)


def archive_manifest(spark: SparkSession, root: str, template: str = "CGA", as_of: str = C.DEFAULT_AS_OF) -> DataFrame:
    """Manifest lines of one template's selection (default CGA)."""
    if template not in C.TEMPLATES:
        raise ValueError(f"unknown template: {template}")
    return manifest_lines(select_template(Catalog(spark, root), template, as_of), template)
