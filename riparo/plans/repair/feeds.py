"""Writing repair feeds back into the CRM tables, and overviews of the defects.

The write-back is modelled as a pure function from (table, feed) to the next
table state; nothing is updated in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riparo import config as C
from riparo.functions.dates import as_of_text
from riparo.operators.patch import apply_patch, patched_keys
from riparo.plans.repair import rules as R
from riparo.session import run_dir
from riparo.sinks.csv_files import render_csv_lines
from riparo.sinks.delivery import write_text_files

# Per rule: target table, key in the table, key in the feed, and the patch.
FEED_TARGETS = {
    "activation_date_backfill": (
        "crm_asset",
        "assetid",
        {"vlocity_cmt__activationdate__c": "date_to_update"},
    ),
    "asset_termination": (
        "crm_asset",
        "id",
        {
            "status": "status",
            "vlocity_cmt__provisioningstatus__c": "vlocity_cmt__provisioningstatus__c",
            "vlocity_cmt__disconnectdate__c": "vlocity_cmt__disconnectdate__c",
            "vlocity_cmt__action__c": "vlocity_cmt__action__c",
        },
    ),
    "contact_email_backfill": ("crm_contact", "id", {"email": "email_to_update"}),
    "termination_reason_backfill": (
        "crm_contract",
        "id",
        {"causale_cessazione__c": "causale_cessazione__c"},
    ),
    "termination_reason_candidates": (
        "crm_contract",
        "id",
        {"causale_cessazione__c": "causale_cessazione__c"},
    ),
}


def _patch_of(rule: str) -> dict:
    _, feed_key, patches = FEED_TARGETS[rule]
    return {"key": "id", "feed_key": feed_key, "patches": {col: F.col(src) for col, src in patches.items()}}


def apply_feed(rule: str, table: DataFrame, feed: DataFrame, unique: bool = False) -> DataFrame:
    """Next state of the rule's target table after writing ``feed``; ``unique`` if no id repeats in it."""
    return apply_patch(table, feed, **_patch_of(rule), unique=unique)


def changed_by_feed(rule: str, table: DataFrame, feed: DataFrame) -> DataFrame:
    """Ids of the records whose stored values ``feed`` changes."""
    return patched_keys(table, feed, **_patch_of(rule))


def _apply_query(spark: SparkSession, root: str, rule: str, **kw) -> DataFrame:
    tables = R.crm_tables(spark, root)
    feed = R.run_rule(rule, tables, **kw)
    return apply_feed(rule, tables[FEED_TARGETS[rule][0]], feed)


def apply_activation_feed(spark: SparkSession, root: str, as_of: str = C.DEFAULT_AS_OF) -> DataFrame:
    """Asset table with each fed asset's activation date set."""
    return _apply_query(spark, root, "activation_date_backfill", as_of=as_of)


def apply_termination_feed(spark: SparkSession, root: str) -> DataFrame:
    """Asset table with each fed asset ceased, deleted and disconnected."""
    return _apply_query(spark, root, "asset_termination")


def apply_email_feed(spark: SparkSession, root: str) -> DataFrame:
    """Contact table with the e-mail feed written; the smallest address wins."""
    return _apply_query(spark, root, "contact_email_backfill")


def apply_reason_feed(spark: SparkSession, root: str, limit: int | None = 5) -> DataFrame:
    """Contract table with the termination-reason batch written."""
    return _apply_query(spark, root, "termination_reason_backfill", reason_limit=limit)


# ------------------------------------------------------------------ overview

DEFECTS = {
    "activation_date": ("activation_date_backfill", "assetid", "date_to_update"),
    "asset_termination": ("asset_termination", "id", "vlocity_cmt__disconnectdate__c"),
    "contact_email": ("contact_email_backfill", "id", "email_to_update"),
    "termination_reason": ("termination_reason_candidates", "id", "causale_cessazione__c"),
}


def defect_counts(name: str, rows: DataFrame, target: str, patch: str) -> DataFrame:
    return rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.col(target)).alias("targets"),
        F.count_if(F.col(patch).isNull()).alias("null_patches"),
    ).select(F.lit(name).alias("defect"), "rows", "targets", "null_patches")


def defect_summary_of(tables: dict[str, DataFrame], as_of: str = C.DEFAULT_AS_OF) -> DataFrame:
    out = None
    for name, (rule, target, patch) in DEFECTS.items():
        part = defect_counts(name, R.run_rule(rule, tables, as_of), target, patch)
        out = part if out is None else out.unionByName(part)
    return out


def defect_summary(spark: SparkSession, root: str, as_of: str = C.DEFAULT_AS_OF) -> DataFrame:
    """Rows, distinct targets and NULL patches of each repair rule."""
    return defect_summary_of(R.crm_tables(spark, root), as_of)


# ----------------------------------------------------------------- CSV lines

CSV_RULES = (
    "activation_date_backfill",
    "asset_termination",
    "contact_email_backfill",
    "termination_reason_backfill",
)


def rule_csv_lines(tables: dict[str, DataFrame], rule: str, kind: str, as_of: str) -> DataFrame:
    if kind not in ("audit", "feed"):
        raise ValueError(f"unknown CSV kind: {kind}")
    rows = R.run_rule(rule, tables, as_of)
    columns = R.FEED_COLUMNS[rule] if kind == "feed" else R.RULE_COLUMNS[rule]
    return render_csv_lines(rows, columns)


def audit_path(out_root: str, rule: str, as_of: str) -> str:
    """The audit file of a run, dated by its ``as_of``."""
    stamp = as_of_text(as_of).translate({ord(" "): "_", ord(":"): "-"})
    return f"{out_root.rstrip('/')}/{rule}/audit/{rule}_{stamp}.csv"


def feed_path(out_root: str, rule: str) -> str:
    """The file that the write-back reads: always the same within the folder of a run."""
    return f"{out_root.rstrip('/')}/{rule}/feed/{rule}.csv"


def feed_csv_lines(
    spark: SparkSession,
    root: str,
    rules: tuple[str, ...] | None = None,
    kinds: tuple[str, ...] = ("audit", "feed"),
    as_of: str = C.DEFAULT_AS_OF,
    out_root: str | None = None,
) -> DataFrame:
    """Write the audit and feed CSV of each rule; returns their lines (rule, kind, line_no, line)."""
    tables, out_root = R.crm_tables(spark, root), out_root or run_dir(spark, "feeds")
    out = None
    for rule in rules or CSV_RULES:
        rendered: dict[tuple, DataFrame] = {}
        for kind in kinds:
            columns = tuple(R.FEED_COLUMNS[rule] if kind == "feed" else R.RULE_COLUMNS[rule])
            if columns not in rendered:
                rendered[columns] = rule_csv_lines(tables, rule, kind, as_of)
            path = feed_path(out_root, rule) if kind == "feed" else audit_path(out_root, rule, as_of)
            part = rendered[columns].select(
                F.lit(rule).alias("rule"), F.lit(kind).alias("kind"), "line_no", "line", F.lit(path).alias("path")
            )
            out = part if out is None else out.unionByName(part)
    lines = out.checkpoint()
    write_text_files(lines, out_root)
    return lines.drop("path")
