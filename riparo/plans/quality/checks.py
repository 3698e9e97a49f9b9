"""Data-quality checks of the CRM export that the repair rules rely on.

Reference checks (does this id exist?) first reduce the referencing side to
its distinct reference values, which is a map-side pre-aggregated shuffle
even when one contract owns a large share of the assets.  Only the dangling
references, a small set, are then joined back to the rows that carry them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riparo import config as C
from riparo.functions.text import short_id
from riparo.operators.sizing import broadcast_if_small
from riparo.plans.repair import rules as R
from riparo.session import run_dir
from riparo.sinks.batches import append_changes, committed, read_changes
from riparo.sources.tables import Catalog

# Text timestamps each rule reads, per table.
DATE_COLUMNS = {
    "crm_contract": ["startdate", "createddate", "lastmodifieddate", "data_richiesta_cessazione_dt__c", "data_cessazione_dt__c"],
    "crm_asset": ["createddate", "lastmodifieddate"],
    "crm_order": ["createddate", "og_schedulateddate__c", "lastmodifieddate"],
    "crm_account": ["createddate"],
    "crm_contact": ["createddate"],
}
# Sketches hold up to 2 ** this many ids exactly.
SKETCH_BITS = 14
CRM_ID_TABLES = ("crm_contract", "crm_asset", "crm_order", "crm_account", "crm_contact", "crm_recordtype")


def valid_crm_ts(value: Column) -> Column:
    """Exactly ``yyyy-MM-dd HH:mm:ss`` (19 characters) naming a real date and time."""
    shape = value.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
    return shape & F.try_to_timestamp(value, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()


def invalid_dates(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, id, value) of every non-NULL invalid date text."""
    out = None
    for table, cols in DATE_COLUMNS.items():
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])
        stacked = tables[table].select("id", F.inline(pairs)).where(
            F.col("value").isNotNull() & ~valid_crm_ts(F.col("value"))
        )
        part = stacked.select(F.lit(table).alias("table_name"), "column_name", "id", "value")
        out = part if out is None else out.unionByName(part)
    return out.distinct()


def crm_date_validation(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write invalid date texts to a quarantine table; returns its rows."""
    path = f"{(out_root or run_dir(spark, 'date_quarantine')).rstrip('/')}/crm_date_quarantine"
    invalid_dates(R.crm_tables(spark, root)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def duplicate_rows(df: DataFrame, table: str) -> DataFrame:
    """Ids held by two or more rows: copies (rows) and versions (distinct rows)."""
    row = F.struct(*[F.col(c) for c in df.columns])
    return df.groupBy("id").agg(
        F.count(F.lit(1)).alias("copies"), F.count_distinct(row).alias("versions")
    ).where(F.col("copies") >= 2).select(F.lit(table).alias("table_name"), "id", "copies", "versions")


def crm_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    cat = Catalog(spark, root)
    out = None
    for t in CRM_ID_TABLES:
        part = duplicate_rows(cat.table(t), t)
        out = part if out is None else out.unionByName(part)
    return out


def dangling(refs: DataFrame, ref_col: str, targets: DataFrame, target_col: str) -> DataFrame:
    """Distinct non-NULL values of ``ref_col`` that match no ``target_col``."""
    values = refs.select(F.col(ref_col).alias("_ref")).where(F.col("_ref").isNotNull()).distinct()
    ids = targets.select(F.col(target_col).alias("_ref")).distinct()
    return values.join(ids, "_ref", "left_anti")


def orphan_assets(spark: SparkSession, root: str) -> DataFrame:
    """Assets whose contract reference is NULL (null_ref) or points to no contract (missing)."""
    cat = Catalog(spark, root)
    asset = cat.crm_asset.select("id", "childcontract__c", "status")
    missing = broadcast_if_small(dangling(asset, "childcontract__c", cat.crm_contract, "id"))
    nulls = asset.where(F.col("childcontract__c").isNull()).withColumn("reason", F.lit("null_ref"))
    gone = asset.join(missing, asset.childcontract__c == missing._ref, "left_semi").withColumn("reason", F.lit("missing"))
    return nulls.unionByName(gone).dropDuplicates(["id"])


def orphan_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders naming no contract (side none), or a contract that does not exist (tv, bb)."""
    cat = Catalog(spark, root)
    order = cat.crm_order.select("id", "type", "status", "childcontracttv__c", "childcontractbb__c").dropDuplicates(["id"])
    none = order.where(F.col("childcontracttv__c").isNull() & F.col("childcontractbb__c").isNull()).select(
        F.col("id").alias("order_id"), F.lit("none").alias("side"), F.lit(None).cast("string").alias("contract_id"), "type", "status"
    )
    sides = order.select(
        "id", "type", "status",
        F.inline(F.array(
            F.struct(F.lit("tv").alias("side"), F.col("childcontracttv__c").alias("contract_id")),
            F.struct(F.lit("bb").alias("side"), F.col("childcontractbb__c").alias("contract_id")),
        )),
    ).where(F.col("contract_id").isNotNull())
    missing = broadcast_if_small(dangling(sides, "contract_id", cat.crm_contract, "id"))
    gone = sides.join(missing, sides.contract_id == missing._ref, "left_semi").select(
        F.col("id").alias("order_id"), "side", "contract_id", "type", "status"
    )
    return none.unionByName(gone)


def contract_recordtype_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Contracts whose stored product line differs from their record type's name."""
    cat = Catalog(spark, root)
    c = cat.crm_contract.select("id", "status", "recordtypeid", "recordtypename__c").dropDuplicates(["id"])
    rt = R.record_types(cat.crm_recordtype)
    j = c.join(rt, c.recordtypeid == rt.rt_id, "left")
    return j.where(~F.col("recordtypename__c").eqNullSafe(F.col("rt_name"))).select(
        "id", "status", "recordtypeid", "recordtypename__c", F.col("rt_name").alias("recordtype_name")
    )


def billing_account_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Contracts with a missing billing account; billing accounts with a missing parent."""
    cat = Catalog(spark, root)
    account = cat.crm_account
    c = cat.crm_contract.select("id", "billing_id__c").dropDuplicates(["id"])
    missing_bill = broadcast_if_small(dangling(c, "billing_id__c", account, "id"))
    contract_rows = c.join(missing_bill, c.billing_id__c == missing_bill._ref, "left").where(
        F.col("billing_id__c").isNull() | F.col("_ref").isNotNull()
    ).select(F.lit("contract_billing").alias("kind"), "id", F.col("billing_id__c").alias("ref"))
    billing = account.where(
        F.col("vlocity_cmt__billdeliverymethod__c").isNotNull() | F.col("vlocity_cmt__billingemailaddress__c").isNotNull()
    ).select("id", "parentid").dropDuplicates(["id"])
    missing_parent = broadcast_if_small(dangling(billing, "parentid", account, "id"))
    account_rows = billing.join(missing_parent, billing.parentid == missing_parent._ref, "left").where(
        F.col("parentid").isNull() | F.col("_ref").isNotNull()
    ).select(F.lit("account_parent").alias("kind"), "id", F.col("parentid").alias("ref"))
    return contract_rows.unionByName(account_rows)


def email_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Contacts the e-mail repair would patch with two or more different addresses.

    A contact's addresses come from its parent's billing accounts, so each
    group is small.
    """
    t = R.crm_tables(spark, root)
    rows = R.contact_email_backfill(t["crm_contract"], t["crm_account"], t["crm_contact"])
    g = rows.groupBy(F.col("id").alias("contact_id")).agg(
        F.array_sort(F.collect_set("email_to_update")).alias("addresses"),
        F.count(F.lit(1)).alias("contracts"),
    )
    return g.where(F.size("addresses") >= 2)


def id_short_form(spark: SparkSession, root: str) -> DataFrame:
    """Ids whose 15-character short form is shared by another id of the same table."""
    cat = Catalog(spark, root)
    ids = None
    for t in ("crm_contact", "crm_account", "crm_contract"):
        part = cat.table(t).select(F.lit(t).alias("table_name"), "id").distinct()
        ids = part if ids is None else ids.unionByName(part)
    ids = ids.withColumn("short_id", short_id(F.col("id")))
    shared = ids.groupBy("table_name", "short_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    return ids.join(shared.select("table_name", "short_id"), ["table_name", "short_id"], "left_semi").select(
        "table_name", "id", "short_id"
    )


def asset_sketches(asset: DataFrame) -> DataFrame:
    """Per contract, sketches of its chargeable active assets with TELCO spec and without.

    ``newest`` is the latest modification among the assets read.
    """
    kept = R.chargeable_assets(asset, "lastmodifieddate")
    telco = F.col("telco")
    return kept.groupBy("childcontract__c").agg(
        F.theta_sketch_agg(F.when(telco, F.col("id")), SKETCH_BITS).alias("telco_ids"),
        F.theta_sketch_agg(F.when(~telco, F.col("id")), SKETCH_BITS).alias("other_ids"),
        F.max(telco).alias("any_telco"),
        F.max(~telco).alias("any_other"),
        F.max("lastmodifieddate").alias("newest"),
    )


def merge_sketches(found: DataFrame) -> DataFrame:
    """One row per contract from the sketches of any sets of assets, overlapping ones too."""
    return found.groupBy("childcontract__c").agg(
        *[F.theta_union_agg(c, SKETCH_BITS).alias(c) for c in ("telco_ids", "other_ids")],
        *[F.max(c).alias(c) for c in ("any_telco", "any_other", "newest")],
    )


def approx_ceased_asset_counts(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Per ceased contract of the summary, the distinct matching-asset count, estimated.

    Keeps one sketch per contract under ``out_root``; the next run there reads
    only assets modified since and merges theirs.  Counts are exact up to 2 **
    SKETCH_BITS, and beyond that within about one percent.  An asset that was
    counted once stays counted, so start a new folder from time to time.
    """
    t = R.crm_tables(spark, root)
    base = f"{(out_root or run_dir(spark, 'asset_sketches')).rstrip('/')}/sketches"
    state, asset = read_changes(spark, base, merge_sketches), t["crm_asset"]
    if state is not None:
        asset = asset.where(F.col("lastmodifieddate") >= F.lit(state.agg(F.max("newest")).first()[0] or ""))
    append_changes(asset_sketches(asset), base, max(committed(spark, base, "batch"), default=-1) + 1, merge_sketches)
    counts = read_changes(spark, base, merge_sketches).select(
        "childcontract__c", "any_telco", "any_other",
        F.theta_sketch_estimate("telco_ids").alias("n_telco"), F.theta_sketch_estimate("other_ids").alias("n_other"),
    )
    ceased = R.ceased_contracts(t["crm_contract"], t["crm_recordtype"])
    return ceased.join(counts, F.col("contratto_id") == F.col("childcontract__c")).select(
        "contratto_id", R.matching_asset_number().cast("double").alias("approx_assets")
    )


def status_conflicts(contract: DataFrame, recordtype: DataFrame, order: DataFrame) -> DataFrame:
    """Contracts whose status contradicts their latest lifecycle order.

    Only a completed order for the contract's own product line counts; when
    the latest is another, no older one takes its place.
    """
    c = contract.where(F.col("status").isin(C.ATTIVO, C.CESSATO)).select("id", "status", "recordtypeid")
    c = c.dropDuplicates(["id"]).join(R.record_types(recordtype), F.col("recordtypeid") == F.col("rt_id"))
    latest = R.latest_orders_any_side(order).where(F.col("status").isin(*C.COMPLETED_STATUSES)).select(
        "contract_id",
        F.col("id").alias("order_id"),
        F.col("type").alias("order_type"),
        F.col("createddate").alias("order_createddate"),
        "offertype__c",
    )
    reconnected = F.col("order_type") == C.RECONNECTION_TYPE
    conflict = F.when((F.col("status") == C.ATTIVO) & ~reconnected, "active_after_closure").when(
        (F.col("status") == C.CESSATO) & reconnected, "ceased_after_reconnection"
    )
    return (
        c.join(latest, (c.id == latest.contract_id) & (F.col("offertype__c") == F.col("rt_name")))
        .select("id", "status", conflict.alias("conflict"), "order_id", "order_type", "order_createddate")
        .where("conflict is not null")
    )


def contract_status_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Active contracts that were closed, and ceased ones that were reconnected."""
    t = R.crm_tables(spark, root)
    return status_conflicts(t["crm_contract"], t["crm_recordtype"], t["crm_order"])
