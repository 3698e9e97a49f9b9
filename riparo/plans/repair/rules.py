"""CRM repair rules: which records are inconsistent and what to patch.

Each rule is a function of DataFrames returning the rows to patch (the audit
rows; the feed is a projection of them).  Rows exported more than once are
copies, so each side is reduced to one row per id after its filters: the
reduction stays small and its id partitioning serves the join that follows.
The functions taking ``(spark, root)`` read the tables under ``root``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riparo import config as C
from riparo.functions.dates import (
    DAY_PATTERN,
    MINUTE_PATTERN,
    as_of_ts,
    crm_ts,
    iso_ms,
    later_of,
)
from riparo.operators.latest import latest_first, pick_top
from riparo.operators.sizing import broadcast_if_small
from riparo.sources.tables import Catalog

ACTIVATION_COLUMNS = [
    "assetid",
    "productcode",
    "order_number",
    "asset_status",
    "asset_activ_date",
    "contract_startdate",
    "asset_createddate",
    "recordtypename",
    "date_to_update",
    "update_time",
]
ACTIVATION_FEED_COLUMNS = ["assetid", "date_to_update"]
SUMMARY_COLUMNS = [
    "numero_asset_attivi",
    "contratto_id",
    "order_number__c",
    "data_cessazione_dt__c",
    "recordtypename__c",
    "type_tv",
    "status_tv",
    "og_action_tv",
    "type_bb",
    "status_bb",
    "og_action_bb",
    "createddate_tv",
    "createddate_bb",
]
TERMINATION_COLUMNS = [
    "id",
    "status",
    "vlocity_cmt__provisioningstatus__c",
    "vlocity_cmt__disconnectdate__c",
    "vlocity_cmt__action__c",
]
EMAIL_COLUMNS = ["id", "email_to_update"]
REASON_COLUMNS = [
    "id",
    "causale_cessazione__c",
    "order_number__c",
    "contract_status",
    "recordtypename__c",
    "data_cessazione_dt__c",
    "data_richiesta_cessazione_dt__c",
    "ordine_id",
    "ordine_tipo",
    "ordine_status",
    "ordine_created_at",
    "og_schedulateddate__c",
]
LIFECYCLE_COLUMNS = [
    "contract_id",
    "side",
    "order_id",
    "type",
    "status",
    "og_action__c",
    "offertype__c",
    "createddate",
]


# ---------------------------------------------------------------- predicates


def is_lifecycle_order(o: DataFrame | None = None) -> Column:
    """Closure or reconnection orders, and consistency changes that cease."""
    t, a, s = F.col("type"), F.col("og_action__c"), F.col("status")
    kind = t.isin(*C.LIFECYCLE_TYPES) | ((t == C.CONSISTENCY_TYPE) & (a == C.CEASE_ACTION))
    return kind & s.isin(*C.LIFECYCLE_STATUSES)


def is_chargeable(productcode: Column, fee_codes: tuple[str, ...]) -> Column:
    """Product code present, not a penalty and not one of ``fee_codes``."""
    return (
        productcode.isNotNull()
        & ~productcode.contains(C.PENALTY_MARK)
        & ~productcode.isin(*fee_codes)
    )


def record_types(recordtype: DataFrame) -> DataFrame:
    """Record-type id to name; the table is small and fixed, checked before broadcast."""
    rt = recordtype.select(F.col("id").alias("rt_id"), F.col("name").alias("rt_name")).distinct()
    return broadcast_if_small(rt)


# ---------------------------------------------------------- lifecycle orders


def order_sides(order: DataFrame) -> DataFrame:
    """Lifecycle orders, one row per non-NULL contract column (side tv or bb)."""
    o = order.where(is_lifecycle_order()).select(
        "id",
        "type",
        "status",
        "og_action__c",
        "offertype__c",
        "createddate",
        "og_schedulateddate__c",
        F.inline(
            F.array(
                F.struct(F.lit("tv").alias("side"), F.col("childcontracttv__c").alias("contract_id")),
                F.struct(F.lit("bb").alias("side"), F.col("childcontractbb__c").alias("contract_id")),
            )
        ),
    )
    return o.where(F.col("contract_id").isNotNull()).withColumn("created_ts", crm_ts("createddate"))


_ORDER_PAYLOAD = [
    "id",
    "type",
    "status",
    "og_action__c",
    "offertype__c",
    "createddate",
    "created_ts",
    "og_schedulateddate__c",
]


def latest_orders_wide(order: DataFrame) -> DataFrame:
    """Per contract: the latest lifecycle order of each side, as structs ``tv`` and ``bb``.

    Both sides come from one aggregate over one scan: the winner is the
    maximum of (time present, time, id, payload), partially aggregated
    before the shuffle, so a contract with many orders costs no single task
    more than its share.
    """
    sides = order_sides(order)
    rank = latest_first(F.col("created_ts"), F.col("id"))
    row = F.struct(*[r.alias(f"_rank{i}") for i, r in enumerate(rank)], *[F.col(p) for p in _ORDER_PAYLOAD])
    side = F.col("side")
    return sides.groupBy("contract_id").agg(
        F.max(F.when(side == "tv", row)).alias("tv"),
        F.max(F.when(side == "bb", row)).alias("bb"),
    )


def latest_orders_by_side(order: DataFrame) -> DataFrame:
    """Latest lifecycle order per (contract_id, side): newest time, NULL last, higher id."""
    wide = latest_orders_wide(order)
    long = wide.select(
        "contract_id",
        F.inline(
            F.array(
                F.struct(F.lit("tv").alias("side"), F.col("tv").alias("_o")),
                F.struct(F.lit("bb").alias("side"), F.col("bb").alias("_o")),
            )
        ),
    ).where(F.col("_o").isNotNull())
    return long.select("contract_id", "side", *[F.col(f"_o.{p}").alias(p) for p in _ORDER_PAYLOAD])


def latest_lifecycle_order(order: DataFrame) -> DataFrame:
    """The latest lifecycle order each contract relies on, per side."""
    return latest_orders_by_side(order).select(
        "contract_id",
        "side",
        F.col("id").alias("order_id"),
        "type",
        "status",
        "og_action__c",
        "offertype__c",
        "createddate",
    )


def latest_orders_any_side(order: DataFrame) -> DataFrame:
    """Latest lifecycle order per contract across both contract columns."""
    wide = latest_orders_wide(order)
    best = F.greatest(F.col("tv"), F.col("bb"))
    return wide.select("contract_id", best.alias("_o")).select(
        "contract_id", *[F.col(f"_o.{p}").alias(p) for p in _ORDER_PAYLOAD]
    )


# ------------------------------------------------------ activation date


def undated_assets(asset: DataFrame, contract: DataFrame, recordtype: DataFrame) -> DataFrame:
    """Active assets lacking an activation date, with their active TV, MA or BB contract."""
    a = asset.where(
        (F.col("status") == C.ATTIVO) & F.col("vlocity_cmt__activationdate__c").isNull()
    ).select(
        F.col("id").alias("assetid"),
        "productcode",
        F.col("childcontract__c"),
        F.col("status").alias("asset_status"),
        F.col("vlocity_cmt__activationdate__c").alias("asset_activ_date"),
        F.col("createddate").alias("asset_createddate"),
    )
    # Repeated contracts stay here: the last step leaves one row per asset, and a
    # plain scan on both sides lets adaptive execution split a very large contract.
    c = contract.where(F.col("status") == C.ATTIVO).select(
        F.col("id").alias("contract_id"),
        F.col("recordtypeid"),
        F.col("order_number__c").alias("order_number"),
        F.col("startdate").alias("contract_startdate"),
    )
    rt = record_types(recordtype).where(F.col("rt_name").isin(*C.PRODUCT_LINES_REPAIRED))
    return a.join(c, a.childcontract__c == c.contract_id).join(rt, F.col("recordtypeid") == F.col("rt_id"))


def activation_date_backfill(
    asset: DataFrame, contract: DataFrame, recordtype: DataFrame, as_of: str = C.DEFAULT_AS_OF
) -> DataFrame:
    """Active assets lacking an activation date under active TV, MA or BB contracts.

    ``date_to_update`` is the later of asset creation and contract start as
    ``yyyy-MM-dd``, NULL when either is NULL.  A row is kept when the start is
    NULL or the creation date is present.
    """
    joined = undated_assets(asset, contract, recordtype).where(
        F.col("contract_startdate").isNull() | F.col("asset_createddate").isNotNull()
    )
    later = later_of(crm_ts("asset_createddate"), crm_ts("contract_startdate"))
    out = joined.select(
        "assetid",
        "productcode",
        "order_number",
        "asset_status",
        "asset_activ_date",
        "contract_startdate",
        "asset_createddate",
        F.col("rt_name").alias("recordtypename"),
        F.date_format(later, DAY_PATTERN).alias("date_to_update"),
        F.date_format(as_of_ts(as_of), MINUTE_PATTERN).alias("update_time"),
    )
    return out.dropDuplicates(["assetid"])


# ------------------------------------------------- ceased contracts


def ceased_contracts(contract: DataFrame, recordtype: DataFrame) -> DataFrame:
    c = (
        contract.where(
            (F.col("status") == C.CESSATO)
            & F.col("recordtypename__c").isNotNull()
            & (F.col("recordtypename__c") != "HW")
        )
        .select(
            F.col("id").alias("contratto_id"),
            "recordtypeid",
            "order_number__c",
            "data_cessazione_dt__c",
            "recordtypename__c",
        )
        .dropDuplicates(["contratto_id"])
    )
    return c.join(record_types(recordtype), F.col("recordtypeid") == F.col("rt_id"))


def chargeable_assets(asset: DataFrame, *more: str) -> DataFrame:
    """Active chargeable assets: owning contract, id, whether the spec is TELCO, and ``more`` columns."""
    telco = F.coalesce(F.col("rootproductspec__c") == "TELCO", F.lit(False))
    return asset.where(
        (F.col("status") == C.ATTIVO) & is_chargeable(F.col("productcode"), C.FEE_CODES_SUMMARY)
    ).select("childcontract__c", "id", telco.alias("telco"), *more)


def chargeable_asset_counts(asset: DataFrame) -> DataFrame:
    """Per contract: distinct chargeable active asset ids with TELCO spec and without.

    Also whether any such asset (id or not) has each kind of spec.  Counted on
    the asset side before any join: the de-duplication shuffles on
    (contract, asset), which spreads a contract that owns a large share of
    the assets, and the per-contract counts are then partially aggregated, so
    every task sees about the same number of rows.
    """
    a = chargeable_assets(asset).distinct()
    has_id = F.col("id").isNotNull()
    return a.groupBy("childcontract__c").agg(
        F.count_if(F.col("telco") & has_id).alias("n_telco"),
        F.count_if(~F.col("telco") & has_id).alias("n_other"),
        F.max(F.col("telco")).alias("any_telco"),
        F.max(~F.col("telco")).alias("any_other"),
    )


def _side(side: str, field: str) -> Column:
    """A field of the side's latest order, NULL unless its offer type matches the line."""
    o = F.col(side)
    return F.when(o["offertype__c"] == F.col("rt_name"), o[field])


def matching_asset_number() -> Column:
    """Distinct values among a contract's counted assets, from counts of its kinds of assets.

    The values are the ids of assets matching the contract's line (TV: spec
    other than TELCO or none; BB: TELCO), plus the text NA once when any asset
    does not match: other lines give 1.
    """
    line = F.col("recordtypename__c")
    return (
        F.when(line == "TV", F.col("n_other") + F.col("any_telco").cast("int"))
        .when(line == "BB", F.col("n_telco") + F.col("any_other").cast("int"))
        .otherwise(F.lit(1))
    )


def ceased_contract_summary(
    contract: DataFrame, asset: DataFrame, recordtype: DataFrame, order: DataFrame
) -> DataFrame:
    """Ceased contracts with active chargeable assets, counted, with their latest orders.

    The latest order of each side is attached only when its offer type equals
    the record-type name.
    """
    c = ceased_contracts(contract, recordtype)
    counts = chargeable_asset_counts(asset)
    summary = c.join(counts, c.contratto_id == counts.childcontract__c)
    wide = latest_orders_wide(order)
    j = summary.join(wide, summary.contratto_id == wide.contract_id, "left")
    return j.select(
        matching_asset_number().cast("bigint").alias("numero_asset_attivi"),
        "contratto_id",
        "order_number__c",
        "data_cessazione_dt__c",
        "recordtypename__c",
        _side("tv", "type").alias("type_tv"),
        _side("tv", "status").alias("status_tv"),
        _side("tv", "og_action__c").alias("og_action_tv"),
        _side("bb", "type").alias("type_bb"),
        _side("bb", "status").alias("status_bb"),
        _side("bb", "og_action__c").alias("og_action_bb"),
        iso_ms(_side("tv", "created_ts")).alias("createddate_tv"),
        iso_ms(_side("bb", "created_ts")).alias("createddate_bb"),
    )


def asset_termination(
    contract: DataFrame, asset: DataFrame, recordtype: DataFrame, order: DataFrame
) -> DataFrame:
    """Termination patches for chargeable active assets of summarised ceased contracts.

    BB contracts terminate their TELCO assets on the BB-side order date; TV and
    MA contracts terminate assets whose spec is neither TELCO nor LLAMA (or is
    missing) on the TV-side date.  A missing order leaves the date NULL.
    Such an asset is chargeable, so its contract needs no test of its own.
    """
    c = ceased_contracts(contract, recordtype)
    wide = latest_orders_wide(order)
    dated = c.join(wide, c.contratto_id == wide.contract_id, "left").select(
        "contratto_id",
        "recordtypename__c",
        iso_ms(_side("tv", "created_ts")).alias("createddate_tv"),
        iso_ms(_side("bb", "created_ts")).alias("createddate_bb"),
    )
    # Dealt by another key first, so that the join shuffles both sides itself and
    # adaptive execution can split a contract that owns a large share of the assets.
    dated = dated.repartition(F.xxhash64("contratto_id"))
    spec = F.col("rootproductspec__c")
    cand = asset.where(
        (F.col("status") == C.ATTIVO) & is_chargeable(F.col("productcode"), C.FEE_CODES_TERMINATION)
    ).select("id", "childcontract__c", "rootproductspec__c")
    line = F.col("recordtypename__c")
    bb_match = (line == "BB") & (spec == "TELCO")
    tv_match = line.isin("TV", "MA") & (~spec.isin("TELCO", "LLAMA") | spec.isNull())
    joined = cand.join(
        dated,
        (F.col("childcontract__c") == F.col("contratto_id")) & (bb_match | tv_match),
    )
    date = F.when(line == "BB", F.col("createddate_bb")).otherwise(F.col("createddate_tv"))
    out = joined.select(
        "id",
        F.lit(C.CESSATO).alias("status"),
        F.lit(C.PROVISIONING_DELETED).alias("vlocity_cmt__provisioningstatus__c"),
        date.alias("vlocity_cmt__disconnectdate__c"),
        F.lit(C.ACTION_DISCONNECT).alias("vlocity_cmt__action__c"),
    )
    return out.dropDuplicates(["id"])


# ------------------------------------------------------------ e-mail


def contact_email_backfill(
    contract: DataFrame, account: DataFrame, contact: DataFrame
) -> DataFrame:
    """Person contacts with no e-mail, patched with the billing e-mail of each active contract.

    One row per qualifying contract, so a contact can repeat with equal or
    different addresses.  The empty string counts as an address present.
    """
    c = (
        contract.where(
            (F.col("status") == C.ATTIVO) & F.col("recordtypename__c").isin(*C.PRODUCT_LINES_REPAIRED)
        )
        .select(F.col("id").alias("contract_id"), "billing_id__c")
        .dropDuplicates(["contract_id"])
    )
    billing = (
        account.where(
            (F.col("vlocity_cmt__billdeliverymethod__c") == C.ELECTRONIC_BILLING)
            & F.col("vlocity_cmt__billingemailaddress__c").isNotNull()
        )
        .select(
            F.col("id").alias("billing_id"),
            F.col("parentid").alias("billing_parent"),
            F.col("vlocity_cmt__billingemailaddress__c").alias("email_to_update"),
        )
        .dropDuplicates(["billing_id"])
    )
    parent = (
        account.where(F.col("vlocity_cmt__personcontactid__c").isNotNull())
        .select(
            F.col("id").alias("parent_id"),
            F.col("vlocity_cmt__personcontactid__c").alias("person_contact"),
        )
        .dropDuplicates(["parent_id"])
    )
    person = (
        contact.where(F.col("email").isNull())
        .select(F.col("id").alias("contact_id"))
        .distinct()
    )
    # Accounts are resolved first: the contracts then meet them in a join of two
    # shuffles, in which an account that owns very many contracts can be split.
    owners = billing.join(parent, F.col("billing_parent") == F.col("parent_id")).join(
        person, F.col("person_contact") == F.col("contact_id")
    )
    rows = c.join(owners.select("billing_id", "contact_id", "email_to_update"), F.col("billing_id__c") == F.col("billing_id"))
    return rows.select(F.col("contact_id").alias("id"), "email_to_update")


# ------------------------------------------------ termination reason


def contracts_without_reason(contract: DataFrame, recordtype: DataFrame) -> DataFrame:
    """Ceased TV, MA or BB contracts with no termination reason, and their record type's name."""
    c = (
        contract.where(
            (F.col("status") == C.CESSATO)
            & F.col("causale_cessazione__c").isNull()
            & F.col("recordtypename__c").isin(*C.PRODUCT_LINES_REPAIRED)
        )
        .select(
            "id",
            "recordtypeid",
            "order_number__c",
            F.col("status").alias("contract_status"),
            "recordtypename__c",
            "data_cessazione_dt__c",
            "data_richiesta_cessazione_dt__c",
        )
        .dropDuplicates(["id"])
    )
    return c.join(record_types(recordtype), F.col("recordtypeid") == F.col("rt_id"))


def termination_reason_candidates(
    contract: DataFrame, recordtype: DataFrame, order: DataFrame
) -> DataFrame:
    """Ceased contracts with no reason whose latest lifecycle order is a completed closure.

    The latest order is chosen over both contract columns first; only then
    are offer type, order type and status checked, so a later reconnection or
    pending order blocks the repair.
    """
    c = contracts_without_reason(contract, recordtype)
    latest = latest_orders_any_side(order).select(
        F.col("contract_id"),
        F.col("id").alias("ordine_id"),
        F.col("type").alias("ordine_tipo"),
        F.col("status").alias("ordine_status"),
        F.col("offertype__c").alias("ordine_offerta"),
        iso_ms(F.col("created_ts")).alias("ordine_created_at"),
        "og_schedulateddate__c",
    )
    fixed = c.join(latest, c.id == latest.contract_id).where(
        (F.col("ordine_offerta") == F.col("rt_name"))
        & (F.col("ordine_tipo") != C.RECONNECTION_TYPE)
        & F.col("ordine_status").isin(*C.COMPLETED_STATUSES)
    )
    return fixed.select(
        "id",
        F.lit(C.DEFAULT_REASON).alias("causale_cessazione__c"),
        "order_number__c",
        "contract_status",
        "recordtypename__c",
        "data_cessazione_dt__c",
        "data_richiesta_cessazione_dt__c",
        "ordine_id",
        "ordine_tipo",
        "ordine_status",
        "ordine_created_at",
        "og_schedulateddate__c",
    )


def termination_reason_backfill(
    contract: DataFrame, recordtype: DataFrame, order: DataFrame, limit: int | None = 5
) -> DataFrame:
    """The first ``limit`` candidates by contract id (all of them when ``limit`` is None)."""
    rows = termination_reason_candidates(contract, recordtype, order)
    if limit is None:
        return rows
    return rows.orderBy("id").limit(limit)


# ------------------------------------------------------ rules by name


RULE_COLUMNS = {
    "activation_date_backfill": ACTIVATION_COLUMNS,
    "asset_termination": TERMINATION_COLUMNS,
    "contact_email_backfill": EMAIL_COLUMNS,
    "termination_reason_backfill": REASON_COLUMNS,
    "termination_reason_candidates": REASON_COLUMNS,
}
FEED_COLUMNS = {
    "activation_date_backfill": ACTIVATION_FEED_COLUMNS,
    "asset_termination": TERMINATION_COLUMNS,
    "contact_email_backfill": EMAIL_COLUMNS,
    "termination_reason_backfill": REASON_COLUMNS,
    "termination_reason_candidates": REASON_COLUMNS,
}


#: The tables that each rule reads.
RULE_TABLES = {
    "activation_date_backfill": ("crm_asset", "crm_contract", "crm_recordtype"),
    "asset_termination": ("crm_contract", "crm_asset", "crm_recordtype", "crm_order"),
    "contact_email_backfill": ("crm_contract", "crm_account", "crm_contact"),
    "termination_reason_backfill": ("crm_contract", "crm_recordtype", "crm_order"),
    "termination_reason_candidates": ("crm_contract", "crm_recordtype", "crm_order"),
}


def run_rule(
    name: str,
    tables: dict[str, DataFrame],
    as_of: str = C.DEFAULT_AS_OF,
    reason_limit: int | None = 5,
) -> DataFrame:
    """Audit rows of the rule ``name`` over ``tables`` (keyed by table name)."""
    t = tables
    if name == "activation_date_backfill":
        return activation_date_backfill(t["crm_asset"], t["crm_contract"], t["crm_recordtype"], as_of)
    if name == "asset_termination":
        return asset_termination(t["crm_contract"], t["crm_asset"], t["crm_recordtype"], t["crm_order"])
    if name == "contact_email_backfill":
        return contact_email_backfill(t["crm_contract"], t["crm_account"], t["crm_contact"])
    if name == "termination_reason_backfill":
        return termination_reason_backfill(
            t["crm_contract"], t["crm_recordtype"], t["crm_order"], reason_limit
        )
    if name == "termination_reason_candidates":
        return termination_reason_candidates(t["crm_contract"], t["crm_recordtype"], t["crm_order"])
    raise ValueError(f"unknown repair rule: {name}")


def crm_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    cat = Catalog(spark, root)
    return {
        n: cat.table(n)
        for n in ("crm_asset", "crm_contract", "crm_recordtype", "crm_order", "crm_account", "crm_contact")
    }


# ----------------------------------------------- queries over a table root


def activation_date_backfill_query(spark: SparkSession, root: str, as_of: str = C.DEFAULT_AS_OF) -> DataFrame:
    return run_rule("activation_date_backfill", crm_tables(spark, root), as_of)


def ceased_contract_summary_query(spark: SparkSession, root: str) -> DataFrame:
    t = crm_tables(spark, root)
    return ceased_contract_summary(t["crm_contract"], t["crm_asset"], t["crm_recordtype"], t["crm_order"])


def asset_termination_query(spark: SparkSession, root: str) -> DataFrame:
    return run_rule("asset_termination", crm_tables(spark, root))


def contact_email_backfill_query(spark: SparkSession, root: str) -> DataFrame:
    return run_rule("contact_email_backfill", crm_tables(spark, root))


def termination_reason_backfill_query(spark: SparkSession, root: str, limit: int | None = 5) -> DataFrame:
    return run_rule("termination_reason_backfill", crm_tables(spark, root), reason_limit=limit)


def termination_reason_candidates_query(spark: SparkSession, root: str) -> DataFrame:
    return run_rule("termination_reason_candidates", crm_tables(spark, root))


def latest_lifecycle_order_query(spark: SparkSession, root: str) -> DataFrame:
    return latest_lifecycle_order(Catalog(spark, root).crm_order)
