"""Repair rules: DuckDB statements on whole tables, plus hand-built edge cases."""

from __future__ import annotations

from collections import Counter
import pytest
from pyspark.sql import functions as F

from riparo.plans.repair import duckdb_sql as SQL
from riparo.plans.repair import feeds, rules
from tests.helpers import assert_same, rows_of_spark

CASES = [
    (rules.activation_date_backfill_query, SQL.ACTIVATION_DATE_BACKFILL),
    (rules.ceased_contract_summary_query, SQL.CEASED_CONTRACT_SUMMARY),
    (rules.asset_termination_query, SQL.ASSET_TERMINATION),
    (rules.contact_email_backfill_query, SQL.CONTACT_EMAIL_BACKFILL),
    (rules.termination_reason_backfill_query, SQL.TERMINATION_REASON_BACKFILL),
    (rules.termination_reason_candidates_query, SQL.TERMINATION_REASON_CANDIDATES),
    (rules.latest_lifecycle_order_query, SQL.LATEST_LIFECYCLE_ORDER),
    (feeds.defect_summary, SQL.DEFECT_SUMMARY),
    (feeds.apply_activation_feed, SQL.APPLY_ACTIVATION_FEED),
    (feeds.apply_termination_feed, SQL.APPLY_TERMINATION_FEED),
    (feeds.apply_email_feed, SQL.APPLY_EMAIL_FEED),
    (feeds.apply_reason_feed, SQL.APPLY_REASON_FEED),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, root, query, sql):
    assert_same(query(spark, root), root, sql)


@pytest.mark.parametrize("query,sql", CASES[:7], ids=[c[0].__name__ for c in CASES[:7]])
def test_matches_duckdb_on_odd_rows(spark, odd_root, query, sql):
    assert_same(query(spark, odd_root), odd_root, sql)


ASSET = (
    "id string, name string, childcontract__c string, status string, productcode string, "
    "rootproductspec__c string, createddate string, vlocity_cmt__activationdate__c string, "
    "vlocity_cmt__provisioningstatus__c string, vlocity_cmt__disconnectdate__c string, "
    "vlocity_cmt__action__c string, lastmodifieddate string"
)
CONTRACT = (
    "id string, contractnumber string, recordtypeid string, recordtypename__c string, status string, "
    "order_number__c string, startdate string, billing_id__c string, causale_cessazione__c string, "
    "data_richiesta_cessazione_dt__c string, data_cessazione_dt__c string, createddate string, lastmodifieddate string"
)
ORDER = (
    "id string, ordernumber string, type string, og_action__c string, status string, createddate string, "
    "og_schedulateddate__c string, offertype__c string, childcontracttv__c string, childcontractbb__c string, "
    "lastmodifieddate string"
)
RT = "id string, name string, developername string, sobjecttype string, isactive string"
T0 = "2024-01-01 00:00:00"


def asset(i, contract, created, status="ATTIVO", code="TV_X", spec="VIDEO", act=None):
    return (i, "n", contract, status, code, spec, created, act, "Active", None, "Add", T0)


def contract(i, start, status="ATTIVO", line="TV", rt="RT1", reason=None):
    return (i, "CN", rt, line, status, "N" + i, start, "B1", reason, T0, T0, T0, T0)


def order(i, created, tv=None, bb=None, kind="CLOSE_CONTRACT", status="COMPLETED", offer="TV", action=None):
    return (i, "OR", kind, action, status, created, T0, offer, tv, bb, T0)


@pytest.fixture()
def recordtype(spark):
    return spark.createDataFrame([("RT1", "TV", "Contract_TV", "Contract", "true"), ("RT2", "BB", "Contract_BB", "Contract", "true")], RT)


def test_activation_date_is_the_later_date_and_null_start_keeps_row(spark, recordtype):
    assets = spark.createDataFrame(
        [
            asset("A1", "C1", "2023-01-01 10:00:00"),  # before the start
            asset("A2", "C1", "2023-03-01 10:00:00"),  # after the start
            asset("A3", "C1", "2023-02-01 10:00:00"),  # equal to the start day
            asset("A4", "C2", "2023-02-01 10:00:00"),  # contract without a start
            asset("A5", "C1", None),  # no creation date, start present: dropped
            asset("A1", "C1", "2023-01-01 10:00:00"),  # exact repeat
        ],
        ASSET,
    )
    contracts = spark.createDataFrame([contract("C1", "2023-02-01 10:00:00"), contract("C2", None)], CONTRACT)
    got = {r.assetid: r.date_to_update for r in rules.activation_date_backfill(assets, contracts, recordtype).collect()}
    assert got == {"A1": "2023-02-01", "A2": "2023-03-01", "A3": "2023-02-01", "A4": None}


def test_malformed_timestamp_fails_the_rule(spark, recordtype):
    assets = spark.createDataFrame([asset("A1", "C1", "2023-01-01")], ASSET)
    contracts = spark.createDataFrame([contract("C1", "2023-02-01 10:00:00")], CONTRACT)
    with pytest.raises(Exception):
        rules.activation_date_backfill(assets, contracts, recordtype).collect()


def test_summary_counts_na_once_and_late_offer_mismatch_gives_null_date(spark, recordtype):
    assets = spark.createDataFrame(
        [asset(f"A{i}", "C1", T0, spec="VIDEO") for i in range(2)]
        + [asset(f"T{i}", "C1", T0, spec="TELCO") for i in range(3)],
        ASSET,
    )
    contracts = spark.createDataFrame([contract("C1", T0, status="CESSATO")], CONTRACT)
    orders = spark.createDataFrame(
        [
            order("O1", "2024-01-01 10:00:00", tv="C1", offer="TV"),
            order("O2", "2024-01-05 10:00:00", tv="C1", offer="BB"),  # latest, other offer type
        ],
        ORDER,
    )
    s = rules.ceased_contract_summary(contracts, assets, recordtype, orders).collect()
    assert len(s) == 1 and s[0].numero_asset_attivi == 3 and s[0].createddate_tv is None
    term = rules.asset_termination(contracts, assets, recordtype, orders).collect()
    assert sorted(r.id for r in term) == ["A0", "A1"]
    assert all(r.vlocity_cmt__disconnectdate__c is None for r in term)


def test_summary_counts_distinct_values(spark, recordtype):
    assets = spark.createDataFrame(
        [
            asset("A1", "C1", T0, spec="VIDEO"),
            asset("A1", "C1", T0, spec="VIDEO"),  # exact repeat
            asset("A2", "C1", T0, spec=None),
            asset("T1", "C1", T0, spec="TELCO"),
            asset("T1", "C2", T0, spec="TELCO"),
            asset("T2", "C2", T0, spec="TELCO"),
            asset("V1", "C2", T0, spec="VIDEO"),
            asset("V2", "C2", T0, spec="VIDEO"),
            asset("T3", "C3", T0, spec="TELCO"),
            asset("X1", "C4", T0, spec="VIDEO"),
            asset("X2", "C4", T0, spec="TELCO"),
        ],
        ASSET,
    )
    contracts = spark.createDataFrame(
        [
            contract("C1", T0, status="CESSATO"),
            contract("C2", T0, status="CESSATO", line="BB", rt="RT2"),
            contract("C3", T0, status="CESSATO"),
            contract("C4", T0, status="CESSATO", line="MA"),
        ],
        CONTRACT,
    )
    orders = spark.createDataFrame([order("O1", T0, tv="C1")], ORDER)
    # C1: A1, A2, NA; C2: T1, T2, NA; C3 and C4: NA alone.
    got = {
        r.contratto_id: r.numero_asset_attivi
        for r in rules.ceased_contract_summary(contracts, assets, recordtype, orders).collect()
    }
    assert got == {"C1": 3, "C2": 3, "C3": 1, "C4": 1}


def test_termination_skips_llama_missing_code_and_migration_fee(spark, recordtype):
    assets = spark.createDataFrame(
        [
            asset("A1", "C1", T0, spec="VIDEO"),
            asset("A2", "C1", T0, spec="LLAMA"),
            asset("A3", "C1", T0, code=None),
            asset("A4", "C1", T0, code="COSTI_DI_MIGRAZIONE_BB"),
        ],
        ASSET,
    )
    contracts = spark.createDataFrame([contract("C1", T0, status="CESSATO")], CONTRACT)
    orders = spark.createDataFrame([order("O1", "2024-01-01 10:00:00", tv="C1")], ORDER)
    term = rules.asset_termination(contracts, assets, recordtype, orders).collect()
    assert [(r.id, r.vlocity_cmt__disconnectdate__c) for r in term] == [("A1", "2024-01-01T10:00:00.000+0000")]


def test_reason_blocked_by_later_reconnection_and_tie_goes_to_higher_id(spark, recordtype):
    contracts = spark.createDataFrame(
        [contract("C1", T0, status="CESSATO"), contract("C2", T0, status="CESSATO")], CONTRACT
    )
    orders = spark.createDataFrame(
        [
            order("O1", "2024-01-01 10:00:00", tv="C1"),
            order("O2", "2024-01-02 10:00:00", tv="C1", kind="CONTRACT_RECONNECTION"),
            order("O3", "2024-01-01 10:00:00", bb="C2", status="SUBMITTED"),
            order("O4", "2024-01-01 10:00:00", tv="C2"),  # same time, higher id wins
        ],
        ORDER,
    )
    got = rules.termination_reason_candidates(contracts, recordtype, orders).collect()
    assert [(r.id, r.ordine_id) for r in got] == [("C2", "O4")]


def test_reason_batch_is_first_five_by_id(spark, root):
    full = rules.termination_reason_candidates_query(spark, root).select("id").orderBy("id").collect()
    batch = rules.termination_reason_backfill_query(spark, root).select("id").collect()
    assert [r.id for r in batch] == [r.id for r in full[:5]]


def test_email_empty_string_is_present_and_contact_can_repeat(spark):
    contracts = spark.createDataFrame(
        [
            ("K1", "CN", "RT1", "TV", "ATTIVO", "N", T0, "B1", None, T0, T0, T0, T0),
            ("K2", "CN", "RT1", "BB", "ATTIVO", "N", T0, "B2", None, T0, T0, T0, T0),
            ("K3", "CN", "RT1", "BB", "ATTIVO", "N", T0, "B3", None, T0, T0, T0, T0),
        ],
        CONTRACT,
    )
    account_schema = (
        "id string, parentid string, name string, recordtypeid string, vlocity_cmt__personcontactid__c string, "
        "vlocity_cmt__billdeliverymethod__c string, vlocity_cmt__billingemailaddress__c string, createddate string"
    )
    accounts = spark.createDataFrame(
        [
            ("P1", None, "p", "r", "X1", None, None, T0),
            ("P2", None, "p", "r", "X2", None, None, T0),
            ("B1", "P1", "b", "r", None, "ELETTRONICO", "a@x", T0),
            ("B2", "P1", "b", "r", None, "ELETTRONICO", "b@x", T0),
            ("B3", "P2", "b", "r", None, "ELETTRONICO", "c@x", T0),
        ],
        account_schema,
    )
    contacts = spark.createDataFrame(
        [("X1", "f", "l", None, "P1", T0), ("X2", "f", "l", "", "P2", T0)],
        "id string, firstname string, lastname string, email string, accountid string, createddate string",
    )
    got = sorted(tuple(r) for r in rules.contact_email_backfill(contracts, accounts, contacts).collect())
    assert got == [("X1", "a@x"), ("X1", "b@x")]
    nxt = feeds.apply_feed("contact_email_backfill", contacts, rules.contact_email_backfill(contracts, accounts, contacts))
    assert {r.id: r.email for r in nxt.collect()} == {"X1": "a@x", "X2": ""}


def test_feed_application_is_idempotent(spark, root):
    t = rules.crm_tables(spark, root)
    feed = rules.run_rule("asset_termination", t)
    once = feeds.apply_feed("asset_termination", t["crm_asset"], feed)
    twice = feeds.apply_feed("asset_termination", once, feed)
    assert rows_of_spark(once) == rows_of_spark(twice)


def test_results_do_not_depend_on_partitioning(spark, root):
    t = rules.crm_tables(spark, root)
    base = rules.run_rule("activation_date_backfill", t)
    shuffled = {k: v.repartition(13) for k, v in t.items()}
    other = rules.run_rule("activation_date_backfill", shuffled)
    assert rows_of_spark(base) == rows_of_spark(other)


def test_second_round_only_finds_null_patches(spark, root):
    t = rules.crm_tables(spark, root)
    feed = rules.run_rule("activation_date_backfill", t)
    t2 = dict(t)
    t2["crm_asset"] = feeds.apply_feed("activation_date_backfill", t["crm_asset"], feed)
    again = rules.run_rule("activation_date_backfill", t2)
    assert again.where(F.col("date_to_update").isNotNull()).isEmpty()
    assert again.count() == feed.where(F.col("date_to_update").isNull()).count()


def test_account_with_very_many_contracts_is_split_over_tasks(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    hot = F.when(F.col("id") % 50 < 49, F.lit("B0")).otherwise(F.concat(F.lit("B"), F.col("id").cast("string")))
    contracts = spark.range(20_000).repartition(8).select(
        F.concat(F.lit("C"), "id").alias("id"), F.lit("ATTIVO").alias("status"), F.lit("TV").alias("recordtypename__c"),
        hot.alias("billing_id__c"),
    )
    # Made-up accounts: each billing account has a parent of its own.
    ids = spark.range(20_000)
    accounts = ids.select(
        F.concat(F.lit("B"), "id").alias("id"), F.concat(F.lit("P"), "id").alias("parentid"),
        F.lit("ELETTRONICO").alias("vlocity_cmt__billdeliverymethod__c"),
        F.concat("id", F.lit("@x.it")).alias("vlocity_cmt__billingemailaddress__c"),
        F.lit(None).cast("string").alias("vlocity_cmt__personcontactid__c"),
    ).union(ids.select(
        F.concat(F.lit("P"), "id"), F.lit(None), F.lit(None), F.lit(None), F.concat(F.lit("N"), "id")
    ))
    people = ids.select(F.concat(F.lit("N"), "id").alias("id"), F.lit(None).cast("string").alias("email"))
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = rules.contact_email_backfill(contracts, accounts, people)
        counts = Counter(r.id for r in rows.collect())
        plan = rows._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert counts["N0"] == 19_600 and sum(counts.values()) == 20_000
    assert "SortMergeJoin(skew=true)" in plan
