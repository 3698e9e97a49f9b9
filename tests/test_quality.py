"""Data-quality checks against DuckDB, and the approximate count's guarantees."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from riparo.plans.quality import checks as Q
from riparo.plans.quality import duckdb_sql as SQL
from riparo.plans.repair import rules as R
from tests.helpers import assert_same, rows_of_spark

CASES = [
    (Q.crm_date_validation, SQL.CRM_DATE_VALIDATION),
    (Q.crm_duplicate_rows, SQL.CRM_DUPLICATE_ROWS),
    (Q.orphan_assets, SQL.ORPHAN_ASSETS),
    (Q.orphan_orders, SQL.ORPHAN_ORDERS),
    (Q.contract_recordtype_mismatch, SQL.CONTRACT_RECORDTYPE_MISMATCH),
    (Q.billing_account_orphans, SQL.BILLING_ACCOUNT_ORPHANS),
    (Q.email_conflicts, SQL.EMAIL_CONFLICTS),
    (Q.id_short_form, SQL.ID_SHORT_FORM),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, root, query, sql):
    assert_same(query(spark, root), root, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_on_odd_rows(spark, odd_root, query, sql):
    assert_same(query(spark, odd_root), odd_root, sql)


def test_date_validation_rejects_impossible_dates(spark):
    df = spark.createDataFrame(
        [("2024-02-30 10:00:00",), ("2024-02-10 10:00:00",), ("2024-02-10T10:00:00.000+0000",), (" 2024-02-10 10:00:00",), ("2024-02-10",)],
        "v string",
    )
    got = [r.ok for r in df.select(Q.valid_crm_ts(F.col("v")).alias("ok")).collect()]
    assert got == [False, True, False, False, False]


def test_approximate_counts_are_exact_when_small_and_close_when_large(spark, root, monkeypatch):
    exact = {r.contratto_id: r.numero_asset_attivi for r in R.ceased_contract_summary_query(spark, root).collect()}
    for bits, error in ((14, 0), (8, 0.25)):
        monkeypatch.setattr(Q, "SKETCH_BITS", bits)
        approx = {r.contratto_id: r.approx_assets for r in Q.approx_ceased_asset_counts(spark, root).collect()}
        assert set(approx) == set(exact)
        assert all(abs(approx[k] - n) <= (0 if n < 100 else error * n) for k, n in exact.items())


def test_new_assets_update_the_counts_without_reading_old_ones(spark, root, scratch):
    tables, out = f"{scratch}/tables", f"{scratch}/out"
    os.mkdir(tables)
    for name in os.listdir(root):
        if name != "crm_asset.parquet":
            os.symlink(f"{root}/{name}", f"{tables}/{name}")
    asset = spark.read.parquet(f"{root}/crm_asset.parquet")
    middle = asset.agg(F.percentile(F.unix_timestamp(F.to_timestamp("lastmodifieddate")), 0.5)).first()[0]
    old = F.unix_timestamp(F.to_timestamp("lastmodifieddate")) < middle
    asset.where(old).write.parquet(f"{tables}/crm_asset.parquet")
    Q.approx_ceased_asset_counts(spark, tables, out)
    # Only new assets are left to read.
    os.rename(f"{tables}/crm_asset.parquet", f"{scratch}/old")
    asset.where(~old).write.parquet(f"{tables}/crm_asset.parquet")
    got = {r.contratto_id: r.approx_assets for r in Q.approx_ceased_asset_counts(spark, tables, out).collect()}
    assert got == {r.contratto_id: r.numero_asset_attivi for r in R.ceased_contract_summary_query(spark, root).collect()}


def test_date_quarantine_table_holds_every_invalid_value(spark, odd_root, scratch):
    rows = rows_of_spark(Q.crm_date_validation(spark, odd_root, out_root=scratch))
    assert rows and rows == rows_of_spark(spark.read.parquet(f"{scratch}/crm_date_quarantine"))
