"""Physical plans: no Python row UDFs, Cartesian products or single-partition
shuffles in the per-record jobs, and filters and projections reach the Parquet scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from riparo.plans.archive import delivery as D
from riparo.plans.archive import selection as S
from riparo.plans.ledger import reports as L
from riparo.plans.quality import checks as Q
from riparo.plans.repair import feeds as FD
from riparo.plans.repair import rules as R

QUERIES = [
    R.activation_date_backfill_query,
    R.ceased_contract_summary_query,
    R.asset_termination_query,
    R.contact_email_backfill_query,
    R.termination_reason_candidates_query,
    R.latest_lifecycle_order_query,
    FD.apply_activation_feed,
    FD.apply_termination_feed,
    S.archive_select_contract,
    S.archive_select_digital,
    S.archive_select_work_order,
    S.archive_select_config,
    D.archive_backlog,
    D.missing_documents,
    D.orphan_doc_meta,
    D.document_store_usage,
    L.error_log_flatten,
    L.error_log_rejects,
    L.writeback_error_counts,
    L.execution_latest_state,
    L.recent_executions_per_flow,
    Q.crm_duplicate_rows,
    Q.orphan_assets,
    Q.orphan_orders,
    Q.email_conflicts,
    Q.id_short_form,
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_udf_cartesian_product_or_single_partition(spark, root, query):
    text = plan_text(query(spark, root))
    for bad in (
        "BatchEvalPython",
        "ArrowEvalPython",
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "SinglePartition",
    ):
        assert bad not in text


def test_asset_scan_is_pruned_and_filtered(spark, root):
    text = plan_text(R.activation_date_backfill_query(spark, root))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line and "crm_asset" in line][0]
    assert "EqualTo(status,ATTIVO)" in scan and "IsNull(vlocity_cmt__activationdate__c)" in scan
    assert "lastmodifieddate" not in scan.split("ReadSchema")[1]
