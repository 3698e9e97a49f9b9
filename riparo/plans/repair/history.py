"""What repairs change, have changed and failed to change.

The change log looks ahead: each field that today's feeds would alter.  The
history and the drift report look back, through the audit file that every past
run left in the object store.  Contract periods come from completed orders.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riparo import config as C
from riparo.functions.dates import as_of_ntz
from riparo.operators.latest import pick_top
from riparo.plans.repair import rules as R
from riparo.plans.repair.feeds import FEED_TARGETS
from riparo.sources.error_logs import ErrorLogs, error_log_objects
from riparo.sources.object_store import latest_bodies
from riparo.sources.tables import Catalog
from riparo.sources.uploads import csv_rows

#: The rule that finds every record of an automation, where its own stops at a batch.
UNLIMITED = C.AUTOMATIONS | {"termination_reason_fix": "termination_reason_candidates"}
#: Columns whose empty cell means that a fed row patched nothing.
PATCH_CELLS = ("date_to_update", "email_to_update")
#: Records of an audit file that are passed on together.
RECORDS_AT_ONCE = 10_000
AUDIT_KEY = r"^audit/([^/]+)/[^/]+$"


# ---------------------------------------------------------------- change log


def field_changes(rule: str, table: DataFrame, feed: DataFrame) -> DataFrame:
    """(record_id, column_name, old_value, new_value) of each field that ``feed`` alters.

    Patches win as in ``apply_feed``: the smallest per record, and never a null.
    """
    _, feed_key, patches = FEED_TARGETS[rule]
    new = (
        feed.where(F.col(feed_key).isNotNull())
        .groupBy(F.col(feed_key).alias("record_id"))
        .agg(*(F.min(source).alias(f"_new_{c}") for c, source in patches.items()))
    )
    old = table.select(F.col("id").alias("record_id"), *patches).dropDuplicates(["record_id"])
    fields = F.array(
        *(
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("old_value"), F.col(f"_new_{c}").alias("new_value"))
            for c in patches
        )
    )
    changes = old.join(new, "record_id").select("record_id", F.inline(fields))
    return changes.where(F.col("new_value").isNotNull() & ~F.col("old_value").eqNullSafe(F.col("new_value")))


def repair_change_log(spark: SparkSession, root: str, as_of: str = C.DEFAULT_AS_OF) -> DataFrame:
    """Every field that writing back the current feeds would change, with its old value to undo it."""
    tables = R.crm_tables(spark, root)

    def changes(automation: str, rule: str) -> DataFrame:
        target = FEED_TARGETS[rule][0]
        found = field_changes(rule, tables[target], R.run_rule(rule, tables, as_of))
        return found.select(F.lit(automation).alias("automation_name"), F.lit(target).alias("table_name"), "*")

    return reduce(DataFrame.unionByName, (changes(a, r) for a, r in UNLIMITED.items()))


# --------------------------------------------------------------- audit files


def _fed_cells(body: bytes | None) -> Iterator[tuple[str, bool]]:
    """(first cell, whether the patch cell is filled) of each record after the header."""
    records = csv_rows(body)
    header = next((r for r in records if any(c.strip() for c in r)), [])
    at = max((header.index(c) for c in PATCH_CELLS if c in header), default=None)
    for r in records:
        if r and r[0]:
            yield r[0], at is None or (at < len(r) and r[at] != "")


def fed_records(audit_put: DataFrame, files: DataFrame) -> DataFrame:
    """(bucket, key, event_time, record_id, patched) per record in the current version of ``files``.

    ``patched`` is false where the record's patch cell is empty or missing.
    Records with an empty id are left out.  Files are read record by record, so
    that memory doesn't grow with their number or length.
    """
    bodies = latest_bodies(audit_put, files).select("bucket", "key", "event_time", "body")

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.select(["bucket", "key", "event_time"])
            for i in range(batch.num_rows):
                cells = _fed_cells(batch.column("body")[i].as_py())
                while some := list(islice(cells, RECORDS_AT_ONCE)):
                    file = names.take(pa.array([i] * len(some)))
                    ids, patched = zip(*some, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [*file.columns, pa.array(ids, pa.string()), pa.array(patched, pa.bool_())],
                        [*file.schema.names, "record_id", "patched"],
                    )

    schema = T.StructType([*bodies.drop("body").schema, T.StructField("record_id", T.StringType()), T.StructField("patched", T.BooleanType())])
    return bodies.mapInArrow(listed, schema)


def record_history(audit_put: DataFrame) -> DataFrame:
    """How many audit files list each record of an automation, and when first and last."""
    files = audit_put.where(F.col("key").rlike(AUDIT_KEY))
    automation = F.regexp_extract("key", AUDIT_KEY, 1).alias("automation_name")
    # One row per file and record first, so that a record listed often in one file counts once.
    listed = fed_records(files, files).select(automation, "record_id", "bucket", "key", "event_time").distinct()
    return listed.groupBy("automation_name", "record_id").agg(
        F.count("*").alias("runs"), F.min("event_time").alias("first_fed"), F.max("event_time").alias("last_fed")
    )


def repair_history(spark: SparkSession, root: str) -> DataFrame:
    """How often each CRM record was fed to write-back: defects that keep coming back."""
    return record_history(Catalog(spark, root).table("audit_put"))


def previous_runs(ledger: DataFrame, audit_put: DataFrame, as_of: str) -> DataFrame:
    """Per automation the latest finished run before ``as_of`` whose audit file is stored."""
    files = audit_put.select("bucket", "key").distinct()
    uri = F.concat(F.lit("s3://"), F.col("bucket"), F.lit("/"), F.col("key"))
    done = ledger.where(
        F.col("status").isin(C.LEDGER_COMPLETED, C.LEDGER_PARTIAL, C.LEDGER_FAILURE)
        & F.col("automation_name").isin(*UNLIMITED)
        & (F.col("start_date") < as_of_ntz(as_of))
    )
    stored = done.join(files.withColumn("s3_file_name", uri), "s3_file_name")
    return pick_top(
        stored, ["automation_name"], [F.col("start_date"), F.col("id")], ["id", "start_date", "execution_id", "bucket", "key"]
    ).withColumnRenamed("id", "ledger_id")


def repair_feed_drift(spark: SparkSession, root: str, as_of: str = C.DEFAULT_AS_OF) -> DataFrame:
    """Records that the previous run patched, the CRM did not reject, and the rule still selects."""
    cat = Catalog(spark, root)
    audit_put = cat.table("audit_put")
    runs = previous_runs(cat.run_ledger, audit_put, as_of).checkpoint()
    fed = fed_records(audit_put, runs).where("patched").select("bucket", "key", "record_id").distinct()
    executions = runs.select(F.col("execution_id").alias("executionId"))
    logs = ErrorLogs(objects=error_log_objects(cat.object_put, executions=executions))
    rejected = logs.flatten().where("field = 'Id'").select(
        F.col("executionId").alias("execution_id"), F.col("value").alias("record_id")
    )
    silent = fed.join(runs, ["bucket", "key"]).join(rejected, ["execution_id", "record_id"], "left_anti")
    tables = R.crm_tables(spark, root)

    def selected(automation: str, rule: str) -> DataFrame:
        ids = R.run_rule(rule, tables, as_of).select(F.col(FEED_TARGETS[rule][1]).alias("record_id"))
        return ids.distinct().select(F.lit(automation).alias("automation_name"), "record_id")

    still = reduce(DataFrame.unionByName, (selected(a, r) for a, r in UNLIMITED.items()))
    return silent.join(still, ["automation_name", "record_id"], "left_semi").select(
        "automation_name", "record_id", "ledger_id", "start_date"
    )


# ---------------------------------------------------------- contract periods


def contract_periods(contract: DataFrame, recordtype: DataFrame, order: DataFrame) -> DataFrame:
    """Periods in which completed orders left each contract open or closed.

    Orders count if their offer type names the contract's record type.  Of
    orders with equal times the highest id counts, and one that changes nothing
    starts no period.
    """
    lines = contract.select(F.col("id").alias("contract_id"), "recordtypeid").distinct()
    lines = lines.join(R.record_types(recordtype), F.col("recordtypeid") == F.col("rt_id"))
    orders = R.order_sides(order.where(F.col("status").isin(*C.COMPLETED_STATUSES)))
    counted = orders.where("created_ts is not null").join(
        lines.select("contract_id", F.col("rt_name").alias("offertype__c")), ["contract_id", "offertype__c"]
    )
    state: Column = F.when(F.col("type") == C.RECONNECTION_TYPE, F.lit("open")).otherwise(F.lit("closed"))
    events = pick_top(
        counted.withColumn("state", state), ["contract_id", "created_ts"], [F.col("id")], ["id", "state"]
    )
    by_time = Window.partitionBy("contract_id").orderBy("created_ts")
    turns = events.withColumn("_before", F.lag("state").over(by_time)).where(~F.col("state").eqNullSafe(F.col("_before")))
    start = F.col("created_ts").cast("timestamp_ntz")
    return turns.select(
        "contract_id",
        "state",
        start.alias("valid_from"),
        F.lead(start).over(by_time).alias("valid_to"),
        F.col("id").alias("order_id"),
    )


def contract_state_history(spark: SparkSession, root: str) -> DataFrame:
    """Open and closed periods of every contract with a completed lifecycle order."""
    cat = Catalog(spark, root)
    return contract_periods(cat.crm_contract, cat.crm_recordtype, cat.crm_order)


# ------------------------------------------------------ left for people to mend


def unrepaired(tables: dict[str, DataFrame]) -> DataFrame:
    """(automation_name, record_id, reason) of each defect that its rule can't mend in full."""
    contract, recordtype, order = tables["crm_contract"], tables["crm_recordtype"], tables["crm_order"]
    asset, account, contact = tables["crm_asset"], tables["crm_account"], tables["crm_contact"]

    undated = R.undated_assets(asset, contract, recordtype).select(
        F.col("assetid").alias("record_id"),
        F.when(F.col("contract_startdate").isNull(), F.lit("no_start_date"))
        .when(F.col("asset_createddate").isNull(), F.lit("no_created_date"))
        .alias("reason"),
    )
    unended = R.asset_termination(contract, asset, recordtype, order).select(
        F.col("id").alias("record_id"),
        F.when(F.col("vlocity_cmt__disconnectdate__c").isNull(), F.lit("no_order_date")).alias("reason"),
    )
    # With an address for every account, the e-mail rule finds those that lack one too.
    email = "vlocity_cmt__billingemailaddress__c"
    addressed = account.withColumn(email, F.coalesce(email, F.lit("")))
    mended = R.contact_email_backfill(contract, account, contact).select("id")
    silent = R.contact_email_backfill(contract, addressed, contact).select("id").distinct().join(mended, "id", "left_anti")
    silent = silent.select(F.col("id").alias("record_id"), F.lit("no_billing_email").alias("reason"))

    latest = R.latest_orders_any_side(order).select(
        "contract_id", F.struct("type", "status", "offertype__c").alias("latest")
    )
    kept_open = R.contracts_without_reason(contract, recordtype).join(latest, F.col("id") == F.col("contract_id"), "left")
    reason = (
        F.when(F.col("contract_id").isNull(), F.lit("no_order"))
        .when(~F.col("latest.offertype__c").eqNullSafe(F.col("rt_name")), F.lit("other_line"))
        .when(F.col("latest.type") == C.RECONNECTION_TYPE, F.lit("reconnected"))
        .when(~F.col("latest.status").isin(*C.COMPLETED_STATUSES), F.lit("not_completed"))
    )
    kept_open = kept_open.select(F.col("id").alias("record_id"), reason.alias("reason"))

    found = {
        "activation_date_fix": undated.distinct(),
        "asset_termination_fix": unended,
        "contact_email_fix": silent,
        "termination_reason_fix": kept_open,
    }
    named = (d.select(F.lit(a).alias("automation_name"), "*").where("reason is not null") for a, d in found.items())
    return reduce(DataFrame.unionByName, named)


def unrepaired_records(spark: SparkSession, root: str) -> DataFrame:
    """Defective records that no repair can fully mend, and what stands in the way."""
    return unrepaired(R.crm_tables(spark, root))
