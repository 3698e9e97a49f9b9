"""Reading the catalog tables of the estate from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riparo.session import prepare

CRM_TABLES = (
    "crm_recordtype",
    "crm_contract",
    "crm_asset",
    "crm_order",
    "crm_account",
    "crm_contact",
)
OPERATIONS_TABLES = (
    "doc_job",
    "doc_meta",
    "doc_config",
    "object_put",
    "run_ledger",
    "writeback_execution",
)
ALL_TABLES = CRM_TABLES + OPERATIONS_TABLES


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table; filters and projections applied later reach the scan."""
    prepare(spark)
    return spark.read.parquet(table_path(root, name))


class Catalog:
    """Lazy access to the tables under one root: ``Catalog(spark, root).crm_asset``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = prepare(spark)
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)
