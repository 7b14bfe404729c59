"""Predefined jobs over an extract: table builds, an upsert read through governed views, and staging audit and repair."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from bankflow.customers.cleansing import get_cleansing_expressions
from bankflow.customers.updates import merge_into_staging
from bankflow.entities import ACCOUNTS, CUSTOMERS, TRANSACTIONS
from bankflow.governance.views import publish_governed_view
from bankflow.operators.joins import union_all
from bankflow.plans.marts import store_customer_accounts, store_narrow_transactions
from bankflow.plans.repair import repair_staging
from bankflow.plans.upkeep import compare_by_load_day
from bankflow.sources.extract import REPORTING_DAY, Extract
from bankflow.sources.warehouse import Warehouse
from bankflow.streaming.jobs import ChangeFeed
from bankflow.streaming.promote import Promotion


def build_customer_accounts(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Build and return the customer-accounts table, clustered by customer and account type."""
    read_raw = Extract(spark, extract_dir).raw
    return store_customer_accounts(
        Warehouse.scratch(spark), read_raw(CUSTOMERS), read_raw(ACCOUNTS)
    ).read()


def build_narrow_transactions(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Build and return the seven-column transactions table, clustered by customer and day."""
    return store_narrow_transactions(
        Warehouse.scratch(spark), Extract(spark, extract_dir).raw(TRANSACTIONS)
    ).read()


def promotion_audit(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Promote the transactions and reconcile by load day to verify that each was staged exactly once, unchanged."""
    extract = Extract(spark, extract_dir)
    promotion = Promotion(
        Warehouse.scratch(spark),
        ChangeFeed(spark, TRANSACTIONS, extract.raw_path(TRANSACTIONS)),
    )
    promotion.run()
    return compare_by_load_day(extract.raw(TRANSACTIONS), promotion.staging.read())


def repair_staged_transactions(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Repair the corrupted staging table and return the missing, duplicated, modified and unexpected rows found."""
    extract = Extract(spark, extract_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.staging(TRANSACTIONS).append(extract.staged_transactions())
    return repair_staging(warehouse, TRANSACTIONS, extract.raw(TRANSACTIONS))


def updates_to_governed_customers(
    spark: SparkSession, extract_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Upsert customer updates, then return the rows of staging (null role) and of two views published beforehand."""
    extract = Extract(spark, extract_dir)
    warehouse = Warehouse.scratch(spark)
    Promotion(
        warehouse,
        ChangeFeed(spark, CUSTOMERS, extract.raw_path(CUSTOMERS)),
        get_cleansing_expressions(today),
    ).run()
    warehouse.role_mapping().append(extract.role_mapping())
    views_by_role = {
        role: publish_governed_view(warehouse, CUSTOMERS, role)
        for role in ("sales_team", "marketing_team")
    }
    merge_into_staging(warehouse, extract.customer_updates(), today)
    return union_all(
        spark.table(name).select(
            lit(role).cast("string").alias("role_name"), *CUSTOMERS.columns
        )
        for role, name in {
            None: warehouse.staging(CUSTOMERS).name,
            **views_by_role,
        }.items()
    )
