"""Entry points for the incremental jobs. Each uses an extract as its feed and writes to a new scratch warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bankflow.entities import (
    ACCOUNTS,
    CREDITS,
    CUSTOMERS,
    TRANSACTIONS,
    WATCHLISTS,
    Entity,
)
from bankflow.sources.extract import REPORTING_DAY, Extract
from bankflow.sources.warehouse import Warehouse
from bankflow.streaming.balances import AccountBalances
from bankflow.streaming.customers import CurrentCustomers, LiveCustomerAccounts
from bankflow.streaming.ingest import load_numbered_lines, read_quarantined_lines
from bankflow.streaming.jobs import ChangeFeed, IncrementalJob
from bankflow.streaming.promote import Promotion
from bankflow.streaming.transactions import DistinctTransactions, HourlyRisk, RiskAlerts


def _feed(spark: SparkSession, folder: str, entity: Entity) -> ChangeFeed:
    return ChangeFeed(spark, entity, Extract(spark, folder).raw_path(entity))


def _run_and_read(job: IncrementalJob) -> DataFrame:
    job.run()
    return job.read()


def _run_promotion(spark: SparkSession, folder: str, entity: Entity) -> DataFrame:
    return _run_and_read(
        Promotion(Warehouse.scratch(spark), _feed(spark, folder, entity))
    )


def promote_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Promote transactions and return the staging table, clustered by customer and day."""
    return _run_promotion(spark, folder, TRANSACTIONS)


def promote_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Promote customers and return the staging table, clustered by income bracket and join date."""
    return _run_promotion(spark, folder, CUSTOMERS)


def promote_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Promote accounts and return the staging table, clustered by status and credit limit."""
    return _run_promotion(spark, folder, ACCOUNTS)


def promote_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Promote credit reports and return the staging table, clustered by score and credit usage."""
    return _run_promotion(spark, folder, CREDITS)


def promote_watchlists(spark: SparkSession, folder: str) -> DataFrame:
    """Promote the watchlist and return the staging table, clustered by risk category and source."""
    return _run_promotion(spark, folder, WATCHLISTS)


def ingest_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landed lines and return the quarantined ones with their file, line number and rejection reason."""
    warehouse = Warehouse.scratch(spark)
    load_numbered_lines(warehouse, Extract(spark, folder).landing_lines())
    return read_quarantined_lines(warehouse)


def stream_risk_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return an alert enriched with customer details for each high-risk or flagged transaction in the feed."""
    customers_df = Extract(spark, folder).raw(CUSTOMERS)
    return _run_and_read(
        RiskAlerts(
            Warehouse.scratch(spark), _feed(spark, folder, TRANSACTIONS), customers_df
        )
    )


def stream_hourly_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly counts of transactions and fraud flags per risk level, including late-arriving rows."""
    return _run_and_read(
        HourlyRisk(Warehouse.scratch(spark), _feed(spark, folder, TRANSACTIONS))
    )


def stream_distinct_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the transaction feed with exact duplicates removed."""
    return _run_and_read(
        DistinctTransactions(
            Warehouse.scratch(spark), _feed(spark, folder, TRANSACTIONS)
        )
    )


def stream_current_customers(
    spark: SparkSession, folder: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Upsert the customer updates and return the latest cleansed record for each customer."""
    extract = Extract(spark, folder)
    updates = ChangeFeed(spark, CUSTOMERS, extract.path("customer_updates"))
    return _run_and_read(
        CurrentCustomers(
            Warehouse.scratch(spark), extract.raw(CUSTOMERS), updates, today
        )
    )


def stream_customer_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer-account table, maintained incrementally from both feeds."""
    customer_feed = _feed(spark, folder, CUSTOMERS)
    account_feed = _feed(spark, folder, ACCOUNTS)
    return _run_and_read(
        LiveCustomerAccounts(Warehouse.scratch(spark), customer_feed, account_feed)
    )


def stream_account_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Return balances per currency, account type and status, based on the latest version of each account."""
    return _run_and_read(
        AccountBalances(Warehouse.scratch(spark), _feed(spark, folder, ACCOUNTS))
    )
