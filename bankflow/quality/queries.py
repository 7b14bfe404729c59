"""Predefined data quality queries over an extract."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from bankflow.entities import ACCOUNTS, CUSTOMERS, ENTITIES, TRANSACTIONS
from bankflow.functions.literals import timestamp_ntz_literal
from bankflow.operators.joins import count_change_fanout, join_changes
from bankflow.operators.versions import get_latest_records
from bankflow.quality import profiles, validation
from bankflow.sources.extract import Extract
from bankflow.sources.landing_format import filter_accepted, parse_lines
from bankflow.sources.warehouse import Warehouse

CHANGES_SINCE = datetime(2024, 8, 1)


def raw_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return row, null and distinct counts and max string length for every declared column of the raw tables."""
    read_raw = Extract(spark, folder).raw
    return profiles.profile_columns([(entity, read_raw(entity)) for entity in ENTITIES])


def key_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count null, duplicate, conflicting and orphaned keys in each raw table."""
    read_raw = Extract(spark, folder).raw
    return profiles.check_key_integrity(
        [(entity, read_raw(entity)) for entity in ENTITIES], read_raw(CUSTOMERS)
    )


def load_delay_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the freshness of the transaction feed per load day."""
    return profiles.compute_load_delays(Extract(spark, folder).raw(TRANSACTIONS))


def validate_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Split transactions into valid and quarantine tables by business rules, and return the quarantined rows."""
    extract = Extract(spark, folder)
    validated_df = validation.with_failed_rules(
        extract.raw(TRANSACTIONS), extract.raw(CUSTOMERS), extract.countries()
    )
    _, quarantine_table = validation.store_validated(
        Warehouse.scratch(spark), validated_df
    )
    return quarantine_table.read()


def reconcile_landing_with_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Classify landed transactions as new rows, redeliveries or corrections to a loaded row."""
    extract = Extract(spark, folder)
    lines = extract.landing_lines().filter(col("entity") == TRANSACTIONS.name)
    return validation.reconcile(
        filter_accepted(parse_lines(lines, TRANSACTIONS)),
        extract.declared(TRANSACTIONS),
    )


def current_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate redelivered and corrected transactions to the latest record per id, with its delivery count."""
    return get_latest_records(
        Extract(spark, folder).raw(TRANSACTIONS),
        TRANSACTIONS.key,
        deliveries=count("*"),
    )


def join_account_changes(
    spark: SparkSession, folder: str, since: datetime = CHANGES_SINCE
) -> DataFrame:
    """Left join the full account table to its changes by customer. Each row appears once per change, and at least once."""
    accounts = Extract(spark, folder).raw(ACCOUNTS)
    changes = accounts.filter(col("loaded_at") >= timestamp_ntz_literal(since))
    return join_changes(accounts.select(*ACCOUNTS.columns), changes, "customer_id")


def transaction_change_fanout(
    spark: SparkSession, folder: str, since: datetime = CHANGES_SINCE
) -> DataFrame:
    """Count the rows per customer that joining all transactions to their changes would produce."""
    transactions = Extract(spark, folder).raw(TRANSACTIONS)
    return count_change_fanout(
        transactions, col("loaded_at") >= timestamp_ntz_literal(since), "customer_id"
    )
