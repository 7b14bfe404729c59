"""Row-level transaction checks: business rule validation and reconciliation against loaded data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, explode, expr, lit, when

from bankflow.entities import TRANSACTIONS
from bankflow.functions.keys import fingerprint
from bankflow.operators.joins import semi_join
from bankflow.operators.skew import lookup_join
from bankflow.quality.profiles import unknown_customers
from bankflow.sources.scratch import materialize
from bankflow.sources.tables import Table, write_split
from bankflow.sources.warehouse import Warehouse, Zone


def _with_match_flag(df: DataFrame, keys_df: DataFrame, flag_col: str) -> DataFrame:
    """Add the boolean column ``flag_col``, true when the row matches a row of ``keys_df`` on all key columns."""
    joined_df = lookup_join(
        df, keys_df.distinct().withColumn(flag_col, lit(True)), keys_df.columns, "left"
    )
    return joined_df.withColumn(flag_col, col(flag_col).isNotNull())


def with_failed_rules(
    transactions: DataFrame, customers: DataFrame, countries: DataFrame
) -> DataFrame:
    """Return the declared columns plus ``failed_rules``: comma-separated rule names, or an empty string if all pass.

    Rows are joined to the unknown customer ids rather than the known ones. That set is usually small, in which case
    the transactions themselves are not shuffled.
    """
    unknown_ids = materialize(
        unknown_customers(transactions, customers).select("customer_id"),
        "unknown-customers",
    )
    locations = countries.select(
        col("country").alias("location_country"),
        explode("cities").alias("location_city"),
    )
    flagged_df = _with_match_flag(transactions, unknown_ids, "is_stranger")
    flagged_df = _with_match_flag(
        flagged_df, countries.select("currency"), "is_currency"
    )
    flagged_df = _with_match_flag(flagged_df, locations, "is_place")
    rules = {
        "missing_key": "transaction_id IS NULL OR customer_id IS NULL",
        "unknown_customer": "is_stranger",
        "bad_date": "transaction_date IS NULL OR transaction_date > loaded_at",
        "bad_amount": "amount IS NULL OR amount <= 0",
        "unknown_currency": "NOT is_currency",
        "unknown_place": "NOT is_place",
    }
    failed_rules = concat_ws(
        ",",
        *(
            when(expr(failure_condition), name)
            for name, failure_condition in rules.items()
        )
    )
    return flagged_df.select(*TRANSACTIONS.columns, failed_rules.alias("failed_rules"))


def store_validated(
    warehouse: Warehouse, validated_df: DataFrame
) -> tuple[Table, Table]:
    """Write validated transactions to the valid and quarantine tables in one pass, and return the tables in that order."""
    valid_table = warehouse.table(
        Zone.STAGING, "valid_transactions", TRANSACTIONS.schema
    )
    quarantine_table = warehouse.table(
        Zone.STAGING, "quarantined_transactions", validated_df.schema
    )
    with write_split(validated_df, col("failed_rules") == "", warehouse.root) as (
        valid_rows,
        invalid_rows,
    ):
        quarantine_table.replace(invalid_rows)
        valid_table.replace(valid_rows)
    return valid_table, quarantine_table


def reconcile(landed_df: DataFrame, loaded_df: DataFrame) -> DataFrame:
    """Return the ``status`` of each landed transaction line: no_key, new, resent (unchanged) or changed.

    The loaded table is scanned once for the landed ids, and only its row hashes are shuffled.
    """
    row_hash = fingerprint(TRANSACTIONS.columns).alias("digest")
    lines = materialize(
        landed_df.select("file_name", "line_no", "transaction_id", row_hash),
        "landed-digests",
    )
    versions = semi_join(
        loaded_df.select("transaction_id", row_hash), lines, "transaction_id"
    )
    existing_df = materialize(versions.distinct(), "earlier-digests")
    flagged_df = _with_match_flag(
        _with_match_flag(lines, existing_df, "is_resent"),
        existing_df.select("transaction_id"),
        "is_known",
    )
    status = (
        when(col("transaction_id").isNull(), "no_key")
        .when(col("is_resent"), "resent")
        .when(col("is_known"), "changed")
        .otherwise("new")
    )
    return flagged_df.select(
        "file_name", "line_no", "transaction_id", status.alias("status")
    )
