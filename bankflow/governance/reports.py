"""Reports that span several governed tables, and audits of the role mapping and column masks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lower, when

from bankflow.entities import ACCOUNTS, CUSTOMERS, TRANSACTIONS
from bankflow.governance.policies import (
    POLICIES,
    apply_masks,
    apply_policy,
    get_customer_grants,
    apply_row_filter,
)
from bankflow.operators.skew import lookup_join, skew_join
from bankflow.operators.versions import get_latest_records
from bankflow.risk.scoring import with_risk_level


def join_customer_accounts(
    customers_df: DataFrame,
    accounts_df: DataFrame,
    mapping_df: DataFrame,
    roles: Sequence[str],
) -> DataFrame:
    """Join each role's customers to their accounts, applying the policies of both tables."""
    contacts_df = customers_df.select(
        "customer_id", "first_name", "last_name", "email", "phone_number"
    )
    balances_df = accounts_df.select(
        "customer_id", "account_id", "account_type", "current_balance", "credit_limit"
    )
    joined_df = skew_join(
        apply_policy(contacts_df, POLICIES[CUSTOMERS], mapping_df, roles),
        balances_df,
        "customer_id",
    )
    return apply_masks(joined_df, POLICIES[ACCOUNTS], roles).select(
        "role_name", *contacts_df.columns, *balances_df.columns[1:]
    )


def summarize_risk(
    transactions_df: DataFrame,
    customers_df: DataFrame,
    mapping_df: DataFrame,
    roles: Sequence[str],
) -> DataFrame:
    """Aggregate transaction counts and amounts for each role's customers by currency and risk level.

    Amounts are masked before scoring. Otherwise the risk level would leak the amount's range to a masked role.
    """
    grants_df = get_customer_grants(mapping_df, roles).join(
        customers_df.select("customer_id").distinct(), "customer_id", "left_semi"
    )
    visible_df = apply_row_filter(
        transactions_df.select("customer_id", "currency", "amount"), grants_df
    )
    return (
        with_risk_level(apply_masks(visible_df, POLICIES[TRANSACTIONS], roles))
        .groupBy("role_name", "currency", "risk_level")
        .agg(
            count("*").alias("transaction_count"), F.sum("amount").alias("total_amount")
        )
    )


def summarize_role_coverage(
    mapping_df: DataFrame, customers_df: DataFrame
) -> DataFrame:
    """Count each role's visible customers, exclusive customers and granted IDs that match no customer."""
    grants_df = (
        mapping_df.filter("role_name IS NOT NULL")
        .groupBy(lower("role_name").alias("role_name"), "customer_id")
        .agg(count("*").alias("mapping_rows"))
    )
    role_counts_df = (
        grants_df.groupBy("customer_id")
        .agg(count("*").alias("roles"))
        .join(customers_df.select("customer_id").distinct(), "customer_id", "left_semi")
    )
    role_count = col("roles")
    return (
        lookup_join(grants_df, role_counts_df, "customer_id", "left")
        .groupBy("role_name")
        .agg(
            F.sum("mapping_rows").alias("mapping_rows"),
            count(role_count).alias("visible_customers"),
            (count("customer_id") - count(role_count)).alias("dangling_ids"),
            count_if(role_count == 1).alias("sole_customers"),
        )
    )


def summarize_k_anonymity(
    customers_df: DataFrame, quasi_identifiers: Sequence[str], k: int
) -> DataFrame:
    """Count, per country, the current customers that could be re-identified from unmasked ``quasi_identifiers``.

    Customers with the same country and quasi-identifiers form an equivalence class. A class smaller than ``k`` violates
    k-anonymity, and a class of one uniquely identifies the customer.
    """
    class_size = col("count")
    return (
        get_latest_records(customers_df, CUSTOMERS.key)
        .groupBy("country", *quasi_identifiers)
        .count()
        .groupBy("country")
        .agg(
            F.sum(class_size).alias("customer_count"),
            count_if(class_size == 1).alias("singled_out"),
            F.sum(when(class_size < k, class_size).otherwise(0)).alias(
                "in_small_crowds"
            ),
            F.min(class_size).alias("smallest_crowd"),
        )
    )
