"""Tables and views of the analytics zone."""

from pyspark.sql import DataFrame

from bankflow.entities import ACCOUNTS, CUSTOMERS, TRANSACTIONS, build_schema
from bankflow.functions.rules import register_rules
from bankflow.operators.skew import skew_join
from bankflow.risk.scoring import with_risk_level
from bankflow.sources.tables import Table, joined_once
from bankflow.sources.warehouse import Warehouse, Zone

# Columns selected from each side of the customer-account join, and the columns of the narrow transactions table.
CUSTOMER_DETAILS = (
    "first_name",
    "last_name",
    "date_of_birth",
    "gender",
    "email",
    "phone_number",
    "income_bracket",
    "customer_since",
)
ACCOUNT_DETAILS = ("account_id", "account_type", "currency", "credit_limit")
NARROW_COLUMNS = (*TRANSACTIONS.columns[:6], "merchant_name")

CUSTOMER_ACCOUNTS_SCHEMA = build_schema(
    *(CUSTOMERS.schema[name] for name in ("customer_id", *CUSTOMER_DETAILS)),
    *(ACCOUNTS.schema[name] for name in ACCOUNT_DETAILS),
)


def customer_accounts_table(
    warehouse: Warehouse, name: str = "customer_accounts"
) -> Table:
    """Return the customer-accounts table, clustered for lookups by customer and account type."""
    return warehouse.table(
        Zone.ANALYTICS, name, CUSTOMER_ACCOUNTS_SCHEMA, ("customer_id", "account_type")
    )


def narrow_transactions_table(warehouse: Warehouse) -> Table:
    """Return the narrow transactions table, clustered for queries by customer and day."""
    schema = build_schema(*(TRANSACTIONS.schema[name] for name in NARROW_COLUMNS))
    return warehouse.table(
        Zone.ANALYTICS, "narrow_transactions", schema, TRANSACTIONS.cluster_by
    )


def customer_accounts(customers_df: DataFrame, accounts_df: DataFrame) -> DataFrame:
    """Inner join customers to accounts on ``customer_id``, without cleansing or masking."""
    return skew_join(
        customers_df.select("customer_id", *CUSTOMER_DETAILS),
        accounts_df.select("customer_id", *ACCOUNT_DETAILS),
        "customer_id",
    )


def store_customer_accounts(
    warehouse: Warehouse, customers_df: DataFrame, accounts_df: DataFrame
) -> Table:
    """Create or replace the customer-accounts table."""
    table = customer_accounts_table(warehouse)
    with joined_once(
        customer_accounts(customers_df, accounts_df), accounts_df, warehouse.root
    ) as joined_df:
        table.replace(joined_df)
    return table


def store_narrow_transactions(
    warehouse: Warehouse, transactions_df: DataFrame
) -> Table:
    """Create or replace the narrow transactions table. Only its columns are read and shuffled."""
    table = narrow_transactions_table(warehouse)
    table.replace(transactions_df)
    return table


def select_narrow_with_risk_level(transactions_df: DataFrame) -> DataFrame:
    """Select the narrow transaction columns and add the risk level."""
    return with_risk_level(transactions_df.select(*NARROW_COLUMNS))


def publish_shared_customers(warehouse: Warehouse) -> str:
    """Publish the declared columns of the raw customers as a view, which reflects later loads without a refresh."""
    query = (
        f"SELECT {', '.join(CUSTOMERS.columns)} FROM {warehouse.raw(CUSTOMERS).name}"
    )
    return warehouse.publish_view(Zone.ANALYTICS, "shared_customers", query)


def publish_scored_transactions(warehouse: Warehouse) -> str:
    """Publish a view of staged transactions with their risk level. Scoring on read is cheaper than storing a copy."""
    rules_db = warehouse.database(Zone.STAGING)
    register_rules(warehouse.spark, rules_db)
    columns = f"{', '.join(TRANSACTIONS.columns)}, {rules_db}.risk_level(amount) AS risk_level"
    query = f"SELECT {columns} FROM {warehouse.staging(TRANSACTIONS).name}"
    return warehouse.publish_view(Zone.ANALYTICS, "scored_transactions", query)
