"""Incremental jobs on the customer feed: current customer records and the customer-account join."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from bankflow.customers.cleansing import get_cleansing_expressions
from bankflow.entities import CUSTOMERS, LONG, build_schema
from bankflow.operators.layout import KEY_BUCKETS, key_bucket
from bankflow.plans.marts import (
    ACCOUNT_DETAILS,
    CUSTOMER_ACCOUNTS_SCHEMA,
    CUSTOMER_DETAILS,
    customer_accounts,
    customer_accounts_table,
)
from bankflow.sources.tables import Table
from bankflow.sources.warehouse import Warehouse, Zone
from bankflow.streaming.current_table import CurrentTable
from bankflow.streaming.jobs import ChangeFeed, IncrementalJob


class CurrentCustomers(IncrementalJob):
    """Maintains the latest cleansed record per customer by upserting updates into an initial snapshot.

    Versions are compared on their raw values, so those are stored alongside the cleansed ones. The
    ``current_customers`` view exposes only the cleansed values.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        customers: DataFrame,
        updates: ChangeFeed,
        today: date,
    ):
        super().__init__(warehouse, "current_customers")
        self._feed = updates
        self._cleansed = {
            f"cleansed_{name}": expr
            for name, expr in get_cleansing_expressions(today).items()
        }
        columns = CUSTOMERS.feed_schema.fieldNames()
        initial_df = customers.select(*columns).withColumns(self._cleansed)
        self._table = CurrentTable(
            warehouse, "current_customers", initial_df.schema, CUSTOMERS.key
        )
        if self._table.is_blank():
            self._table.merge(initial_df)
        exprs = (
            (
                f"cleansed_{name} AS {name}"
                if f"cleansed_{name}" in self._cleansed
                else name
            )
            for name in columns
        )
        self._view = warehouse.publish_view(
            Zone.ANALYTICS,
            "current_customers",
            f"SELECT {', '.join(exprs)} FROM ({self._table.sql})",
        )

    def stream(self) -> DataFrame:
        return self._feed.rows(self).withColumns(self._cleansed)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.merge(batch_df)

    def read(self) -> DataFrame:
        return self.spark.table(self._view)


class LiveCustomerAccounts(IncrementalJob):
    """Incrementally joins customers to accounts, appending each match once both rows have arrived.

    Either side can be arbitrarily late, so a stream-stream join would keep both tables in executor state, with all
    rows of a skewed customer key in one task. Instead, each side is persisted to a table bucketed by customer, and a
    batch reads only the buckets of its own customers. ``num_buckets`` must not change between runs.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        customers: ChangeFeed,
        accounts: ChangeFeed,
        num_buckets: int = KEY_BUCKETS,
    ):
        super().__init__(warehouse, "live_customer_accounts")
        self._pairs = customer_accounts_table(warehouse, "live_customer_accounts")
        self._seen_customers = self._side(
            "seen_customers", CUSTOMER_DETAILS, num_buckets
        )
        self._seen_accounts = self._side("seen_accounts", ACCOUNT_DETAILS, num_buckets)
        self._customers = customers
        self._accounts = accounts

    def _side(self, name: str, columns: Sequence[str], num_buckets: int) -> Table:
        schema = build_schema(
            *(CUSTOMER_ACCOUNTS_SCHEMA[column] for column in ("customer_id", *columns)),
            batch_id=LONG,
        )
        return self.warehouse.table(
            Zone.STAGING, name, schema, split_by=key_bucket("customer_id", num_buckets)
        )

    def stream(self) -> DataFrame:
        customers_df = self._customers.rows(self).selectExpr(
            "customer_id", *CUSTOMER_DETAILS, "true AS is_customer"
        )
        accounts_df = self._accounts.rows(self).selectExpr(
            "customer_id", *ACCOUNT_DETAILS, "false AS is_customer"
        )
        return customers_df.unionByName(accounts_df, allowMissingColumns=True).filter(
            col("customer_id").isNotNull()
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = batch_df.withColumn("batch_id", lit(batch_id))
        new_customers_df = self._seen_customers.append_batch(
            incoming_df.filter("is_customer"), batch_id
        )
        new_accounts_df = self._seen_accounts.append_batch(
            incoming_df.filter("NOT is_customer"), batch_id
        )
        existing_customers_df = self._seen_customers.read_beside(
            new_accounts_df
        ).filter(col("batch_id") < batch_id)
        new_customer_matches_df = customer_accounts(
            new_customers_df, self._seen_accounts.read_beside(new_customers_df)
        )
        new_account_matches_df = customer_accounts(
            existing_customers_df, new_accounts_df
        )
        self._pairs.append_batch(
            new_customer_matches_df.unionByName(new_account_matches_df), batch_id
        )

    def read(self) -> DataFrame:
        return self._pairs.read()
