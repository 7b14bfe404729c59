"""Check that streaming tables match their batch definitions regardless of micro-batch boundaries or crashes."""

import math
from datetime import date, datetime

import pytest
from bankflow.entities import (
    ACCOUNTS,
    CUSTOMERS,
    TIMESTAMP_NTZ,
    STRING,
    TRANSACTIONS,
    build_schema,
)
from bankflow.sources.tables import Table
from bankflow.sources.warehouse import Zone
from bankflow.streaming import queries
from bankflow.streaming.balances import TOTALS_SCHEMA, AccountBalances
from bankflow.streaming.current_table import CurrentTable
from bankflow.streaming.customers import CurrentCustomers, LiveCustomerAccounts
from bankflow.streaming.jobs import ChangeFeed
from bankflow.streaming.transactions import DistinctTransactions, HourlyRisk, RiskAlerts
from tests.failures import run_and_crash_after
from tests.support import add_parquet_file, assert_rows_equal, create_df

TABLES = {
    "raw_transactions": TRANSACTIONS,
    "raw_customers": CUSTOMERS,
    "raw_accounts": ACCOUNTS,
    "customer_updates": CUSTOMERS,
}

# Maps each query to its change feed tables and a job factory taking (warehouse, static customers, *feeds).
JOBS = {
    queries.stream_risk_alerts: (
        ["raw_transactions"],
        lambda warehouse, customers_df, feed: RiskAlerts(warehouse, feed, customers_df),
    ),
    queries.stream_hourly_risk: (
        ["raw_transactions"],
        lambda warehouse, _, feed: HourlyRisk(warehouse, feed),
    ),
    queries.stream_distinct_transactions: (
        ["raw_transactions"],
        lambda warehouse, _, feed: DistinctTransactions(warehouse, feed),
    ),
    queries.stream_current_customers: (
        ["customer_updates"],
        lambda warehouse, customers_df, feed: CurrentCustomers(
            warehouse, customers_df, feed, date(2024, 9, 1)
        ),
    ),
    queries.stream_customer_accounts: (
        ["raw_customers", "raw_accounts"],
        lambda warehouse, _, *feeds: LiveCustomerAccounts(warehouse, *feeds),
    ),
    queries.stream_account_balances: (
        ["raw_accounts"],
        lambda warehouse, _, feed: AccountBalances(warehouse, feed),
    ),
}


def test_balances_retract_outliers_exactly_after_crash_between_table_writes(
    spark, warehouse, tmp_path
):
    job = AccountBalances(warehouse, ChangeFeed(spark, ACCOUNTS, str(tmp_path)))

    def write_account_updates(day, **accounts):
        rows = [
            {
                "account_id": key,
                "currency": currency,
                "current_balance": balance,
                "loaded_at": datetime(2024, 1, day),
            }
            for key, (currency, balance) in accounts.items()
        ]
        add_parquet_file(tmp_path, rows, ACCOUNTS.feed_schema)

    def run_and_read_totals():
        job.run()
        return job.read().select("currency", "account_count", "total_balance")

    write_account_updates(
        1,
        a=("ARD", 0.1),
        b=("ARD", math.nan),
        c=("HVL", 1e300),
        d=("HVL", 0.25),
        e=("NVR", -math.inf),
    )
    assert_rows_equal(
        run_and_read_totals(),
        [("ARD", 2, math.nan), ("HVL", 2, 1e300), ("NVR", 1, -math.inf)],
    )
    write_account_updates(
        2, a=("ARD", None), b=("HVL", 0.5), c=("HVL", -1.0), e=("ARD", None)
    )
    run_and_crash_after(
        job,
        warehouse.table(Zone.ANALYTICS, "balance_totals", TOTALS_SCHEMA),
        "rewrite_for_batch",
    )
    assert_rows_equal(run_and_read_totals(), [("ARD", 2, None), ("HVL", 3, -0.25)])


def test_small_merge_does_not_rewrite_base_table(spark, warehouse):
    schema = build_schema(key=STRING, value=STRING, loaded_at=TIMESTAMP_NTZ)
    earlier_ts, initial_ts, later_ts = (datetime(2024, 1, day) for day in (1, 2, 3))
    rows = [(f"k{i}", f"first {i}", initial_ts) for i in range(10_000)]
    table = CurrentTable(warehouse, "things", schema, "key")
    table.merge(create_df(spark, rows, schema))
    base_table = warehouse.table(Zone.STAGING, "things_base", schema)
    original_files = set(base_table.read().inputFiles())

    updates = [("k0", None, later_ts), ("new", "added", earlier_ts)]
    table.merge(
        create_df(
            spark,
            [*updates, ("k1", "outdated", earlier_ts), (None, "no key", later_ts)],
            schema,
        )
    )
    table.merge(create_df(spark, [("k0", "overtaken", initial_ts), updates[1]], schema))
    assert_rows_equal(table.read(), updates + rows[1:])
    assert set(base_table.read().inputFiles()) == original_files
