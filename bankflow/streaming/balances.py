"""Balance totals maintained incrementally from the account change feed as accounts are upserted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import DecimalType

from bankflow.entities import ACCOUNTS, MONEY, STRING, LONG, build_schema
from bankflow.operators.joins import union_all
from bankflow.operators.layout import KEY_BUCKETS
from bankflow.sources.warehouse import Warehouse, Zone
from bankflow.streaming.current_table import CurrentTable
from bankflow.streaming.jobs import ChangeFeed, IncrementalJob

GROUP = ("currency", "account_type", "account_status")
# Balances below this magnitude are summed as DECIMAL(38, 12), which can total 100 billion of them without overflow.
BALANCE_OUTLIER_THRESHOLD = 1e15

TOTALS_SCHEMA = build_schema(
    **dict.fromkeys(GROUP, STRING),
    outlier=MONEY,
    accounts=LONG,
    balances=LONG,
    usual_total=DecimalType(38, 12),
)


class AccountBalances(IncrementalJob):
    """Maintains ``account_balances``: the latest account count and total balance per currency, type and status.

    Each batch retracts superseded account versions from the totals and adds the new ones. In floating point, this would
    accumulate rounding errors and a NaN could never be retracted. In-range balances are therefore summed as decimals,
    while accounts with an outlier balance (very large, infinite or NaN) are counted separately per distinct value.

    Account state is partitioned into ``buckets``, and a batch reads only those it affects. The count must not change.
    """

    def __init__(
        self, warehouse: Warehouse, accounts: ChangeFeed, buckets: int = KEY_BUCKETS
    ):
        super().__init__(warehouse, "account_balances")
        self._accounts = CurrentTable(
            warehouse, "current_accounts", ACCOUNTS.feed_schema, ACCOUNTS.key, buckets
        )
        self._totals = warehouse.table(Zone.ANALYTICS, "balance_totals", TOTALS_SCHEMA)
        self._feed = accounts
        self._view = warehouse.publish_view(
            Zone.ANALYTICS,
            "account_balances",
            f"""SELECT {", ".join(GROUP)}, sum(accounts) AS account_count,
                       CASE WHEN sum(balances) > 0 THEN double(sum(usual_total)) + zeroifnull(sum(outlier * accounts))
                       END AS total_balance
                FROM {self._totals.name}
                GROUP BY ALL""",
        )

    def stream(self) -> DataFrame:
        return self._feed.rows(self)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        def update_totals(before_df: DataFrame, after_df: DataFrame) -> None:
            deltas = [
                _to_balance_deltas(before_df, -1),
                _to_balance_deltas(after_df, 1),
            ]
            self._totals.rewrite_for_batch(
                lambda totals_df: _sum_deltas(union_all([totals_df, *deltas])), batch_id
            )

        self._accounts.merge(batch_df, update_totals)

    def read(self) -> DataFrame:
        return self.spark.table(self._view)


def _to_balance_deltas(accounts: DataFrame, sign: int) -> DataFrame:
    balance = col("current_balance")
    in_range = F.abs(balance) < BALANCE_OUTLIER_THRESHOLD
    return accounts.select(
        *GROUP,
        when(~in_range, balance).alias("outlier"),
        lit(sign).alias("accounts"),
        when(balance.isNotNull(), sign).otherwise(0).alias("balances"),
        when(in_range, sign * balance)
        .otherwise(0)
        .cast(TOTALS_SCHEMA["usual_total"].dataType)
        .alias("usual_total"),
    )


def _sum_deltas(deltas_df: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("accounts", "balances", "usual_total"))
    return deltas_df.groupBy(*GROUP, "outlier").agg(*sums).filter("accounts > 0")
