"""Incremental jobs on the transaction feed: risk alerts, hourly counts and deduplication."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, to_date

from bankflow.entities import (
    DATE,
    BOOLEAN,
    TIMESTAMP_NTZ,
    MONEY,
    STRING,
    TRANSACTIONS,
    LONG,
    build_schema,
)
from bankflow.functions.keys import fingerprint
from bankflow.functions.measures import start_of_hour
from bankflow.functions.rules import is_high_risk
from bankflow.operators.skew import lookup_join
from bankflow.operators.versions import get_latest_records
from bankflow.risk.scoring import with_risk_level
from bankflow.sources.scratch import materialize
from bankflow.sources.tables import write_aside
from bankflow.sources.warehouse import Warehouse, Zone
from bankflow.streaming.jobs import ChangeFeed, IncrementalJob

ALERTS_SCHEMA = build_schema(
    transaction_id=STRING,
    customer_id=STRING,
    transaction_date=TIMESTAMP_NTZ,
    amount=MONEY,
    is_flagged=BOOLEAN,
    risk_level=STRING,
    country=STRING,
    income_bracket=STRING,
)
HOURLY_RISK_SCHEMA = build_schema(
    hour_start=TIMESTAMP_NTZ,
    risk_level=STRING,
    transaction_count=LONG,
    flagged_count=LONG,
)
DEDUPLICATED_SCHEMA = build_schema(
    *TRANSACTIONS.schema, transaction_day=DATE, digest_1=LONG, digest_2=LONG
)
_WEEK_SQL = "coalesce(unix_date(transaction_day) div 7, 0)"

# Every batch writes files for each state store partition. The hourly state is small, so use few on any cluster.
HOURLY_STATE_PARTITIONS = 8


class RiskAlerts(IncrementalJob):
    """Appends an alert for every high-risk or flagged transaction, with its customer's country and income bracket.

    The latest record for each customer is materialized once, at initialization, rather than for every batch.
    """

    def __init__(
        self, warehouse: Warehouse, transactions: ChangeFeed, customers: DataFrame
    ):
        super().__init__(warehouse, "risk_alerts")
        self._table = warehouse.table(Zone.ANALYTICS, "risk_alerts", ALERTS_SCHEMA)
        self._feed = transactions
        lookup_df = get_latest_records(customers, "customer_id").select(
            "customer_id", "country", "income_bracket"
        )
        self._customers = materialize(lookup_df, "alert-customers")

    def stream(self) -> DataFrame:
        suspicious_df = self._feed.rows(self).filter(
            is_high_risk(col("amount")) | col("is_flagged")
        )
        return with_risk_level(
            suspicious_df.select(
                "transaction_id",
                "customer_id",
                "transaction_date",
                "amount",
                "is_flagged",
            )
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.append_batch(
            lookup_join(batch_df, self._customers, "customer_id", "left"), batch_id
        )

    def read(self) -> DataFrame:
        return self._table.read()


class HourlyRisk(IncrementalJob):
    """Maintains counts of transactions and fraud flags per hour and risk level.

    There is no watermark, because arbitrarily late rows must still update their hour. The state and the table grow
    with the time range covered, by about 26,000 rows a year, rather than with the number of transactions.
    """

    output_mode = "complete"

    def __init__(self, warehouse: Warehouse, transactions: ChangeFeed):
        super().__init__(warehouse, "hourly_risk")
        self._table = warehouse.table(Zone.ANALYTICS, "hourly_risk", HOURLY_RISK_SCHEMA)
        isolated_session = self.spark.newSession()
        isolated_session.conf.set(
            "spark.sql.shuffle.partitions", HOURLY_STATE_PARTITIONS
        )
        self._feed = replace(transactions, spark=isolated_session)

    def stream(self) -> DataFrame:
        return (
            with_risk_level(
                self._feed.rows(self).filter(col("transaction_date").isNotNull())
            )
            .groupBy(
                start_of_hour(col("transaction_date")).alias("hour_start"), "risk_level"
            )
            .agg(
                count("*").alias("transaction_count"),
                count_if("is_flagged").alias("flagged_count"),
            )
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.replace(batch_df)

    def read(self) -> DataFrame:
        return self._table.read()


class DistinctTransactions(IncrementalJob):
    """Deduplicates transactions across batches. Corrections differ in at least one value, so they are kept.

    Duplicates can arrive arbitrarily late, so streaming state would have to hold the full history on the executors.
    Instead, each batch is anti-joined against the 128-bit digests stored in the output table for the days it covers.
    The table is partitioned by week and sorted by day, so unrelated files are skipped.
    """

    def __init__(self, warehouse: Warehouse, transactions: ChangeFeed):
        super().__init__(warehouse, "distinct_transactions")
        self._table = warehouse.table(
            Zone.STAGING,
            "distinct_transactions",
            DEDUPLICATED_SCHEMA,
            ["transaction_day"],
            split_by=_WEEK_SQL,
        )
        self._feed = transactions

    def stream(self) -> DataFrame:
        return self._feed.rows(self).select(*TRANSACTIONS.columns)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        digests = {
            f"digest_{seed}": fingerprint(TRANSACTIONS.columns, seed) for seed in (1, 2)
        }
        hashed_df = batch_df.distinct().withColumns(
            {"transaction_day": to_date("transaction_date"), **digests}
        )
        if self._table.is_blank():
            self._table.append_batch(hashed_df, batch_id)
            return
        with write_aside(hashed_df, self.warehouse.root) as staged_batch:
            incoming_df = staged_batch.read()
            # Semi-join the existing rows to the batch first, so that a small batch never shuffles the table.
            duplicates_df = self._stored_on_days_of(incoming_df).join(
                incoming_df, list(digests), "left_semi"
            )
            self._table.append_batch(
                incoming_df.join(duplicates_df, list(digests), "left_anti"), batch_id
            )

    def read(self) -> DataFrame:
        return self._table.read().select(*TRANSACTIONS.columns)

    def _stored_on_days_of(self, incoming_df: DataFrame) -> DataFrame:
        """Return the existing rows for the days present in ``incoming_df``.

        The days are collected as literals to enable predicate pushdown. Their number is bounded by the date range.
        """
        day = col("transaction_day")
        days = {
            row.transaction_day for row in incoming_df.select(day).distinct().collect()
        }
        return self._table.read_beside(incoming_df).filter(
            day.isin(days - {None}) | (day.isNull() & lit(None in days))
        )
