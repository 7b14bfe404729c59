"""Predefined risk queries over an extract."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from bankflow.entities import ACCOUNTS, CREDITS, CUSTOMERS, TRANSACTIONS
from bankflow.risk import reports, scoring, signals, sketches
from bankflow.sources.extract import Extract
from bankflow.sources.warehouse import Warehouse, Zone


def score_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return every transaction with its amount-based fraud risk level."""
    return scoring.with_risk_level(Extract(spark, folder).declared(TRANSACTIONS))


def score_whole_units(spark: SparkSession, folder: str) -> DataFrame:
    """Compare risk levels based on whole currency units with those based on exact amounts."""
    return scoring.compare_rounding(Extract(spark, folder).raw(TRANSACTIONS))


def daily_risk_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize daily volume, value and fraud flags by currency and risk level."""
    return reports.build_daily_summary(Extract(spark, folder).raw(TRANSACTIONS))


def risk_tier_vs_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Compare amount-based risk levels with the bank's fraud flags for each channel."""
    return reports.compare_risk_levels_to_flags(
        Extract(spark, folder).raw(TRANSACTIONS)
    )


def customer_risk_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Build one risk profile per customer from their transactions, accounts and credit report."""
    read_raw = Extract(spark, folder).raw
    return reports.build_risk_profiles(
        read_raw(CUSTOMERS),
        read_raw(TRANSACTIONS),
        read_raw(ACCOUNTS),
        read_raw(CREDITS),
    )


def top_risky_merchants(spark: SparkSession, folder: str, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` merchants by high-risk transaction count in each country."""
    return reports.rank_riskiest_merchants(
        Extract(spark, folder).raw(TRANSACTIONS), top_n
    )


def credit_exposure_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate credit limits, usage and scores by country and income bracket, with subtotals."""
    read_raw = Extract(spark, folder).raw
    return reports.compute_credit_exposure(read_raw(CUSTOMERS), read_raw(CREDITS))


def clustered_credit_lookup(
    spark: SparkSession,
    folder: str,
    min_score: int = 300,
    max_score: int = 579,
    usage_threshold: float = 5000,
) -> DataFrame:
    """Look up customers with low scores and high credit usage in the clustered credit table."""
    warehouse = Warehouse.scratch(spark)
    warehouse.staging(CREDITS).append(Extract(spark, folder).raw(CREDITS))
    return reports.filter_by_score_and_credit_used(
        warehouse.scan(Zone.STAGING, CREDITS), min_score, max_score, usage_threshold
    )


def transaction_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """Return every transaction with its customer's activity over the preceding 24 hours."""
    return signals.compute_velocity(Extract(spark, folder).raw(TRANSACTIONS))


def transactions_with_credit_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Join every scored transaction to the credit report on file as of the transaction time."""
    read_raw = Extract(spark, folder).raw
    return signals.with_credit_as_of(read_raw(TRANSACTIONS), read_raw(CREDITS))


def split_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Find smaller same-day payments by one customer that together exceed the high-risk threshold."""
    return signals.detect_split_payments(Extract(spark, folder).raw(TRANSACTIONS))


def impossible_travel(
    spark: SparkSession, folder: str, max_gap: timedelta = timedelta(hours=2)
) -> DataFrame:
    """Find in-person transactions made at most ``max_gap`` after one by the same customer in another country."""
    return signals.detect_impossible_travel(
        Extract(spark, folder).raw(TRANSACTIONS), max_gap
    )


def approx_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly and all-time active customers per country from stored monthly sketches."""
    monthly_sketches = sketches.activity_sketches(
        Extract(spark, folder).raw(TRANSACTIONS)
    )
    sketch_table = Warehouse.scratch(spark).store(
        Zone.ANALYTICS, "activity_sketches", monthly_sketches
    )
    return sketches.active_customers(sketch_table.read())


def approx_amount_quantiles(
    spark: SparkSession,
    folder: str,
    percentiles: tuple[int, ...] = (25, 50, 75, 90, 95, 99),
) -> DataFrame:
    """Estimate amount percentiles to show how well the fixed risk thresholds suit each currency."""
    return sketches.estimate_amount_percentiles(
        Extract(spark, folder).raw(TRANSACTIONS), percentiles
    )


def approx_heavy_customers(
    spark: SparkSession, folder: str, min_share: float = 0.0045
) -> DataFrame:
    """Find heavy-hitter customers. The default returns all with at least 0.5% of the rows and none below 0.4%."""
    return sketches.find_heavy_hitters(
        Extract(spark, folder).raw(TRANSACTIONS), min_share
    )
