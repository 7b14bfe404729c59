"""Risk reports. Each aggregates its inputs before any join or window, so customer skew adds no cost."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping,
    row_number,
    to_date,
    try_divide,
)

from bankflow.functions.keys import merchant_key
from bankflow.functions.rules import is_high_risk, valid_credit_score
from bankflow.operators.versions import get_latest_records
from bankflow.risk.scoring import with_risk_level


def build_daily_summary(transactions: DataFrame) -> DataFrame:
    """Compute transaction, fraud flag and distinct customer counts and total amount per day, currency and risk level."""
    return (
        with_risk_level(transactions)
        .groupBy(
            to_date("transaction_date").alias("transaction_day"),
            "currency",
            "risk_level",
        )
        .agg(
            count("*").alias("transaction_count"),
            count_if("is_flagged").alias("flagged_count"),
            count_distinct("customer_id").alias("customer_count"),
            F.sum("amount").alias("total_amount"),
        )
    )


def compare_risk_levels_to_flags(transactions: DataFrame) -> DataFrame:
    """Compute the flag rate among labelled rows and the share of the channel's flags, per channel and risk level."""
    flagged_count = col("flagged_count")
    return (
        with_risk_level(transactions.filter(col("is_flagged").isNotNull()))
        .groupBy("channel", "risk_level")
        .agg(
            count("*").alias("labelled_count"),
            count_if("is_flagged").alias("flagged_count"),
        )
        .withColumn("flag_rate", flagged_count / col("labelled_count"))
        .withColumn(
            "share_of_flags",
            try_divide(
                flagged_count, F.sum(flagged_count).over(Window.partitionBy("channel"))
            ),
        )
    )


def build_risk_profiles(
    customers: DataFrame,
    transactions: DataFrame,
    accounts: DataFrame,
    credits: DataFrame,
) -> DataFrame:
    """Build one risk profile per customer. Each input is first reduced to one row per customer to avoid join fan-out."""
    scores = get_latest_records(credits, "customer_id").select(
        "customer_id", "credit_score"
    )
    transaction_stats = transactions.groupBy("customer_id").agg(
        count("*").alias("transaction_count"),
        count_if(is_high_risk(col("amount"))).alias("high_count"),
        count_if("is_flagged").alias("flagged_count"),
        F.max("transaction_date").alias("last_transaction_at"),
    )
    active_account_counts = (
        get_latest_records(accounts, "account_id")
        .filter(col("account_status") == "active")
        .groupBy("customer_id")
        .agg(count("*").alias("active_accounts"))
    )
    return (
        get_latest_records(customers, "customer_id")
        .select("customer_id", "country", "income_bracket")
        .join(scores, "customer_id", "left")
        .join(transaction_stats, "customer_id", "left")
        .join(active_account_counts, "customer_id", "left")
        .fillna(
            0, ["transaction_count", "high_count", "flagged_count", "active_accounts"]
        )
    )


def rank_riskiest_merchants(transactions: DataFrame, top_n: int) -> DataFrame:
    """Return each country's top merchants by high-risk transaction count, normalizing case and whitespace in names.

    Spark limits each partition to its ``top_n`` rows per country before ranking, so no task processes a whole country.
    """
    rank_window = Window.partitionBy("location_country").orderBy(
        desc("high_count"), "merchant"
    )
    return (
        transactions.filter(
            "location_country IS NOT NULL AND merchant_name IS NOT NULL"
        )
        .groupBy("location_country", "merchant_name")
        .agg(
            count_if(is_high_risk(col("amount"))).alias("high"), count("*").alias("all")
        )
        .groupBy(
            "location_country", merchant_key(col("merchant_name")).alias("merchant")
        )
        .agg(F.sum("high").alias("high_count"), F.sum("all").alias("transaction_count"))
        .filter("high_count > 0")
        .withColumn("rank_no", row_number().over(rank_window))
        .filter(col("rank_no") <= top_n)
        .select(
            "location_country", "rank_no", "merchant", "high_count", "transaction_count"
        )
    )


def compute_credit_exposure(customers: DataFrame, credits: DataFrame) -> DataFrame:
    """Aggregate current credit limits, usage and mean valid score by country and income bracket, with country subtotals.

    There is no grand total, because each country has its own currency.
    """
    return (
        get_latest_records(customers, "customer_id")
        .join(get_latest_records(credits, "customer_id"), "customer_id")
        .groupingSets(
            [["country", "income_bracket"], ["country"]], "country", "income_bracket"
        )
        .agg(
            (grouping("income_bracket") == 1).alias("is_subtotal"),
            count("*").alias("customer_count"),
            F.sum("total_credit_limit").alias("total_limit"),
            F.sum("total_credit_used").alias("total_used"),
            avg(valid_credit_score(col("credit_score"))).alias("mean_score"),
        )
    )


def filter_by_score_and_credit_used(
    credits: DataFrame, min_score: int, max_score: int, usage_threshold: float
) -> DataFrame:
    """Return credit reports in a score range with usage above the threshold. Clustered table scans skip other ranges."""
    return credits.filter(
        col("credit_score").between(min_score, max_score)
        & (col("total_credit_used") > usage_threshold)
    )
