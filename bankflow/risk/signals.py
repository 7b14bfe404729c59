"""Fraud signals derived from a customer's history rather than from a single transaction."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, to_date, when

from bankflow.functions.keys import category_key
from bankflow.functions.measures import MICROS_PER_DAY, MICROS_PER_SECOND, epoch_micros
from bankflow.functions.rules import is_high_risk
from bankflow.operators.running import Running, Span, Timeline, Trailing
from bankflow.operators.versions import deduplicate_by_key, with_version_as_of
from bankflow.risk.scoring import with_risk_level

# Channels that require the customer to be physically present.
IN_PERSON_CHANNELS = ("atm", "in-branch")


def compute_velocity(transactions: DataFrame) -> DataFrame:
    """Return each dated transaction with its customer's trailing 24-hour counts and the time since the previous one."""
    output_cols = ("transaction_id", "customer_id", "transaction_date")
    event_time = col("at")
    events = transactions.filter(
        "customer_id IS NOT NULL AND transaction_date IS NOT NULL"
    ).select(*output_cols, "amount", epoch_micros(col("transaction_date")).alias("at"))
    sums_24h = Trailing(
        MICROS_PER_DAY,
        {"count_24h": lit(1), "high_24h": is_high_risk(col("amount")).cast("int")},
    )
    counts = Timeline(events, "customer_id", "at").running(
        events, sums_24h, previous=Running(F.max, event_time, Span.BEFORE)
    )
    gap_seconds = (event_time - col("previous")) / MICROS_PER_SECOND
    return counts.select(
        *output_cols, *sums_24h.values, gap_seconds.alias("seconds_since_previous")
    )


def with_credit_as_of(transactions: DataFrame, credits: DataFrame) -> DataFrame:
    """Score each transaction and as-of join it to the latest credit report loaded at or before the transaction time."""
    scored_df = with_risk_level(transactions).select(
        "transaction_id", "customer_id", "transaction_date", "risk_level"
    )
    return with_version_as_of(
        scored_df, credits, "customer_id", "transaction_date", "report"
    ).select(
        *scored_df.columns,
        "report.credit_score",
        "report.total_credit_used",
        col("report.loaded_at").alias("credit_loaded_at"),
    )


def detect_impossible_travel(transactions: DataFrame, max_gap: timedelta) -> DataFrame:
    """Find in-person transactions made while the customer was in another country, or at most ``max_gap`` later.

    This suggests a cloned card. Each transaction is compared with the customer's others at the same timestamp, then
    with those at the previous timestamp. If there are several other countries, the last in sort order is reported,
    unless the transaction's own country sorts last, in which case the first is. Transactions are deduplicated to the
    latest version per id, so a redelivery does not raise a duplicate alert.
    """
    output_cols = ("transaction_id", "customer_id", "transaction_date")
    in_person_df = (
        deduplicate_by_key(
            transactions.select(
                *output_cols, "channel", "location_country", "loaded_at"
            ),
            "transaction_id",
        )
        .filter(category_key(col("channel")).isin(*IN_PERSON_CHANNELS))
        .select(*output_cols, category_key(col("location_country")).alias("country"))
        .filter(
            "customer_id IS NOT NULL AND transaction_date IS NOT NULL AND country <> ''"
        )
    )
    events = in_person_df.withColumn("at", epoch_micros(col("transaction_date")))
    # The max and min country at the latest timestamp suffice: if any country differs from a given one, one of these does.
    location_aggs = {
        f"{span.name}_{agg_func.__name__}": Running(
            agg_func, struct(sort_key.alias("rank"), "at", "country"), span
        )
        for span in (Span.UP_TO, Span.BEFORE)
        for agg_func, sort_key in ((F.max, col("at")), (F.min, -col("at")))
    }
    other_location = coalesce(
        *(
            when(col(name).country != col("country"), col(name))
            for name in location_aggs
        )
    )
    seconds_apart = ((col("at") - other_location.at) / MICROS_PER_SECOND).alias(
        "seconds_apart"
    )
    return (
        Timeline(events, "customer_id", "at")
        .running(events, **location_aggs)
        .select(
            *in_person_df.columns,
            other_location.country.alias("previous_country"),
            seconds_apart,
        )
        .filter(col("seconds_apart") <= max_gap.total_seconds())
    )


def detect_split_payments(transactions: DataFrame) -> DataFrame:
    """Detect structuring: a customer's same-day payments that are high-risk in total but not individually.

    Payments are summed per currency and transaction type. Transactions are deduplicated to the latest version per id,
    so a redelivery does not raise an alert; rows with a null id are all kept. Sums use exact decimals, so summation
    order cannot push a total over the threshold.
    """
    amount = col("amount")
    versions = transactions.select(
        "transaction_id",
        "customer_id",
        "transaction_date",
        "amount",
        "currency",
        "transaction_type",
        "loaded_at",
    )
    return (
        deduplicate_by_key(versions, "transaction_id")
        .filter("customer_id IS NOT NULL AND transaction_date IS NOT NULL")
        .filter((amount > 0) & ~is_high_risk(amount))
        .groupBy(
            "customer_id",
            to_date("transaction_date").alias("transaction_day"),
            "currency",
            "transaction_type",
        )
        .agg(
            count("*").alias("parts"),
            F.sum(amount.cast("decimal(10, 6)")).cast("double").alias("total_amount"),
            F.max(amount).alias("largest_part"),
        )
        .filter(is_high_risk(col("total_amount")))
    )
