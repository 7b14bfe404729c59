"""Transaction risk scoring. Scoring is a projection, so it does not shuffle or drop rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from bankflow.functions.rules import risk_level


def with_risk_level(transactions: DataFrame) -> DataFrame:
    return transactions.withColumn("risk_level", risk_level(col("amount")))


def compare_rounding(transactions: DataFrame) -> DataFrame:
    """Return each transaction's risk level for both its exact amount and its amount in whole currency units."""
    return with_risk_level(transactions.select("transaction_id", "amount")).withColumn(
        "whole_unit_level", risk_level(col("amount"), whole_units=True)
    )
