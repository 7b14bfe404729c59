"""Predefined queries that train and apply the models on an extract."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bankflow.entities import CREDITS, CUSTOMERS, TRANSACTIONS
from bankflow.functions.literals import timestamp_ntz_literal
from bankflow.models.anomalies import compute_anomaly_scores
from bankflow.models.credit_score import fit_score_model, with_estimated_score
from bankflow.models.fraud import FraudModel
from bankflow.models.segments import segment_customers
from bankflow.sources.extract import Extract
from bankflow.sources.scratch import create_scratch_folder


def fraud_flag_model(
    spark: SparkSession, folder: str, train_before: datetime = datetime(2024, 5, 1)
) -> DataFrame:
    """Train and save a fraud model on transactions before ``train_before``, then score those on or after it."""
    transactions = Extract(spark, folder).raw(TRANSACTIONS)
    path = create_scratch_folder(spark, "fraud-model").path
    is_train = col("transaction_date") < timestamp_ntz_literal(train_before)
    FraudModel.fit(transactions.filter(is_train)).save(spark, path)
    scored = FraudModel.load(spark, path).score(transactions.filter(~is_train))
    return scored.select(
        "transaction_id", "transaction_date", "amount", "is_flagged", "flag_probability"
    )


def credit_score_model(
    spark: SparkSession, folder: str, train_before: datetime = datetime(2024, 1, 1)
) -> DataFrame:
    """Train on bureau reports loaded before ``train_before`` and estimate each report's score from its other fields."""
    reports = Extract(spark, folder).raw(CREDITS)
    model = fit_score_model(
        reports.filter(col("loaded_at") < timestamp_ntz_literal(train_before))
    )
    return with_estimated_score(reports, model).select(
        "customer_id", "loaded_at", "credit_score", "estimated_score"
    )


def customer_segments(spark: SparkSession, folder: str, segments: int = 5) -> DataFrame:
    """Segment customers by payment frequency, amount and channel."""
    return segment_customers(Extract(spark, folder).raw(TRANSACTIONS), segments)


def transaction_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score how anomalous each transaction's amount, location and hour are for its customer."""
    read_raw = Extract(spark, folder).raw
    return compute_anomaly_scores(read_raw(TRANSACTIONS), read_raw(CUSTOMERS))
