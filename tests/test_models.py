"""Tests for the models on holdout data, injected anomalies and edge-case values."""

import math
from collections import defaultdict
from datetime import datetime
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import expr

from bankflow.entities import CREDITS, CUSTOMERS, TRANSACTIONS
from bankflow.models import queries
from bankflow.models.anomalies import compute_anomaly_scores
from bankflow.models.credit_score import fit_score_model, with_estimated_score
from bankflow.models.fraud import FraudModel
from bankflow.models.segments import segment_customers
from bankflow.sources.extract import Extract
from tests.support import (
    assert_rows_equal,
    create_df,
    physical_plan,
    sample_extract_path,
    read_extract_rows,
)

SAMPLES = ["sf0.01", "sf0.1"]


def area_under_roc(labels, scores):
    positive_scores = scores[labels]
    negative_scores = np.sort(scores[~labels])
    doubled_ranks = np.searchsorted(
        negative_scores, positive_scores, "left"
    ) + np.searchsorted(negative_scores, positive_scores, "right")
    return doubled_ranks.mean() / (2 * len(negative_scores))


@pytest.mark.parametrize("size", SAMPLES)
def test_fraud_model_outperforms_amount_baseline_on_holdout(spark, size):
    scored_df = queries.fraud_flag_model(spark, sample_extract_path(size)).filter(
        "is_flagged IS NOT NULL"
    )
    rows = (
        scored_df.fillna(-math.inf, "amount")
        .select("is_flagged", "amount", "flag_probability")
        .collect()
    )
    labels, amounts, probabilities = map(np.array, zip(*rows))
    assert area_under_roc(labels, probabilities) > max(
        0.8, area_under_roc(labels, amounts)
    )
    assert probabilities.mean() == pytest.approx(labels.mean(), rel=0.25)


def test_fraud_model_round_trips_and_scores_all_rows_without_label_or_shuffle(
    spark, odd_extract, tmp_path
):
    transactions_df = Extract(spark, odd_extract).raw(TRANSACTIONS)
    model = FraudModel.fit(transactions_df)
    model.save(spark, str(tmp_path))
    loaded_model = FraudModel.load(spark, str(tmp_path))
    assert loaded_model.weights == model.weights
    assert_rows_equal(loaded_model.homes, model.homes)

    scored_df = model.score(
        transactions_df.drop("is_flagged").replace("mobile", "never seen")
    )
    assert (
        scored_df.filter("flag_probability BETWEEN 0 AND 1").count()
        == transactions_df.count()
    )
    assert " Exchange" not in physical_plan(scored_df)


def test_fraud_model_learns_rare_currency_home_country_and_rare_channel_weight(spark):
    transactions_df = spark.range(100_000).selectExpr(
        "if(id < 100, 'RARE', 'USUAL') AS currency",
        "if(id % 10 = 0, 'Elsewhere', if(id < 100, 'Tinyland', 'Ardavia')) AS location_country",
        "if(id % 1000 = 501, 'pigeon', 'online') AS channel",
        "id % 20 = 0 OR id % 1000 = 501 OR id % 97 = 0 AS is_flagged",
    )
    full_schema_df = transactions_df.unionByName(
        create_df(spark, [], TRANSACTIONS.schema), allowMissingColumns=True
    )
    model = FraudModel.fit(full_schema_df)
    assert_rows_equal(model.homes, [("rare", "tinyland"), ("usual", "ardavia")])
    high_risk_df = (
        model.score(full_schema_df)
        .filter("flag_probability > 0.3")
        .select(*transactions_df.columns[:3])
        .distinct()
    )
    foreign_rows = [(currency, "Elsewhere", "online") for currency in ("RARE", "USUAL")]
    assert_rows_equal(high_risk_df, [*foreign_rows, ("USUAL", "Ardavia", "pigeon")])


@pytest.mark.parametrize(
    "flag", ["false", "amount > 1000"], ids=["one class", "separable"]
)
def test_fraud_model_handles_degenerate_labels(spark, flag):
    transactions_df = (
        Extract(spark, sample_extract_path("sf0.001"))
        .raw(TRANSACTIONS)
        .withColumn("is_flagged", expr(flag))
    )
    scored_df = FraudModel.fit(transactions_df).score(transactions_df)
    assert (
        scored_df.selectExpr("avg(int((flag_probability > 0.5) = is_flagged))").first()[
            0
        ]
        > 0.9
    )


@pytest.mark.parametrize("size", SAMPLES)
def test_credit_score_model_outperforms_mean_baseline_on_holdout(spark, size):
    reports_df = queries.credit_score_model(spark, sample_extract_path(size)).filter(
        "credit_score BETWEEN 300 AND 850"
    )
    rows = reports_df.selectExpr(
        "year(loaded_at) < 2024", "credit_score", "estimated_score"
    ).collect()
    train_mask, scores, estimates = map(np.array, zip(*rows))
    model_error, baseline_error = (
        np.linalg.norm((scores - prediction)[~train_mask])
        for prediction in (estimates, scores[train_mask].mean())
    )
    assert model_error <= 0.65 * baseline_error


def test_estimated_credit_score_stays_in_range_and_requires_no_label(
    spark, odd_extract
):
    reports_df = (
        Extract(spark, odd_extract)
        .raw(CREDITS)
        .replace({0.5: math.nan, 900.0: math.inf, 500.0: 1e-300})
    )
    scored_df = with_estimated_score(
        reports_df.drop("credit_score"), fit_score_model(reports_df)
    )
    assert (
        scored_df.filter("estimated_score BETWEEN 300 AND 850").count()
        == reports_df.count()
    )


@pytest.mark.parametrize("size", ["sf0.001", *SAMPLES])
def test_segments_are_compact_and_non_empty(spark, size):
    rows = (
        queries.customer_segments(spark, sample_extract_path(size))
        .drop("customer_id")
        .collect()
    )
    payment_counts, mean_log_amounts, digital_shares, segments = map(
        np.array, zip(*rows)
    )
    features = np.column_stack(
        [np.log(payment_counts), mean_log_amounts, digital_shares]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    assert ((features - centroids[segments]) ** 2).sum() <= 0.45 * (features**2).sum()
    assert (
        np.linalg.norm(features[:, None] - centroids, axis=2).argmin(axis=1) == segments
    ).mean() >= 0.9


def test_outlier_does_not_collapse_customer_segments(spark):
    rows = [{"customer_id": f"c{i}", "amount": 100.0 + i} for i in range(150)]
    payments_df = create_df(
        spark, [*rows, {"customer_id": "outlier", "amount": 1e300}], TRANSACTIONS.schema
    )
    assert {row.segment for row in segment_customers(payments_df, 5).collect()} == set(
        range(5)
    )


def test_payment_features_for_edge_case_transactions(spark, odd_extract):
    payments_by_customer = defaultdict(list)
    for customer, amount, channel in read_extract_rows(
        odd_extract, "raw_transactions", "customer_id", "amount", "channel"
    ):
        if customer is not None and amount is not None and 0 < amount < math.inf:
            payments_by_customer[customer].append(
                (math.log(amount), channel in ("online", "mobile"))
            )
    expected = [
        (customer, len(payments), *np.mean(payments, axis=0).tolist())
        for customer, payments in payments_by_customer.items()
    ]
    assert_rows_equal(
        queries.customer_segments(spark, odd_extract)
        .filter("segment BETWEEN 0 AND 4")
        .drop("segment"),
        expected,
    )


def test_injected_anomalies_are_detected_against_per_customer_baseline(spark):
    rng = Random(5)

    def make_payment(transaction_id, customer_id, amount, city, hour):
        location = {
            "location_country": "Ardavia",
            "location_city": city,
            "currency": "ARD",
        }
        details = {
            "amount": amount * rng.uniform(0.8, 1.2),
            "transaction_date": datetime(2024, 1, 1, hour),
        }
        return {
            "transaction_id": transaction_id,
            "customer_id": customer_id,
            **location,
            **details,
        }

    # Each anomalous value for the low-spending customer would be normal for the high-spending one.
    baselines = {"thrifty": (10, "Belmouth", 13), "lavish": (5000, "Eskford", 2)}
    injected_anomalies = {
        "amount": (5000, "Belmouth", 13),
        "place": (10, "Eskford", 13),
        "hour": (10, "Belmouth", 2),
    }
    rows = [
        make_payment("usual", customer, *baseline)
        for customer, baseline in baselines.items()
        for _ in range(60)
    ]
    rows += [
        make_payment(kind, "thrifty", *values)
        for kind, values in injected_anomalies.items()
    ]
    customer_rows = [
        {
            "customer_id": customer,
            "country": "Ardavia",
            "city": city,
            "loaded_at": datetime(2023, 1, 1),
        }
        for customer, (_, city, _) in baselines.items()
    ]
    scored_df = compute_anomaly_scores(
        create_df(spark, rows, TRANSACTIONS.schema),
        create_df(spark, customer_rows, CUSTOMERS.feed_schema),
    )
    detected_anomalies = scored_df.filter("anomaly_score > 1").collect()
    assert sorted(row.transaction_id for row in detected_anomalies) == sorted(
        injected_anomalies
    )
    assert all(
        row[f"{row.transaction_id}_surprise"] > 0.9 * row.anomaly_score
        for row in detected_anomalies
    )


def test_edge_case_transactions_get_finite_anomaly_scores(spark, large, odd_extract):
    scored_df = queries.transaction_anomaly_scores(spark, odd_extract).filter(
        "anomaly_score BETWEEN 0 AND 1000"
    )
    passthrough_columns = scored_df.columns[:4]
    assert_rows_equal(
        scored_df.select(*passthrough_columns),
        read_extract_rows(odd_extract, "raw_transactions", *passthrough_columns),
    )
