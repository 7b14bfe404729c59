"""Tests that sketch estimates stay within their documented error bounds."""

import math
from collections import Counter, defaultdict

import pytest

from bankflow.risk import queries, sketches
from tests.support import sample_extract_path, read_extract_rows


@pytest.fixture(params=["sample", "odd"])
def extract(request, odd_extract):
    return sample_extract_path("sf0.1") if request.param == "sample" else odd_extract


def test_active_customer_estimates_are_within_five_percent(spark, extract):
    exact = defaultdict(set)
    rows = read_extract_rows(
        extract,
        "raw_transactions",
        "customer_id",
        "transaction_date",
        "location_country",
    )
    for customer, ts, country in rows:
        if customer is not None and ts is not None:
            exact[country, ts.date().replace(day=1)].add(customer)
            exact[country, None].add(customer)
    estimates = queries.approx_active_customers(spark, extract).collect()
    estimated_counts = {(country, month): count for country, month, count in estimates}
    assert len(estimates) == len(exact)
    for group, customers in exact.items():
        assert estimated_counts[group] == pytest.approx(len(customers), rel=0.05, abs=2)


def test_percentiles_are_observed_amounts_within_rank_error_bound(spark, extract):
    amounts = defaultdict(list)
    rows = [
        row
        for row in read_extract_rows(extract, "raw_transactions", "currency", "amount")
        if row[1] is not None
    ]
    for currency, amount in sorted(rows, key=lambda row: (math.isnan(row[1]), row[1])):
        amounts[currency].append(amount)
    estimates = queries.approx_amount_quantiles(spark, extract).collect()
    assert len(estimates) == 6 * len(amounts)
    for currency, percentile, count, amount in estimates:
        assert count == len(amounts[currency])
        rank = count * percentile / 100
        tolerance = 0.001 * count + 1
        candidates = amounts[currency][
            max(math.ceil(rank - tolerance) - 1, 0) : math.floor(rank + tolerance)
        ]
        assert (
            any(map(math.isnan, candidates))
            if math.isnan(amount)
            else amount in candidates
        )


def assert_heavy_hitters(estimates, exact_counts):
    total = sum(exact_counts.values())
    estimated_counts = {row.customer_id: row.estimated_rows for row in estimates}
    assert {row.total_rows for row in estimates} == {total}
    assert all(
        customer in estimated_counts
        for customer, count in exact_counts.items()
        if count >= 0.005 * total
    )
    for customer, count in estimated_counts.items():
        assert exact_counts[customer] >= 0.004 * total and abs(
            count - exact_counts[customer]
        ) <= math.ceil(0.001 * total)


def test_heavy_hitter_estimates_are_within_error_bounds(spark, extract):
    customers = (
        customer
        for (customer,) in read_extract_rows(extract, "raw_transactions", "customer_id")
    )
    exact_counts = Counter(customer for customer in customers if customer is not None)
    assert_heavy_hitters(
        queries.approx_heavy_customers(spark, extract).collect(), exact_counts
    )


def test_heavy_hitters_near_threshold_when_cardinality_exceeds_sketch_capacity(spark):
    customer_expr = "CASE WHEN id % 200 = 0 THEN 'just in' WHEN id % 253 = 0 THEN 'just out' ELSE string(id) END"
    df = spark.range(300_000, numPartitions=3).selectExpr(
        f"{customer_expr} AS customer_id"
    )
    exact_counts = {
        "just in": 1500,
        "just out": 1180,
        **{i: 1 for i in range(300_000 - 2680)},
    }
    assert_heavy_hitters(
        sketches.find_heavy_hitters(df, 0.0045).collect(), exact_counts
    )


def test_percentiles_stay_accurate_when_input_exceeds_sketch_capacity(spark):
    count = 2_000_000
    amount_expr = f"double(id * 7919 % {count}) AS amount"
    df = spark.range(count, numPartitions=20).selectExpr(
        "'ARD' AS currency", amount_expr
    )
    for row in sketches.estimate_amount_percentiles(df, range(1, 100)).collect():
        assert row.amount == pytest.approx(
            count * row.percentile / 100, abs=count / 1000
        )
