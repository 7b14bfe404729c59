"""Tests for fraud signals, using synthetic transactions and hand-computed expected results."""

from datetime import date, datetime, timedelta

from bankflow.entities import TRANSACTIONS
from bankflow.risk.signals import detect_split_payments, detect_impossible_travel
from tests.support import assert_rows_equal, create_df

NOON = datetime(2024, 1, 1, 12)


def make_transaction(
    transaction_id, customer_id, minutes=0, country=None, load_day=2, **overrides
):
    timestamps = {
        "transaction_date": NOON + timedelta(minutes=minutes),
        "loaded_at": datetime(2024, 1, load_day),
    }
    location = {"channel": "ATM", "location_country": country}
    return {
        "transaction_id": transaction_id,
        "customer_id": customer_id,
        **timestamps,
        **location,
        **overrides,
    }


def test_impossible_travel_handles_timestamp_ties_and_redeliveries(spark, either_size):
    rows = [
        make_transaction("a1", "at once", 0, "Japan"),
        make_transaction(None, "at once", 0, "Germany"),
        make_transaction("b1", "after a tie", 0, "Chile"),
        make_transaction("b2", "after a tie", 0, "Peru"),
        make_transaction("b3", "after a tie", 5, "Peru"),
        make_transaction("b4", "after a tie", 9, "Peru"),
        make_transaction("c1", "redelivered", 0, "Chile"),
        make_transaction("c2", "redelivered", 120, "Peru"),
        make_transaction("c2", "redelivered", 120, "Peru", load_day=3),
        make_transaction("c3", "redelivered", 241, "Chile"),
        make_transaction("d1", "corrected", 0, "Chile"),
        make_transaction("d2", "corrected", 1, "Peru"),
        make_transaction("d2", "corrected", 1, "Chile", load_day=3),
        make_transaction("d3", "corrected", 2, "Peru", channel="online"),
    ]
    result_df = detect_impossible_travel(
        create_df(spark, rows, TRANSACTIONS.feed_schema), timedelta(hours=2)
    )
    simultaneous = [
        ("a1", "germany", 0.0),
        (None, "japan", 0.0),
        ("b1", "peru", 0.0),
        ("b2", "chile", 0.0),
    ]
    later = [("b3", "chile", 300.0), ("c2", "chile", 7200.0)]
    assert_rows_equal(
        result_df.select("transaction_id", "previous_country", "seconds_apart"),
        simultaneous + later,
    )


def test_split_payments_keeps_null_ids_and_deduplicates_redeliveries(spark):
    rows = [
        make_transaction(None, "without ids", amount=amount)
        for amount in (900.0, 900.0, 850.5)
    ]
    rows += [
        make_transaction("t1", "redelivered", amount=900.0, load_day=day)
        for day in (2, 3)
    ]
    result_df = detect_split_payments(create_df(spark, rows, TRANSACTIONS.feed_schema))
    assert_rows_equal(
        result_df, [("without ids", date(2024, 1, 1), None, None, 3, 2650.5, 900.0)]
    )
