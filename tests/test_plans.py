"""Physical plan tests for shuffle counts, column pruning and predicate pushdown."""

import re

import pytest

from bankflow.definitions import discover_queries
from bankflow.entities import ENTITIES
from bankflow.sources.landing import with_line_position
from tests.support import physical_plan, sample_extract_path, settings

QUERIES = discover_queries()

EXPECTED_SHUFFLES = {
    "score_transactions": 0,
    "score_whole_units": 0,
    "preview_names": 0,
    "preview_birth_dates": 0,
    "mask_transactions": 0,
    "mask_customers": 0,
    "mask_accounts": 0,
    "mask_credits": 0,
    "cleansing_impact": 1,
    "current_transactions": 1,
    "transaction_change_fanout": 1,
    "transaction_velocity": 1,
    "transactions_with_credit_as_of": 1,
    "impossible_travel": 2,
    "approx_amount_quantiles": 2,
}
COLUMNS_READ = {
    "score_whole_units": ["transaction_id", "amount"],
    "risk_tier_vs_flag": ["amount", "channel", "is_flagged"],
    "daily_risk_summary": [
        "customer_id",
        "transaction_date",
        "amount",
        "currency",
        "is_flagged",
    ],
    "top_risky_merchants": ["amount", "merchant_name", "location_country"],
    "transaction_velocity": [
        "transaction_id",
        "customer_id",
        "transaction_date",
        "amount",
    ],
}


def get_query_plan(spark, name):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        return physical_plan(QUERIES[name](spark, sample_extract_path("sf0.001")))


@pytest.mark.parametrize("name", EXPECTED_SHUFFLES)
def test_number_of_shuffles(spark, name):
    assert get_query_plan(spark, name).count("Exchange") == EXPECTED_SHUFFLES[name]


@pytest.mark.parametrize("name", COLUMNS_READ)
def test_single_scan_reads_only_required_columns(spark, name):
    (read_schema,) = re.findall("ReadSchema: struct<(.*)>", get_query_plan(spark, name))
    assert re.findall(r"(\w+):", read_schema) == COLUMNS_READ[name]


def test_flag_filter_is_pushed_down(spark):
    assert "EqualTo(is_flagged,true)" in get_query_plan(
        spark, "customers_with_flagged_transactions"
    )


def test_window_group_limit_is_applied_before_shuffle(spark):
    assert re.search(
        "WindowGroupLimit .* Partial", get_query_plan(spark, "top_risky_merchants")
    )


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda entity: entity.name)
def test_line_validation_codegen_stays_under_jit_limit(spark, landing, entity, capsys):
    """The JVM does not JIT-compile methods over 8000 bytes; exceeding the limit halves load throughput."""
    landing.check(with_line_position(landing.lines(entity)), entity).explain("codegen")
    (method_bytes,) = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert int(method_bytes) < 7500
