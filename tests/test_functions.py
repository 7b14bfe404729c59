"""Boundary tests for business rules, and tests for the timestamp, literal and hashing helpers."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from bankflow.entities import DATE, STRING, build_schema
from bankflow.functions import rules
from bankflow.functions.keys import fingerprint, tokenize_name
from bankflow.functions.literals import (
    create_literal_df,
    map_lookup,
    numeric_array_literal,
)
from bankflow.functions.measures import micros_between, start_of_hour
from tests.support import assert_rows_equal, create_df

TODAY = date(2024, 9, 1)

# (amount, risk level for the exact amount, risk level for the rounded amount)
RISK_LEVEL_CASES = [
    (None, "LOW", "LOW"),
    (-5.0, "LOW", "LOW"),
    (499.49, "LOW", "LOW"),
    (499.5, "LOW", "MEDIUM"),
    (500.0, "MEDIUM", "MEDIUM"),
    (1000.0, "MEDIUM", "MEDIUM"),
    (1000.49, "HIGH", "MEDIUM"),
    (1000.5, "HIGH", "HIGH"),
    (1e308, "HIGH", "HIGH"),
    (math.nan, "HIGH", "HIGH"),
]
# (customer-since date, raw birth date, cleaned birth date)
BIRTH_DATE_CASES = [
    (date(2023, 5, 10), None, date(2005, 5, 10)),
    (date(2024, 2, 29), None, date(2006, 2, 28)),
    (date(2023, 5, 10), date(1924, 1, 1), date(1924, 1, 1)),
    (date(2023, 5, 10), date(1923, 12, 31), date(2005, 5, 10)),
    (date(2023, 5, 10), date(2024, 12, 31), date(2024, 12, 31)),
    (date(2023, 5, 10), date(2025, 1, 1), date(2005, 5, 10)),
    (None, date(1900, 1, 1), None),
    (None, date(1990, 6, 15), date(1990, 6, 15)),
]
# (synthetic name, cleaned as a first name, cleaned as a last name)
NAME_CASES = [
    ("Anne-Marie", "AnneMarie", "Anne-Marie"),
    ("José", "Jos", "José"),
    ("de la Gate", "delaGate", "delaGate"),
    ("St. Moor\t2", "StMoor2", "St.Moor\t2"),
    ("!!", "", "!!"),
    (None, None, None),
]


def test_risk_levels(spark):
    amount = col("amount")
    cases_df = create_df(
        spark, RISK_LEVEL_CASES, "amount double, exact string, whole string"
    )
    assert_rows_equal(
        cases_df.select(
            amount, rules.risk_level(amount), rules.risk_level(amount, whole_units=True)
        ),
        RISK_LEVEL_CASES,
    )


def test_clean_birth_date(spark):
    customer_since = col("since")
    birth_date = col("born")
    cases_df = create_df(
        spark, BIRTH_DATE_CASES, "since date, born date, cleansed date"
    )
    assert_rows_equal(
        cases_df.select(
            customer_since,
            birth_date,
            rules.clean_birth_date(customer_since, birth_date, TODAY),
        ),
        BIRTH_DATE_CASES,
    )


def test_birth_date_plausibility_depends_on_reference_date(spark):
    df = create_df(spark, [(date(1925, 1, 1),)], "born date")
    plausibility_checks = (
        rules.is_plausible_birth_date(df.born, date(year, 1, 1))
        for year in (2025, 2026)
    )
    assert_rows_equal(df.select(*plausibility_checks), [(True, False)])


def test_clean_first_and_last_name(spark):
    name = col("name")
    cases_df = create_df(spark, NAME_CASES, "name string, first string, last string")
    assert_rows_equal(
        cases_df.select(
            name, rules.clean_first_name(name), rules.clean_last_name(name)
        ),
        NAME_CASES,
    )


def test_sql_functions_match_python_rules_and_replace_existing_definitions(spark):
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION risk_level(amount DOUBLE) RETURNS STRING RETURN 'outdated'"
    )
    rules.register_rules(spark)
    risk_levels_df = create_df(
        spark, RISK_LEVEL_CASES, "amount double, exact string, whole string"
    )
    birth_dates_df = create_df(
        spark, BIRTH_DATE_CASES, "since date, born date, cleansed date"
    )
    names_df = create_df(spark, NAME_CASES, "name string, first string, last string")
    assert_rows_equal(
        risk_levels_df.selectExpr(
            "amount", "risk_level(amount)", "risk_level(round(amount))"
        ),
        RISK_LEVEL_CASES,
    )
    assert_rows_equal(
        birth_dates_df.selectExpr(
            "since", "born", f"clean_birth_date(since, born, DATE '{TODAY}')"
        ),
        BIRTH_DATE_CASES,
    )
    assert_rows_equal(
        names_df.selectExpr("name", "clean_first_name(name)", "clean_last_name(name)"),
        NAME_CASES,
    )


def test_wall_clock_arithmetic_ignores_daylight_saving(spark):
    start = datetime(2024, 3, 10, 1, 30)
    end = datetime(2024, 3, 10, 2, 30, 0, 1)
    df = create_df(spark, [(start, end)], "start timestamp_ntz, end timestamp_ntz")
    result_df = df.select(micros_between(df.start, df.end), start_of_hour(df.end))
    assert_rows_equal(result_df, [(3_600_000_001, datetime(2024, 3, 10, 2))])


def test_create_literal_df_preserves_special_characters(spark):
    texts = [
        "it's",
        "back\\slash\\",
        "${spark.app.name}",
        "\\u0041",
        "two\nlines",
        "😀",
        "",
        None,
    ]
    df = create_literal_df(
        spark, [{"text": text} for text in texts], build_schema(text=STRING, day=DATE)
    )
    assert_rows_equal(df, [(text, None) for text in texts])


def test_create_literal_df_rejects_unknown_columns(spark):
    with pytest.raises(ValueError, match="unknown columns: txt"):
        create_literal_df(spark, [{"txt": "x"}], build_schema(text=STRING))


def test_array_literals_and_map_lookups(spark):
    int64_bounds = [-(2**63), 2**63 - 1]
    keys_df = create_df(spark, [("o'clock",), ("other",), (None,)], "key string")
    result_df = keys_df.select(
        map_lookup(keys_df.key, {"o'clock": 1e-7}, "double"),
        map_lookup(keys_df.key, {}, "string"),
    )
    assert_rows_equal(result_df, [(1e-7, None), (None, None), (None, None)])
    assert (
        keys_df.select(numeric_array_literal(int64_bounds)).first()[0] == int64_bounds
    )


def test_fingerprint_distinguishes_nulls_empty_strings_and_column_positions(spark):
    df = create_df(
        spark,
        [("x", None), (None, "x"), ("x", ""), ("", "x"), (None, None)],
        "a string, b string",
    )
    assert df.select(fingerprint(["a", "b"])).distinct().count() == 5


def test_tokenize_name_normalizes_case_and_accents_across_scripts(spark):
    names_df = create_df(
        spark, [("JOSÉ-Lu X.",), ("Jose\u0301",), ("Ольга 2",)], "name string"
    )
    assert_rows_equal(
        names_df.select(tokenize_name(names_df.name)),
        [(["jose", "lu"],), (["jose"],), (["ольга"],)],
    )
