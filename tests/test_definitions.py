"""Test built-in queries against their SQL definitions on sample and edge-case data, or on empty tables if they have none."""

import pytest

from bankflow.definitions import discover_queries, get_sql_definition
from tests.support import assert_matches_sql, physical_plan, sample_extract_path

QUERIES = discover_queries()
QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if get_sql_definition(query)
]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition_on_sample_data(spark, name):
    extract_path = sample_extract_path("sf0.01")
    result_df = QUERIES[name](spark, extract_path)
    assert_matches_sql(result_df, get_sql_definition(QUERIES[name]), extract_path)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition_on_edge_cases_with_large_data_plan(
    spark, large, odd_extract, name
):
    result_df = QUERIES[name](spark, odd_extract)
    assert_matches_sql(result_df, get_sql_definition(QUERIES[name]), odd_extract)
    assert not [
        operator
        for operator in UNSCALABLE_OPERATORS
        if operator in physical_plan(result_df)
    ]


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_definition_handles_empty_tables(spark, empty_extract, name):
    rows = QUERIES[name](spark, empty_extract).collect()
    assert all(row.asDict().get("row_count") == 0 for row in rows)


def test_every_query_has_docstring():
    assert not [name for name, query in QUERIES.items() if not query.__doc__]
