"""Tests for running aggregates, medians, row numbering and clustering, which avoid sorting a hot key in one task."""

from collections import defaultdict
from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from bankflow.operators.layout import cluster_by_range
from bankflow.operators.median import exact_median
from bankflow.operators.running import Running, Span, Timeline, Trailing
from tests.support import (
    as_if_large,
    assert_rows_equal,
    create_df,
    largest_partition_share,
    settings,
)


def make_timeline_rows():
    """Return rows for two hot keys spread over time, one hot key concentrated at one position and many small keys."""
    rng = Random(1)
    keys = ["spread"] * 250 + [None] * 60 + [f"k{i % 30}" for i in range(90)]
    rows = [(key, rng.randrange(-50, 50), rng.choice([None, 1, 5, -7])) for key in keys]
    return (
        rows
        + [("stacked", 3, 2)] * 150
        + [("stacked", 2, 9), ("stacked", 4, None), ("stacked", 10, 1)]
    )


def test_running_aggregates_match_brute_force(spark, either_size):
    rows = make_timeline_rows()

    def aggregate_frame(agg_func, key, in_frame):
        values = [
            value
            for row_key, position, value in rows
            if row_key == key and in_frame(position) and value is not None
        ]
        return agg_func(values) if values else None

    df = create_df(spark, rows, "key string, at bigint, value bigint").repartition(5)
    value_col = col("value")
    result_df = Timeline(df, "key", "at").running(
        df,
        total=Running(F.sum, value_col),
        best_before=Running(F.max, value_col, Span.BEFORE),
        total_after=Running(F.sum, value_col, Span.AFTER),
    )
    expected = [
        (
            key,
            position,
            value,
            aggregate_frame(sum, key, position.__ge__),
            aggregate_frame(max, key, position.__gt__),
            aggregate_frame(sum, key, position.__lt__),
        )
        for key, position, value in rows
    ]
    assert_rows_equal(result_df, expected)


@pytest.mark.parametrize("length", [1, 7, 60])
def test_trailing_sums_match_brute_force(spark, either_size, length):
    rows = make_timeline_rows()
    df = create_df(spark, rows, "key string, at bigint, value bigint").repartition(5)
    result_df = Timeline(df, "key", "at").running(
        df, Trailing(length, {"recent": col("value")})
    )
    expected = [
        (
            key,
            position,
            value,
            sum(
                other_value or 0
                for other_key, other_position, other_value in rows
                if other_key == key and position - length < other_position <= position
            ),
        )
        for key, position, value in rows
    ]
    assert_rows_equal(result_df, expected)


@pytest.mark.parametrize("cuts", [[], [-1000], [3, 3, 3, 49]])
def test_results_are_independent_of_sampled_range_boundaries(spark, monkeypatch, cuts):
    df = create_df(spark, make_timeline_rows(), "key string, at bigint, value bigint")
    trailing_sums = Trailing(7, {"recent": col("value")})
    expected = Timeline(df, "key", "at").running(df, trailing_sums).collect()
    monkeypatch.setattr("bankflow.operators.running._quantiles", lambda *_: cuts)
    with as_if_large(spark):
        assert_rows_equal(
            Timeline(df, "key", "at").running(df, trailing_sums), expected
        )


def test_running_aggregates_balance_partitions_with_hot_keys_and_ties(spark):
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "16",
        },
    ):
        df = spark.range(90_000).selectExpr(
            "if(id % 3 < 2, id % 3, id) AS key", "if(id % 3 = 0, 7, id) AS at", "id"
        )
        running_counts_df = Timeline(df, "key", "at").running(
            df, so_far=Running(F.sum, lit(1))
        )
        assert largest_partition_share(running_counts_df) < 0.15


def test_exact_median_matches_brute_force(spark, either_size):
    rng = Random(2)
    rows = [("wide", rng.randrange(-(10**12), 10**12)) for _ in range(200)]
    rows += [("narrow", 10**9 + rng.randrange(100)) for _ in range(301)]
    rows += [
        ("two bins", 1),
        ("two bins", 10**15),
        ("one", 0),
        ("one", None),
        ("none", None),
        (None, 4),
    ]
    groups = defaultdict(list)
    for key, value in rows:
        if key is not None and value is not None:
            groups[key].append(value)
    result_df = exact_median(
        create_df(spark, rows, "key string, value bigint"), "key", "value"
    )
    assert_rows_equal(
        result_df, [(key, float(median(values))) for key, values in groups.items()]
    )


def test_cluster_by_range_splits_hot_key_across_partitions(spark):
    df = spark.range(60_000).selectExpr("if(id % 2 = 0, 30000, id) AS key", "id")
    assert largest_partition_share(cluster_by_range(df, ["key"])) < 0.2
