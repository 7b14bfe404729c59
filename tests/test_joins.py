"""Tests for skew-resistant joins and upserts."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit

from bankflow.operators.joins import (
    COPIES_PER_CHUNK,
    semi_join,
    join_changes,
    merge_upsert,
    repeat_rows,
)
from bankflow.operators.skew import (
    MIN_SPLITS,
    find_hot_keys,
    is_broadcastable,
    sample_keys,
    lookup_join,
    skew_join,
)
from tests.support import (
    assert_rows_equal,
    create_df,
    largest_partition_share,
    physical_plan,
    settings,
)

KEY_VALUE_SCHEMA = "key string, value string"


def make_skewed_df(spark, num_rows, hot_key="0"):
    return spark.range(num_rows, numPartitions=4).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS key", "id"
    )


@pytest.fixture
def skewed_sides(spark):
    left_keys = (
        ["left-hot"] * 60
        + ["both"] * 30
        + [None] * 20
        + ["right-hot", "rare", "only-left"]
    )
    right_keys = (
        ["right-hot"] * 50
        + ["both"] * 12
        + [None] * 15
        + ["left-hot", "left-hot", "rare", "only-right"]
    )
    return (
        create_df(
            spark,
            [(key, i % 7) for i, key in enumerate(left_keys)],
            "key string, a int",
        ),
        create_df(
            spark,
            [(key, i % 5) for i, key in enumerate(right_keys)],
            "key string, b int",
        ),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_builtin_join(large, skewed_sides, how):
    left_df, right_df = skewed_sides
    joined_df = lookup_join(left_df, right_df, "key", how)
    assert "_piece" in physical_plan(joined_df)
    assert_rows_equal(joined_df, left_df.join(right_df, "key", how))


def test_skew_join_matches_builtin_join(large, skewed_sides):
    left_df, right_df = skewed_sides
    assert_rows_equal(
        skew_join(left_df, right_df, "key"), left_df.join(right_df, "key")
    )


def test_skew_join_balances_partitions_with_hot_keys_on_both_sides(spark):
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "16",
        },
    ):
        left_df = make_skewed_df(spark, 90_000, "1")
        right_df = make_skewed_df(spark, 90_000, "2").toDF("key", "other")
        assert largest_partition_share(left_df.join(right_df, "key")) > 0.25
        assert largest_partition_share(skew_join(left_df, right_df, "key")) < 0.12


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_lookup_join_balances_partitions_with_hot_key(spark, hot_key):
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "16",
        },
    ):
        df = make_skewed_df(spark, 90_000, hot_key)
        lookup_df = df.groupBy("key").count()
        assert largest_partition_share(df.join(lookup_df, "key", "left")) > 1 / 3
        assert largest_partition_share(lookup_join(df, lookup_df, "key", "left")) < 0.12


def test_more_shuffle_partitions_lower_hot_key_threshold(spark, large):
    df = spark.range(100 * MIN_SPLITS).selectExpr("if(id < 50, -1, id) AS key")
    assert not find_hot_keys(sample_keys(df, ["key"]))
    with settings(spark, {"spark.sql.shuffle.partitions": str(MIN_SPLITS)}):
        assert list(find_hot_keys(sample_keys(df, ["key"])).values()) == [2]


def test_lookup_join_respects_broadcast_threshold(spark):
    df = make_skewed_df(spark, 10_000)
    lookup_df = make_skewed_df(spark, 1000).drop("id")
    assert is_broadcastable(lookup_df) and "BroadcastHashJoin" in physical_plan(
        lookup_join(df, lookup_df, "key")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert not is_broadcastable(lookup_df) and "Broadcast" not in physical_plan(
            lookup_join(df, lookup_df, "key")
        )


def test_lookup_join_rejects_join_types_unsafe_for_replication(spark):
    with pytest.raises(ValueError, match="full"):
        lookup_join(spark.range(1), spark.range(1), "id", "full")


def test_semi_join_does_not_duplicate_rows_or_match_null_keys(spark):
    left_df = create_df(
        spark, [("a", "1"), ("a", "1"), ("b", "2"), (None, "3")], KEY_VALUE_SCHEMA
    )
    right_df = create_df(spark, [("a", "x"), ("a", "y"), (None, "z")], KEY_VALUE_SCHEMA)
    assert_rows_equal(semi_join(left_df, right_df, "key"), [("a", "1"), ("a", "1")])


def test_join_changes_repeats_each_row_once_per_change(spark):
    rows = [("a", "1"), ("a", "2"), ("b", "3"), (None, "4")]
    changes_df = create_df(
        spark, [("a", "x")] * 3 + [(None, "y")] * 2, KEY_VALUE_SCHEMA
    )
    assert_rows_equal(
        join_changes(create_df(spark, rows, KEY_VALUE_SCHEMA), changes_df, "key"),
        rows[:2] * 3 + rows[2:],
    )
    assert_rows_equal(
        join_changes(
            create_df(spark, rows, KEY_VALUE_SCHEMA), changes_df.limit(0), "key"
        ),
        rows,
    )


def test_repeat_rows_numbers_copies_across_chunks(spark):
    num_copies = 2 * COPIES_PER_CHUNK + 1
    copies_df = repeat_rows(spark.range(1), lit(num_copies), spread=True)
    assert sorted(row.copy_no for row in copies_df.collect()) == list(range(num_copies))


def test_merge_overwrites_with_nulls_and_never_matches_null_keys(spark):
    target_df = create_df(
        spark, [("1", "a"), ("2", "b"), ("2", "b"), (None, "c")], KEY_VALUE_SCHEMA
    )
    source_df = create_df(
        spark, [("2", None), ("3", "d"), ("3", "e"), (None, "f")], KEY_VALUE_SCHEMA
    )
    unchanged = [("1", "a", "kept"), (None, "c", "kept")]
    updated = [("2", None, "updated")] * 2
    inserted = [("3", "d", "inserted"), ("3", "e", "inserted"), (None, "f", "inserted")]
    assert_rows_equal(
        merge_upsert(target_df, source_df, "key"), unchanged + updated + inserted
    )


def test_merge_fails_on_ambiguous_match_despite_column_pruning(spark):
    merged_df = merge_upsert(
        create_df(spark, [("1", "a")], KEY_VALUE_SCHEMA),
        create_df(spark, [("1", "b"), ("1", "c")], KEY_VALUE_SCHEMA),
        "key",
    )
    with pytest.raises(
        SparkRuntimeException,
        match="several source rows match the target row with key 1",
    ):
        merged_df.select("key").collect()
