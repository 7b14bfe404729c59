"""Tests for table storage, the warehouse and scratch space."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import unquote

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from bankflow.entities import ENTITIES, STRING, LONG, build_schema
from bankflow.operators.layout import get_file_key_ranges
from bankflow.sources.folders import Folder
from bankflow.sources.scratch import (
    clear_scratch,
    materialize,
    create_scratch_folder,
    materialize_as_temp_view,
)
from bankflow.sources.tables import write_split
from bankflow.sources.warehouse import Warehouse, Zone
from tests.support import assert_rows_equal, create_df

SCHEMA = build_schema(key=STRING, value=LONG)


@pytest.fixture
def table(warehouse):
    return warehouse.table(Zone.STAGING, "things", SCHEMA, ["key"])


def assert_table_rows(table, expected):
    """Assert that both a direct read and a catalog read return the expected rows."""
    assert_rows_equal(table.read(), expected)
    assert_rows_equal(table.spark.table(table.name), expected)


def list_entries(folder):
    return sorted(entry.name for entry in Path(unquote(folder.url_path)).iterdir())


def test_append_matches_columns_by_name_and_keeps_duplicates(spark, table):
    table.append(create_df(spark, [(1, "a"), (1, "a")], "value int, key string"))
    snapshot_df = table.read()
    table.insert_values([{"key": "b"}])
    assert_table_rows(table, [("a", 1), ("a", 1), ("b", None)])
    assert_rows_equal(snapshot_df, [("a", 1), ("a", 1)])
    assert_rows_equal(
        snapshot_df.groupBy().count().union(table.read().groupBy().count()),
        [(2,), (3,)],
    )


def test_table_can_be_rewritten_from_itself(table):
    table.insert_values([{"key": "a", "value": 1}])
    assert_table_rows(table, [("a", 1)])
    table.rewrite(lambda df: df.withColumn("value", df.value + 1))
    assert_table_rows(table, [("a", 2)])


def test_update_preserves_file_key_ranges(spark, table):
    num_files = 8 * spark.sparkContext.defaultParallelism
    df = spark.range(5 * num_files).selectExpr("string(id) AS key", "id AS value")
    table.rewrite(lambda _: df, rows_per_file=5)
    key_ranges = get_file_key_ranges(table.read(), {"key": "key"}).collect()
    table.update({"value": -col("value")})
    assert len(key_ranges) == num_files
    assert_rows_equal(get_file_key_ranges(table.read(), {"key": "key"}), key_ranges)
    assert_table_rows(table, df.selectExpr("key", "-value"))


@pytest.mark.parametrize("write", ["append", "replace"])
def test_failed_write_leaves_table_unchanged(spark, warehouse, table, write):
    table.insert_values([{"key": "a", "value": 1}])
    failing_df = spark.range(9).selectExpr(
        "if(id < 8, 'b', raise_error('broken row')) AS key", "id AS value"
    )
    with pytest.raises(SparkRuntimeException, match="broken row"):
        getattr(table, write)(failing_df)
    assert_table_rows(table, [("a", 1)])
    assert list_entries(warehouse.root / "staging/things") == ["v000000"]


def test_rewrite_aborts_on_concurrent_append(table):
    def append_during_rewrite(df):
        table.insert_values([{"key": "late", "value": 1}])
        return df

    with pytest.raises(RuntimeError, match="written to while it was being replaced"):
        table.rewrite(append_during_rewrite)
    assert_table_rows(table, [("late", 1)])


def test_replayed_batch_is_ignored_even_after_truncation(spark, table):
    df = create_df(spark, [("a", 1)], SCHEMA)
    for batch_id in (9, 10, 10):
        table.append_batch(df, batch_id)
    assert_table_rows(table, [("a", 1)] * 2)
    table.truncate()
    table.append_batch(df, 10)
    assert table.is_blank() and table.read().schema == SCHEMA
    with pytest.raises(ValueError, match="already holds batch 10"):
        table.append_batch(df, 0)


def test_cleanup_removes_only_versions_written_by_current_run(spark, warehouse, table):
    table.replace(create_df(spark, [("earlier run", 0)], SCHEMA))
    prior_version = table.location.name
    reopened = Warehouse(spark, warehouse.root.path, warehouse.name).table(
        Zone.STAGING, "things", SCHEMA
    )
    for _ in range(4):
        reopened.truncate()
    superseded = [version.name for version in reopened.superseded_versions()]
    assert [name[:7] for name in superseded] == [
        "v000000",
        "v000001",
        "v000004",
    ] and prior_version in superseded


def test_write_split_populates_clustered_and_unclustered_tables(
    spark, warehouse, table
):
    unclustered_table = warehouse.table(Zone.STAGING, "keys", build_schema(key=STRING))
    df = create_df(spark, [("a", 1), ("b", -1), ("c", None)], SCHEMA)
    with write_split(df, col("value") > 0, warehouse.root) as (matched, unmatched):
        table.append(matched)
        unclustered_table.replace(unmatched)
    assert_table_rows(table, [("a", 1)])
    assert_table_rows(unclustered_table, [("b",), ("c",)])
    assert list_entries(warehouse.root) == ["staging"]


def test_create_warehouse_preserves_tables_unless_replace_is_set(spark, warehouse):
    warehouse.role_mapping().insert_values(
        [{"role_name": "sales_team", "customer_id": "c1"}]
    )
    reopened = Warehouse(spark, warehouse.root.path, f"{warehouse.name}_again")
    reopened.create()
    assert all(spark.catalog.databaseExists(f"{reopened.name}_{zone}") for zone in Zone)
    for entity in ENTITIES:
        assert (
            spark.table(f"{reopened.name}_staging.{entity.name}").schema
            == entity.feed_schema
        )
        assert reopened.scan(Zone.RAW, entity).schema == entity.schema
    assert_table_rows(reopened.role_mapping(), [("sales_team", "c1")])
    reopened.create(replace=True)
    assert_table_rows(reopened.role_mapping(), [])


def test_table_rejects_schema_mismatch_and_invalid_identifier(warehouse, table):
    with pytest.raises(ValueError, match="has other columns"):
        warehouse.table(Zone.STAGING, "things", build_schema(key=LONG))
    with pytest.raises(ValueError, match="not a plain identifier"):
        warehouse.table(Zone.STAGING, "../things", SCHEMA)


@pytest.mark.parametrize("catalog", ["same", "fresh"])
def test_store_overwrites_schema_unless_query_fails(spark, warehouse, catalog):
    old_df = warehouse.store(
        Zone.ANALYTICS, "things", create_df(spark, [("a", 1)], SCHEMA)
    ).read()
    if catalog == "fresh":
        warehouse = Warehouse(spark, warehouse.root.path, f"{warehouse.name}_again")
    with pytest.raises(SparkRuntimeException, match="broken row"):
        warehouse.store(
            Zone.ANALYTICS,
            "things",
            old_df.selectExpr("string(raise_error('broken row')) AS other"),
        )
    assert_table_rows(warehouse.table(Zone.ANALYTICS, "things", SCHEMA), [("a", 1)])

    new_table = warehouse.store(
        Zone.ANALYTICS,
        "things",
        old_df.selectExpr("value / 2 AS half", "'x' AS value"),
        ["half"],
    )
    new_table.insert_values([{"half": 2.0}])
    assert_table_rows(new_table, [(0.5, "x"), (2.0, None)])
    assert spark.table(new_table.name).dtypes == [
        ("half", "double"),
        ("value", "string"),
    ]


def test_folder_lists_names_with_special_characters_and_rejects_overwrite(
    spark, tmp_path
):
    names = ["100% {odd}", "a,b", "ü"]
    for name in (*names, "_hidden", ".hidden"):
        (tmp_path / "a folder" / name).mkdir(parents=True)
    folder = Folder(spark, str(tmp_path / "a folder"))
    assert folder.names() == names
    assert (folder / "ü").names() == (folder / "missing").names() == []
    with pytest.raises(OSError, match="cannot move"):
        (folder / "a,b").move_to(folder / "ü")


def test_materialized_temp_view_is_not_recomputed(spark):
    snapshot_df = materialize_as_temp_view(
        spark.range(3).selectExpr("current_timestamp() AS made"), "frozen_times"
    )
    assert_rows_equal(spark.table("frozen_times"), snapshot_df)


def test_clear_scratch_preserves_unrelated_tables_and_folders(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "bankflow.sources.scratch._scratch_root", lambda _: str(tmp_path)
    )
    (tmp_path / "of another run").mkdir()
    assert str(tmp_path) in materialize(spark.range(3), "numbers").inputFiles()[0]
    scratch_table = Warehouse.scratch(spark).role_mapping()
    clear_scratch(spark)
    assert spark.catalog.tableExists(table.name) and not spark.catalog.tableExists(
        scratch_table.name
    )
    assert [entry.name for entry in tmp_path.iterdir()] == ["of another run"]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.conf = {"spark.checkpoint.dir": "hdfs:///shared"}
    assert create_scratch_folder(mock_spark, "links").path.startswith("hdfs:///shared/")
    mock_spark.conf = {}
    with pytest.raises(RuntimeError, match="set spark.checkpoint.dir"):
        create_scratch_folder(mock_spark, "links")
