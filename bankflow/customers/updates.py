"""Upsert batches of customer updates into an existing table."""

from contextlib import ExitStack
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from bankflow.customers.cleansing import cleanse_customers
from bankflow.entities import CUSTOMERS, STRING, build_schema
from bankflow.operators.joins import merge_upsert
from bankflow.operators.versions import deduplicate_by_key
from bankflow.sources.scratch import materialize_as_temp_view
from bankflow.sources.tables import Table, joined_once
from bankflow.sources.warehouse import Warehouse, Zone


def customer_master(warehouse: Warehouse) -> Table:
    """Return the upsert target for uncleansed customers. ``action`` records what the last merge did to each row."""
    schema = build_schema(*CUSTOMERS.schema, action=STRING)
    return warehouse.table(
        Zone.STAGING, "customer_master", schema, CUSTOMERS.cluster_by
    )


def _merge(table: Table, source_df: DataFrame) -> None:
    with ExitStack() as stack:

        def apply_upsert(target_df: DataFrame) -> DataFrame:
            merged_df = merge_upsert(target_df.drop("action"), source_df, CUSTOMERS.key)
            return stack.enter_context(joined_once(merged_df, target_df, table.folder))

        table.rewrite(apply_upsert)


def upsert(master_table: Table, source_df: DataFrame) -> None:
    """Update matching customers, insert new ones and retain the rest.

    The table is left unchanged if multiple source rows match one target row or if the write fails.
    """
    if master_table.is_blank():
        master_table.append(source_df.withColumn("action", lit("inserted")))
    else:
        _merge(master_table, source_df)


def merge_into_staging(
    warehouse: Warehouse, updates_df: DataFrame, today: date
) -> None:
    """Deduplicate and cleanse customer updates, then upsert them into the staging table behind the role views.

    The cleansed rows remain queryable in the temp view ``cleansed_customer_updates`` until the session ends. The
    change feed offset is preserved, so later promotions neither undo the merge nor duplicate rows.
    """
    cleansed_df = cleanse_customers(
        deduplicate_by_key(updates_df, CUSTOMERS.key), today
    )
    _merge(
        warehouse.staging(CUSTOMERS),
        materialize_as_temp_view(cleansed_df, "cleansed_customer_updates"),
    )
