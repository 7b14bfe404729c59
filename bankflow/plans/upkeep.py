"""Staging table maintenance: reclustering for read performance and auditing for completeness."""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, to_date

from bankflow.customers.cleansing import cleanse_customers
from bankflow.entities import CUSTOMERS, TRANSACTIONS, Entity
from bankflow.functions.keys import fingerprint
from bankflow.operators.layout import get_file_key_ranges
from bankflow.sources.tables import ROWS_PER_FILE, Table
from bankflow.sources.warehouse import Warehouse


def recluster(table: Table, min_files: int = 4) -> None:
    """Rewrite a table so that each file covers its own range of the cluster key.

    Each append is clustered independently, so after many appends each key is spread over many files. Even a small
    table is split into about ``min_files`` ranges to enable file skipping.
    """
    target_rows_per_file = math.ceil(table.read().count() / min_files)
    table.rewrite(lambda df: df, rows_per_file=min(target_rows_per_file, ROWS_PER_FILE))


def describe_transaction_layout(table: Table) -> DataFrame:
    """Return the customer and date ranges covered by each file of a transaction table."""
    return get_file_key_ranges(
        table.read(), dict(zip(("customer_id", "day"), TRANSACTIONS.cluster_by))
    )


def compare_by_load_day(raw_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Return raw and staged row counts per load day and whether the rows are ``identical``, including duplicates.

    Each side is aggregated to a count and a sum of row hashes, so the tables are scanned once and never joined.
    """

    def hash_rows(df: DataFrame, sign: int) -> DataFrame:
        row_hash = fingerprint(staged_df.columns).cast("decimal(20, 0)")
        return df.select(
            to_date("loaded_at").alias("load_day"),
            lit(sign).alias("sign"),
            row_hash.alias("digest"),
        )

    sign = col("sign")
    return (
        hash_rows(raw_df, 1)
        .union(hash_rows(staged_df, -1))
        .groupBy("load_day")
        .agg(
            count_if(sign > 0).alias("raw_rows"),
            count_if(sign < 0).alias("staged_rows"),
            ((F.sum(sign) == 0) & (F.sum(sign * col("digest")) == 0)).alias(
                "identical"
            ),
        )
    )


def audit_staging(warehouse: Warehouse, entity: Entity, today: date) -> DataFrame:
    """Compare an entity's staging table with its raw table. Customers are compared in their cleansed form."""
    dfs = [warehouse.raw(entity).read(), warehouse.staging(entity).read()]
    return compare_by_load_day(
        *(cleanse_customers(df, today) if entity == CUSTOMERS else df for df in dfs)
    )
