"""Detection and repair of missing, duplicated, modified and unexpected rows in a staging table."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, to_date

from bankflow.entities import Entity
from bankflow.operators.skew import lookup_join
from bankflow.plans.upkeep import compare_by_load_day
from bankflow.sources.tables import write_aside
from bankflow.sources.warehouse import Warehouse, Zone


def _find_mismatched_days(raw_df: DataFrame, staged_df: DataFrame) -> list[date]:
    """Return the load days whose checksums differ, without shuffling data rows. Collects at most one row per day."""
    return [
        row.load_day
        for row in compare_by_load_day(raw_df, staged_df)
        .filter("NOT identical")
        .collect()
    ]


def _diff_rows(raw_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    is_raw = col("is_raw")
    return (
        raw_df.withColumn("is_raw", lit(True))
        .unionByName(staged_df.withColumn("is_raw", lit(False)))
        .groupBy(*staged_df.columns)
        .agg(
            count_if(is_raw).alias("raw_copies"),
            count_if(~is_raw).alias("staged_copies"),
        )
        .filter("raw_copies <> staged_copies")
    )


def _with_findings(diff_df: DataFrame, key: str) -> DataFrame:
    missing_df = (
        diff_df.filter("staged_copies < raw_copies")
        .selectExpr(key, "loaded_at", "true AS replaces")
        .distinct()
    )
    finding_expr = """CASE WHEN staged_copies < raw_copies THEN 'lost' WHEN raw_copies > 0 THEN 'doubled'
                      WHEN replaces THEN 'changed' ELSE 'foreign' END AS finding"""
    return lookup_join(diff_df, missing_df, [key, "loaded_at"], "left").selectExpr(
        *diff_df.columns, finding_expr
    )


def repair_staging(
    warehouse: Warehouse, entity: Entity, raw_df: DataFrame
) -> DataFrame:
    """Repair the staging table to match ``raw_df`` exactly, including duplicate counts, and return the discrepancies.

    The findings are also saved as ``<entity>_findings``. Each is a distinct row with its ``raw_copies`` and
    ``staged_copies``, classified as ``lost`` (too few copies) or ``doubled`` (too many). A row absent from raw is
    ``changed`` if a row with the same key and load time is lost, and ``foreign`` otherwise. Only mismatched load days
    are diffed, and a table that already matches is not rewritten. If the repair fails, the table is left unchanged.
    """
    staging = warehouse.staging(entity)
    raw_df = raw_df.select(*staging.schema.names)
    mismatched_days = _find_mismatched_days(raw_df, staging.read())
    is_affected = to_date("loaded_at").isin(mismatched_days)
    with write_aside(
        _diff_rows(raw_df.filter(is_affected), staging.read().filter(is_affected)),
        warehouse.root,
    ) as diff:
        findings_table = warehouse.store(
            Zone.STAGING,
            f"{entity.name}_findings",
            _with_findings(diff.read(), entity.key),
        )
    if mismatched_days:
        staging.rewrite(
            lambda staged_df: staged_df.filter(~is_affected).union(
                raw_df.filter(is_affected)
            )
        )
        if _find_mismatched_days(raw_df, staging.read()):
            raise RuntimeError(f"{staging.name} still differs from its raw rows")
    return findings_table.read()
