"""Compute running totals over a DataFrame without moving all rows to a single partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, struct, zeroifnull

from bankflow.llm.steps import checkpoint


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    amounts: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a cumulative sum column for each entry in ``amounts``, up to and including the current row.

    Sums restart for each group defined by the ``within`` columns, which must not be null. Rows are range-partitioned
    by sort order, so even a large group is spread across many tasks. Each partition computes local running totals and
    adds the totals of earlier partitions as an offset; only those per-partition totals are combined across partitions.
    """
    repartitioned = df.withColumns(amounts).repartitionByRange(*within, *order_by)
    with_partition_id = checkpoint(
        repartitioned.withColumn("_range", spark_partition_id()), "ranges"
    )
    keys = [*within, "_range"]
    offset_window = (
        Window.partitionBy(*within)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offsets = (
        with_partition_id.groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in amounts))
        .select(
            *keys,
            struct(
                *(F.sum(name).over(offset_window).alias(name) for name in amounts)
            ).alias("_start")
        )
    )
    totals = {
        name: zeroifnull(col("_start")[name]) + F.sum(name).over(local_window)
        for name in amounts
    }
    return (
        with_partition_id.join(offsets, keys)
        .withColumns(totals)
        .drop("_range", "_start")
    )
