"""Approximate aggregations using fixed-size sketches, built in one pass without shuffling transactions."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnan,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    map_from_arrays,
    nanvl,
    pmod,
    spark_partition_id,
    to_date,
    trunc,
    when,
    xxhash64,
)

from bankflow.functions.literals import numeric_array_literal
from bankflow.sources.scratch import materialize

# 2^14 registers give a standard error of 0.8% in at most 16 kB.
HLL_LG_CONFIG_K = 14
# A KLL quantile sketch of this size has a normalized rank error below 0.04%, with 99% confidence.
QUANTILE_SKETCH_SIZE = 8192
# A frequent-items sketch with this many counters has a count error below 0.05% of all rows.
MAX_TRACKED_ITEMS = 8192
# Large sketches are first merged within this many buckets, so no single task has to merge a sketch from every other task.
NUM_SKETCH_BUCKETS = 128


def activity_sketches(transactions: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of active customers per country and month. Sketches can be merged into longer periods."""
    return (
        transactions.filter("customer_id IS NOT NULL AND transaction_date IS NOT NULL")
        .groupBy(
            "location_country",
            trunc(to_date("transaction_date"), "month").alias("month_start"),
        )
        .agg(
            hll_sketch_agg(xxhash64("customer_id"), HLL_LG_CONFIG_K).alias("customers")
        )
    )


def active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per country and month, plus an all-time row per country with a null ``month_start``."""
    grouping_sets = [["location_country", "month_start"], ["location_country"]]
    return sketches.groupingSets(grouping_sets, "location_country", "month_start").agg(
        hll_sketch_estimate(hll_union_agg("customers")).alias("active_customers")
    )


def estimate_amount_percentiles(
    transactions: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate amount percentiles per currency, with the exact count of amounts. Each estimate is an observed value.

    NaN sorts above every number. The sketch cannot order NaN, so it is replaced with infinity and restored by rank.
    """
    amount = col("amount")
    is_not_nan = ~isnan("amount")
    bucket_sketches = _group_by_bucket(
        transactions.select("currency", "amount").filter(amount.isNotNull()), "currency"
    ).agg(
        count("*").alias("amounts"),
        count_if(is_not_nan).alias("numbers"),
        F.max(when(is_not_nan, amount)).alias("largest"),
        kll_sketch_agg_double(nanvl(amount, lit(math.inf)), QUANTILE_SKETCH_SIZE).alias(
            "sketch"
        ),
    )
    ranks = numeric_array_literal(
        (percentile / 100 for percentile in percentiles), "double"
    )
    estimates = kll_sketch_get_quantile_double(
        kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE), ranks
    )
    is_non_nan_rank = col("amount_count") * col("percentile") <= col("numbers") * 100
    return (
        bucket_sketches.groupBy("currency")
        .agg(
            F.sum("amounts").alias("amount_count"),
            F.sum("numbers").alias("numbers"),
            F.max("largest").alias("largest"),
            map_from_arrays(numeric_array_literal(percentiles, "int"), estimates).alias(
                "estimates"
            ),
        )
        .select("*", explode("estimates").alias("percentile", "estimate"))
        .withColumn(
            "amount",
            when(is_non_nan_rank, least("estimate", "largest")).otherwise(math.nan),
        )
        .select("currency", "percentile", "amount_count", "amount")
    )


def find_heavy_hitters(transactions: DataFrame, min_share: float) -> DataFrame:
    """Return customers with at least ``min_share`` of the rows, with their ``estimated_rows`` and the exact ``total_rows``."""
    bucket_sketches = _group_by_bucket(
        transactions.select("customer_id").filter("customer_id IS NOT NULL")
    ).agg(
        expr(
            f"approx_top_k(customer_id, {MAX_TRACKED_ITEMS}, {MAX_TRACKED_ITEMS})"
        ).alias("top"),
        count("*").alias("rows"),
    )
    materialized_sketches = materialize(bucket_sketches, "customer-sketches")
    return (
        materialized_sketches.select(inline("top"))
        .groupBy(col("item").alias("customer_id"))
        .agg(F.sum("count").alias("estimated_rows"))
        .withColumn("total_rows", materialized_sketches.select(F.sum("rows")).scalar())
        .filter(col("estimated_rows") >= min_share * col("total_rows"))
    )


def _group_by_bucket(df: DataFrame, *group_cols: str) -> GroupedData:
    return df.withColumn(
        "lane", pmod(spark_partition_id(), lit(NUM_SKETCH_BUCKETS))
    ).groupBy(*group_cols, "lane")
