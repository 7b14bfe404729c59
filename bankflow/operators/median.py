"""Exact medians for groups of any size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, log1p, median, signum, when

from bankflow.operators.running import Running, Timeline
from bankflow.operators.skew import is_broadcastable, lookup_join
from bankflow.sources.scratch import materialize

# Bins are about 1% wide, so the whole bigint range needs fewer than 9,000 of them.
BINS_PER_LOG_UNIT = 100


def exact_median(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Compute the exact ``median`` of a bigint column per key, ignoring rows with a null key or value.

    Spark's built-in median collects a group's values in one task, so it is used only for small tables. Otherwise a
    first pass builds a log-scale histogram, and a second ranks only the values in each group's median bins.
    """
    values_df = df.select(key, value_col).dropna()
    if is_broadcastable(values_df):
        return values_df.groupBy(key).agg(median(value_col).alias("median"))

    binned_df = values_df.withColumn(
        "bin", floor(signum(value_col) * log1p(F.abs(value_col)) * BINS_PER_LOG_UNIT)
    )
    candidates_df = lookup_join(
        binned_df,
        materialize(_find_median_bins(binned_df, key), "median-bins"),
        [key, "bin"],
    )
    counts_df = materialize(
        candidates_df.groupBy(key, "total", "skipped", value_col).count(),
        "median-values",
    )
    ranked_df = Timeline(counts_df, key, value_col).running(
        counts_df, reached=Running(F.sum, col("count"))
    )
    lower, upper = (
        F.min(when(col("skipped") + col("reached") >= rank, col(value_col))).cast(
            "double"
        )
        for rank in _middle_ranks()
    )
    return ranked_df.groupBy(key).agg(((lower + upper) / 2).alias("median"))


def _middle_ranks() -> tuple[Column, Column]:
    return expr("(total + 1) div 2"), expr("total div 2 + 1")


def _find_median_bins(binned_df: DataFrame, key: str) -> DataFrame:
    """Return each group's one or two median bins, its ``total`` count and the count in lower bins (``skipped``)."""
    window = Window.partitionBy(key)
    lower_rank, upper_rank = _middle_ranks()
    count_below = col("reached") - col("count")
    return (
        binned_df.groupBy(key, "bin")
        .count()
        .withColumns(
            {
                "total": F.sum("count").over(window),
                "reached": F.sum("count").over(window.orderBy("bin")),
            }
        )
        .filter((col("reached") >= lower_rank) & (count_below < upper_rank))
        .select(key, "bin", "total", F.min(count_below).over(window).alias("skipped"))
    )
