"""Join operators: semi joins, change-feed joins and upserts."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    raise_error,
    sequence,
    struct,
    when,
    zeroifnull,
)

from bankflow.operators.skew import lookup_join

# Maximum copies of a row generated per explode, which bounds the size of the intermediate arrays.
COPIES_PER_CHUNK = 10_000
SMALL_FANOUT_THRESHOLD = 64


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def with_pushdown_barrier(df: DataFrame, *expensive_cols: str) -> DataFrame:
    """Move the expensive columns to the end and block predicate pushdown on them.

    Spark pushes a filter, such as a join's null check, below a projection by inlining the column's expression, so a
    regex would be evaluated several times per row. Filters on a generator's output are never pushed down.
    """
    other_cols = (name for name in df.columns if name not in expensive_cols)
    return df.select(*other_cols, inline(array(struct(*expensive_cols))))


def semi_join(df: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key exists in ``other_df``. Rows are not duplicated, and null keys never match."""
    return lookup_join(df, other_df.select(key).distinct(), key, "left_semi").select(
        *df.columns
    )


def repeat_rows(df: DataFrame, num_copies: Column, spread: bool = False) -> DataFrame:
    """Repeat each row ``num_copies`` times (at least once) and add a zero-based ``copy_no``.

    If ``spread`` is set, repartition so that the copies of a single row are distributed across tasks.
    """
    last_copy_no = greatest(num_copies, lit(1)) - 1
    chunks_df = df.withColumn(
        "_run", explode(sequence(lit(0), last_copy_no, lit(COPIES_PER_CHUNK)))
    )
    if spread:
        # Set the partition count explicitly, or AQE would coalesce partitions based on their size before the explode.
        chunks_df = chunks_df.repartition(
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            *chunks_df.columns,
        )
    copy_numbers = sequence(
        "_run", least(col("_run") + (COPIES_PER_CHUNK - 1), last_copy_no)
    )
    return chunks_df.withColumn("copy_no", explode(copy_numbers)).drop("_run")


def join_changes(df: DataFrame, changes_df: DataFrame, key: str) -> DataFrame:
    """Return the left side of ``df LEFT JOIN changes_df``: each row once per matching change, and at least once.

    Changes are only counted per key, so joined row pairs are never shuffled. High-fanout rows are repartitioned
    across all tasks before being replicated; the rest are replicated within their current partition.
    """
    match_counts_df = changes_df.groupBy(key).agg(count("*").alias("_matches"))
    joined_df = lookup_join(df, match_counts_df, key, "left")
    fanout = zeroifnull("_matches")
    low_fanout_df = joined_df.filter(fanout <= SMALL_FANOUT_THRESHOLD)
    high_fanout_df = joined_df.filter(fanout > SMALL_FANOUT_THRESHOLD)
    return (
        repeat_rows(low_fanout_df, fanout)
        .union(repeat_rows(high_fanout_df, fanout, spread=True))
        .select(*df.columns)
    )


def count_change_fanout(df: DataFrame, is_change: Column, key: str) -> DataFrame:
    """Count the rows ``join_changes`` would produce per key, without running the join."""
    raw_count = count("*")
    change_count = count_if(is_change)
    fanout = when(col(key).isNotNull(), greatest(change_count, lit(1))).otherwise(1)
    return df.groupBy(key).agg(
        raw_count.alias("raw_rows"),
        change_count.alias("change_rows"),
        (raw_count * fanout).alias("joined_rows"),
    )


def merge_upsert(target_df: DataFrame, source_df: DataFrame, key: str) -> DataFrame:
    """Return the target after a SQL ``MERGE`` of the source, with an ``action`` column: updated, kept or inserted.

    Matched rows take all source values, including nulls. Null keys never match. Evaluating the result raises an error
    if multiple source rows match one target row, since the outcome would be ambiguous.
    """
    value_cols = [name for name in target_df.columns if name != key]
    source_by_key_df = (
        source_df.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(count("*").alias("_offers"), F.max(struct(*value_cols)).alias("_offer"))
    )
    is_matched = col("_offers").isNotNull()
    multi_match_error = raise_error(
        concat(lit(f"several source rows match the target row with {key} "), col(key))
    )
    merged_df = (
        lookup_join(target_df, source_by_key_df, key, "left")
        .filter(when(col("_offers") > 1, multi_match_error).otherwise(True))
        .withColumns(
            {
                name: when(is_matched, col(f"_offer.{name}")).otherwise(col(name))
                for name in value_cols
            }
        )
        .select(
            *target_df.columns,
            when(is_matched, "updated").otherwise("kept").alias("action"),
        )
    )
    inserts_df = lookup_join(
        source_df.select(*target_df.columns),
        target_df.select(key).distinct(),
        key,
        "left_anti",
    )
    return merged_df.unionByName(inserts_df.withColumn("action", lit("inserted")))
