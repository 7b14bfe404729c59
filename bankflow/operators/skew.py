"""Hot key detection and salted joins for skewed data.

Hot keys are detected from a small sample of the key column, much as Spark samples to plan a sort. The sample only
affects partitioning. Every row takes part in the join, and the result is the same whichever keys are detected.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

SAMPLE_SHARE = 0.01
# A key with fewer sampled rows has at most about a thousand rows in total, which a single task can handle.
MIN_SAMPLED_ROWS = 10
SPLITS_PER_TASK = 4
MIN_SPLITS = 128

# Maps the hash of each hot key to the number of splits its rows need.
SplitsByKey = Mapping[int, int]


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the planner's size estimate is within the session's auto-broadcast threshold.

    A table small enough to broadcast cannot overload a task, so it needs no skew handling.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def get_split_count(spark: SparkSession) -> int:
    """Return the number of equal splits for a shuffled table. A key is hot if its rows exceed one split.

    The count scales with the session's shuffle partitions, so a larger cluster has a lower hot key threshold.
    """
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(
        MIN_SPLITS,
        SPLITS_PER_TASK
        * int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")),
    )


def row_salt(df: DataFrame) -> Column:
    """Return a salt that distributes the rows of a key, including exact duplicates in different partitions.

    The salt does not depend on row order within a partition, so a task retried after executor loss sends every row
    to the same partition as before.
    """
    hashable_cols = [name for name, dtype in df.dtypes if "map<" not in dtype]
    return expr(f"xxhash64(spark_partition_id(), {_quote_columns(hashable_cols)})")


def sample_keys(df: DataFrame, keys: Sequence[str], *extra_cols: str) -> DataFrame:
    """Return a small sample of the rows, with the key hash as ``_key`` plus any extra columns."""
    return df.sample(SAMPLE_SHARE, seed=0).select(
        xxhash64(*keys).alias("_key"), *extra_cols
    )


def find_hot_keys(sample_df: DataFrame) -> SplitsByKey:
    """Return the split count of each sampled key that exceeds one split. There are fewer such keys than splits."""
    counts_df = sample_df.groupBy("_key").count()
    splits = (
        col("count")
        * get_split_count(sample_df.sparkSession)
        / counts_df.select(F.sum("count")).scalar()
    )
    hot_keys_df = (
        counts_df.filter(col("count") >= MIN_SAMPLED_ROWS)
        .select("_key", splits.alias("pieces"))
        .filter("pieces > 1")
    )
    return {key_hash: math.ceil(splits) for key_hash, splits in hot_keys_df.collect()}


def key_hash_in(keys: Sequence[str], hashes: Sequence[int]) -> Column:
    """Return a predicate that checks whether the key hash is in ``hashes``, using a hash set lookup."""
    return expr(
        "xxhash64({}) IN ({})".format(
            _quote_columns(keys), ", ".join(f"{key_hash}L" for key_hash in hashes)
        )
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a skew-aware equivalent of ``df.join(lookup_df, on, how)`` for a lookup table with few rows per key.

    If either side is broadcastable, this is a plain join. Otherwise hot keys are salted and their lookup rows are
    replicated for every salt value. AQE cannot handle the skew when the lookup has just been aggregated by the join
    key, as most are.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type: {how}")
    keys = [on] if isinstance(on, str) else list(on)
    if is_broadcastable(lookup_df) or is_broadcastable(df):
        return df.join(lookup_df, keys, how)
    return _salted_join(
        df,
        lookup_df,
        keys,
        how,
        split_left=find_hot_keys(sample_keys(df, keys)),
        split_right={},
    )


def skew_join(left_df: DataFrame, right_df: DataFrame, key: str) -> DataFrame:
    """Inner join two possibly skewed DataFrames, salting each hot key on the side where it is more skewed."""
    if is_broadcastable(right_df) or is_broadcastable(left_df):
        return left_df.join(right_df, key)
    left_hot_keys, right_hot_keys = (
        find_hot_keys(sample_keys(df, [key])) for df in (left_df, right_df)
    )
    split_right = {
        key_hash: splits
        for key_hash, splits in right_hot_keys.items()
        if splits > left_hot_keys.get(key_hash, 0)
    }
    split_left = {
        key_hash: splits
        for key_hash, splits in left_hot_keys.items()
        if key_hash not in split_right
    }
    return _salted_join(left_df, right_df, [key], "inner", split_left, split_right)


def _salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: list[str],
    how: str,
    split_left: SplitsByKey,
    split_right: SplitsByKey,
) -> DataFrame:
    if not split_left and not split_right:
        return left_df.join(right_df, keys, how)
    return (
        _add_salt(left_df, keys, split=split_left, copy=split_right)
        .join(
            _add_salt(right_df, keys, split=split_right, copy=split_left),
            [*keys, "_piece"],
            how,
        )
        .drop("_piece")
    )


def _add_salt(
    df: DataFrame, keys: Sequence[str], split: SplitsByKey, copy: SplitsByKey
) -> DataFrame:
    """Add the salt ``_piece``: one value per row for ``split`` keys, a replica per value for ``copy`` keys, else 0."""
    splits = col("_pieces")
    salt = (
        when(splits > 1, pmod(row_salt(df), splits)).otherwise(0).cast("int")
        if split
        else lit(0)
    )
    salted_df = (
        df.withColumn("_pieces", _pieces(keys, split))
        .withColumn("_piece", salt)
        .drop("_pieces")
    )
    if not copy:
        return salted_df
    return salted_df.withColumn(
        "_piece", explode(sequence("_piece", col("_piece") + _pieces(keys, copy) - 1))
    )


def _pieces(keys: Sequence[str], hot_keys: SplitsByKey) -> Column:
    """Return each row's split count, rounded up to a power of two so that a few set lookups cover all hot keys."""
    hashes_by_splits: dict[int, list[int]] = {}
    for key_hash, splits in hot_keys.items():
        hashes_by_splits.setdefault(1 << (splits - 1).bit_length(), []).append(key_hash)
    return coalesce(
        *(
            when(key_hash_in(keys, hashes), count)
            for count, hashes in hashes_by_splits.items()
        ),
        lit(1),
    )


def _quote_columns(names: Sequence[str]) -> str:
    return ", ".join(f"`{name}`" for name in names)
