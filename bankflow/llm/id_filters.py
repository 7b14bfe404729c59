"""Filter wide rows by id without shuffling the whole DataFrame.

Ids are hashed into a fixed number of buckets, so the bucket set can be broadcast regardless of the number of ids. Rows
whose bucket is not in the set cannot match and need no shuffle. Only the remaining rows go through an exact join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from bankflow.llm.columns import columns_except

NUM_HASH_BUCKETS = 1 << 22


def _hash_bucket(doc_id: Column) -> Column:
    return pmod(xxhash64(doc_id), lit(NUM_HASH_BUCKETS))


def _join_on_hash_bucket(df: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    buckets = broadcast(
        ids.select(_hash_bucket(col("doc_id")).alias("slot")).distinct()
    )
    return df.alias("rows").join(
        buckets.alias("ids"), _hash_bucket(col("rows.doc_id")) == col("ids.slot"), how
    )


def prefilter_by_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return join candidates: all rows whose ``doc_id`` is in ``ids``, plus false positives from hash collisions."""
    return _join_on_hash_bucket(df, ids, "left_semi")


def anti_join_by_id(
    df: DataFrame, ids: DataFrame, also: Sequence[str] = ()
) -> DataFrame:
    """Return the rows with no match in ``ids``, joining on ``doc_id`` and any additional join keys in ``also``."""
    false_positives = prefilter_by_ids(df, ids).join(
        ids, ["doc_id", *also], "left_anti"
    )
    return _join_on_hash_bucket(df, ids, "left_anti").union(
        false_positives.select(*columns_except(df))
    )
