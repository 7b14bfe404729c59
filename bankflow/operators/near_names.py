"""Fuzzy join on names within an edit distance of one, without a cross join.

Each name is indexed under itself and all of its single-character deletions (Bocek, Hunt and Stiller, "Fast
Similarity Search in Large Dictionaries", 2007). Two different names are one edit apart if and only if one is a
deletion of the other, or deleting the same position from both makes them equal. The number of distinct names per
index key is bounded (alphabet size times name length), regardless of table size.

The index stores hashes, so entries stay small for names of any length. Candidate pairs are verified against the
actual names at the end.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    length,
    levenshtein,
    lit,
    overlay,
    sequence,
    when,
    xxhash64,
)

from bankflow.operators.skew import is_broadcastable, skew_join
from bankflow.sources.scratch import materialize


def _build_deletion_index(
    names_df: DataFrame, other_df: DataFrame, side: str
) -> DataFrame:
    """Build the deletion index, skipping names too long to match. ``gap`` is the deleted position, or 0 for none."""
    name, delete_pos = col("name"), col("gap")
    max_other_length = other_df.select(F.max(length(name))).scalar()
    variant = when(delete_pos == 0, name).otherwise(
        overlay(name, lit(""), delete_pos, lit(1))
    )
    return (
        names_df.select(name)
        .filter(length(name) <= max_other_length + 1)
        .distinct()
        .withColumn(side, xxhash64(name))
        .withColumn("gap", explode(sequence(lit(0), length(name))))
        .select(side, delete_pos.alias(f"{side}_gap"), xxhash64(variant).alias("key"))
    )


def join_within_one_edit(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Join distinct rows whose ``name`` differs by at most one character insertion, deletion or substitution.

    The result has the other columns of both sides and ``distance`` (0 or 1). Null names never match. ``right_df``
    should be the smaller side.
    """
    left_df, right_df = (
        materialize(df.dropna(subset="name").distinct(), "names")
        for df in (left_df, right_df)
    )
    # The planner's size estimate ignores the explode, so materialize the index and broadcast it only if it is small.
    right_index_df = materialize(
        _build_deletion_index(right_df, left_df, "_right"), "name-index"
    )
    candidates_df = (
        _build_deletion_index(left_df, right_df, "_left")
        .join(
            right_index_df.hint(
                "broadcast" if is_broadcastable(right_index_df) else "merge"
            ),
            "key",
        )
        .filter("_left_gap = _right_gap OR _left_gap = 0 OR _right_gap = 0")
        .select("_left", "_right")
        .distinct()
    )
    pairs_df = materialize(candidates_df, "similar-names")
    for side, df in (("_left", left_df), ("_right", right_df)):
        hashed_df = df.withColumn(side, xxhash64("name")).withColumnRenamed(
            "name", f"{side}_name"
        )
        pairs_df = skew_join(pairs_df, hashed_df, side).drop(side)
    distance = levenshtein("_left_name", "_right_name", threshold=1)
    return (
        pairs_df.withColumn("distance", distance)
        .filter("distance >= 0")
        .drop("_left_name", "_right_name")
    )
