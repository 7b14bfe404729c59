"""Exact deduplication: group texts by a 128-bit hash, then compare their bytes within each group.

Both public functions treat null text as empty, and empty texts as duplicates of each other. A non-null ``doc_id`` is
always preferred over a null one. Empty input produces an empty result.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_last,
    md5,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from bankflow.llm.columns import columns_except, empty_if_null, pack_row
from bankflow.llm.steps import checkpoint
from bankflow.operators.skew import lookup_join


def _identity(text: Column) -> Column:
    return text


def _hash128(content: Column) -> Column:
    return unhex(md5(content))


@dataclass(frozen=True)
class DedupRule:
    """Deduplication settings. Texts are duplicates if equal after ``normalize``; the smallest ID is kept by default.

    ``content_hash`` is only used to group candidate duplicates. Hash collisions never affect the result.
    """

    normalize: Callable[[Column], Column] = _identity
    keep_largest_id: bool = False
    content_hash: Callable[[Column], Column] = _hash128


def _with_content_hash(
    docs: DataFrame, rule: DedupRule, *extra_cols: Column
) -> DataFrame:
    normalized_df = docs.select(
        "doc_id", rule.normalize(empty_if_null("text")).alias("content"), *extra_cols
    )
    return normalized_df.withColumn("hash", rule.content_hash(col("content")))


def _group_duplicates(hashed_df: DataFrame, rule: DedupRule) -> DataFrame:
    """Group duplicates by both hash and content, so a hash collision cannot merge different texts."""
    keep_id = F.max("doc_id") if rule.keep_largest_id else F.min("doc_id")
    return hashed_df.groupBy("hash", "content").agg(
        keep_id.alias("keep_id"), count("*").alias("group_size")
    )


def find_exact_duplicates(docs: DataFrame, rule: DedupRule = DedupRule()) -> DataFrame:
    """Return every row without ``text``, adding its duplicate group's ``keep_id``, ``group_size`` and a ``kept`` flag.

    Fully identical rows each count toward ``group_size`` and get the same result. Existing columns with the same names
    as the outputs are replaced.

    Partial aggregation shuffles each distinct text once per task, so a huge group costs one row per task. Rows are then
    joined to their group on the hash alone. Only rows with a hash collision are also joined on content.
    """
    hashed_df = _with_content_hash(
        docs, rule, pack_row(docs, "text", "keep_id", "group_size", "kept")
    )
    groups = checkpoint(_group_duplicates(hashed_df, rule).drop("content"), "copies")
    collisions = groups.groupBy("hash").count().filter("count > 1").select("hash")
    if collisions.isEmpty():
        joined_df = lookup_join(hashed_df.drop("content"), groups, "hash")
    else:
        joined_by_hash = lookup_join(
            hashed_df.drop("content"),
            groups.join(collisions, "hash", "left_anti"),
            "hash",
        )
        colliding_df = checkpoint(
            lookup_join(hashed_df, collisions, "hash", "left_semi"), "collisions"
        )
        joined_by_content = lookup_join(
            colliding_df, _group_duplicates(colliding_df, rule), ["hash", "content"]
        )
        joined_df = joined_by_hash.unionByName(joined_by_content.drop("content"))
    return joined_df.select(
        "row.*",
        "keep_id",
        "group_size",
        col("doc_id").eqNullSafe(col("keep_id")).alias("kept"),
    )


def drop_exact_duplicates(docs: DataFrame, rule: DedupRule = DedupRule()) -> DataFrame:
    """Keep exactly one row per duplicate group, preserving all columns. Ties on ID are broken by the row's values.

    Spark keeps only the first row per group in each task before the single shuffle, so huge groups do not cause skew.
    """
    tiebreaker = to_json(struct(xxhash64("text"), *columns_except(docs, "text"))).alias(
        "values"
    )
    id_order = (
        desc_nulls_last("doc_id") if rule.keep_largest_id else asc_nulls_last("doc_id")
    )
    row_number = F.row_number().over(
        Window.partitionBy("hash", "content").orderBy(id_order, "values")
    )
    return (
        _with_content_hash(docs, rule, pack_row(docs), tiebreaker)
        .withColumn("place", row_number)
        .filter("place = 1")
        .select("row.*")
    )
