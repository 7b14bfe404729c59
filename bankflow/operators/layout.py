"""Clustering rows by key across files to enable data skipping."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, pmod, row_number, struct

from bankflow.operators.skew import row_salt

# Maximum number of range partitions a single key can span. A small salt adds little shuffle overhead.
NUM_SALTS = 1 << 16
KEY_BUCKETS = 32


def key_bucket(key: str, num_buckets: int = KEY_BUCKETS) -> str:
    """Return the SQL expression for a key's hash bucket. Partitioning by it lets key lookups prune partitions."""
    return f"pmod(xxhash64({key}), {num_buckets})"


def cluster_by_range(df: DataFrame, cluster_by: Sequence[str]) -> DataFrame:
    """Range-partition and sort the rows by the given SQL expressions in preparation for a write.

    Parquet min/max statistics then let readers skip non-matching ranges. A salt is appended to the range key so that
    a hot key is spread over several adjacent files instead of being written by a single task.
    """
    if not cluster_by:
        return df
    salted_df = df.withColumn("_salt", pmod(row_salt(df), lit(NUM_SALTS)))
    return sort_within_partitions(
        salted_df.repartitionByRange(*map(expr, cluster_by), "_salt").drop("_salt"),
        cluster_by,
    )


def sort_within_partitions(df: DataFrame, cluster_by: Sequence[str]) -> DataFrame:
    """Sort rows within their current partitions, computing each sort key once rather than per comparison."""
    sort_cols = [
        key if key in df.columns else f"_key_{i}" for i, key in enumerate(cluster_by)
    ]
    derived_cols = {
        name: expr(key) for name, key in zip(sort_cols, cluster_by) if name != key
    }
    return (
        df.withColumns(derived_cols)
        .sortWithinPartitions(*sort_cols)
        .select(*df.columns)
        if sort_cols
        else df
    )


def get_file_key_ranges(scan_df: DataFrame, key_exprs: Mapping[str, str]) -> DataFrame:
    """Return the row count and min/max key of each non-empty file, numbered in key order.

    ``scan_df`` must be a plain file scan. ``key_exprs`` maps the name of each key component to its SQL expression.
    """
    key = struct(
        *(expr(expression).alias(name) for name, expression in key_exprs.items())
    )
    file_stats_df = scan_df.groupBy(col("_metadata.file_path").alias("file")).agg(
        count("*").alias("row_count"),
        F.min(key).alias("first"),
        F.max(key).alias("last"),
    )
    # The unpartitioned window has one row per file, no more than the file listing Spark holds to plan the scan.
    return file_stats_df.select(
        row_number().over(Window.orderBy("first", "last", "file")).alias("file_no"),
        "row_count",
        *(
            col(f"{bound}.{name}").alias(f"{bound}_{name}")
            for bound in ("first", "last")
            for name in key_exprs
        ),
    )
