"""Record versioning over an append-only feed: deduplication, SCD Type 2 history and as-of joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from bankflow.functions.keys import fingerprint
from bankflow.functions.measures import epoch_micros
from bankflow.operators.running import Running, Span, Timeline

_MIN_TIMESTAMP = -(1 << 62)


def version_order_columns(columns: Sequence[str], key: str) -> list[str]:
    """Return the columns that order a key's versions: ``loaded_at``, then the value columns, with nulls lowest.

    Breaking ties by value keeps the result deterministic regardless of storage or arrival order.
    """
    return ["loaded_at", *(name for name in columns if name not in (key, "loaded_at"))]


def version_struct(df: DataFrame, key: str) -> Column:
    return struct(*version_order_columns(df.columns, key))


def get_latest_records(df: DataFrame, key: str, **aggs: Column) -> DataFrame:
    """Return the latest record for each non-null key, with optional aggregates over all of the key's rows.

    Partial aggregation reduces each task's rows to one per key before the shuffle, so hot keys add no extra cost.
    """
    agg_exprs = (agg.alias(name) for name, agg in aggs.items())
    return (
        df.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(version_struct(df, key)).alias("_current"), *agg_exprs)
        .select(
            *(name if name == key else f"_current.{name}" for name in df.columns), *aggs
        )
    )


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep the latest record per key, plus all null-key rows, since those cannot be identified as duplicates."""
    return get_latest_records(df, key).unionByName(df.filter(col(key).isNull()))


def build_version_history(df: DataFrame, key: str) -> DataFrame:
    """Build the SCD Type 2 history of each key, with ``version_no``, ``valid_from`` and ``valid_to``.

    Only a key's greatest row in each load is used, and it starts a new version only if it differs from the previous
    load. The current version has a null ``valid_to``.
    """
    value_cols = [name for name in df.columns if name not in (key, "loaded_at")]
    keyed_df = df.filter(col(key).isNotNull()).withColumn(
        "_at", epoch_micros(col("loaded_at"))
    )
    timeline = Timeline(keyed_df, key, "_at")
    loads_df = (
        keyed_df.groupBy(key, "_at")
        .agg(F.max(version_struct(df, key)).alias("_load"))
        .select(key, "_at", "_load.*")
        .withColumn("_print", fingerprint(value_cols))
    )
    with_previous_df = timeline.running(
        loads_df, _previous=Running(F.max, struct("_at", "_print"), Span.BEFORE)
    )
    changes_df = with_previous_df.filter(
        ~col("_previous._print").eqNullSafe(col("_print"))
    ).drop("_previous", "_print")
    history_df = timeline.running(
        changes_df,
        version_no=Running(F.sum, lit(1)),
        valid_to=Running(F.min, col("loaded_at"), Span.AFTER),
    )
    return history_df.select(
        key,
        *value_cols,
        col("version_no").cast("int"),
        col("loaded_at").alias("valid_from"),
        "valid_to",
    )


def with_version_as_of(
    df: DataFrame, versions_df: DataFrame, key: str, time_col: str, output_col: str
) -> DataFrame:
    """As-of join each row to the version of its key that was current at ``time_col``, as the struct ``output_col``.

    The struct is null if no version was loaded by then, or if the key or timestamp is null. Both inputs are unioned
    into one timeline and the latest version is forward-filled, so no row is paired with multiple versions.
    """
    probe_df = df.withColumn(
        "_at", coalesce(epoch_micros(col(time_col)), lit(_MIN_TIMESTAMP))
    )
    version_structs_df = versions_df.filter(col(key).isNotNull()).select(
        key,
        epoch_micros(col("loaded_at")).alias("_at"),
        version_struct(versions_df, key).alias(output_col),
    )
    union_df = probe_df.withColumn("_asks", lit(True)).unionByName(
        version_structs_df, allowMissingColumns=True
    )
    filled_df = Timeline(union_df, key, "_at").running(
        union_df, **{output_col: Running(F.max, col(output_col))}
    )
    return filled_df.filter("_asks").select(*df.columns, output_col)
