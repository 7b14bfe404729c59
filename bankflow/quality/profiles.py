"""Data profiling and integrity checks for raw table loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    length,
    lit,
    to_date,
    when,
)
from pyspark.sql.types import StructField

from bankflow.entities import (
    CUSTOMERS,
    ENTITIES,
    STRING,
    Entity,
    add_entity_placeholder_rows,
)
from bankflow.functions.keys import fingerprint
from bankflow.functions.literals import string_array_literal
from bankflow.functions.measures import (
    MICROS_PER_DAY,
    MICROS_PER_SECOND,
    micros_between,
)
from bankflow.operators.joins import union_all
from bankflow.operators.median import exact_median
from bankflow.session import run_concurrently
from bankflow.sources.landing import Landing
from bankflow.sources.landing_format import IS_ACCEPTED, IS_REJECTED
from bankflow.sources.scratch import materialize

Tables = list[tuple[Entity, DataFrame]]


def _unpivot_values(entity: Entity, df: DataFrame, first_column_no: int) -> DataFrame:
    """Unpivot to one row per value. Strings are kept as is; other types become a collision-free numeric hash."""

    def build_stack_entry(column_no: int, field: StructField) -> str:
        if field.dataType == STRING:
            return f"{column_no}, {field.name}, CAST(NULL AS BIGINT)"
        # xxhash64 is a permutation on a single value of at most 64 bits, so there are no collisions.
        return f"{column_no}, CAST(NULL AS STRING), if({field.name} IS NULL, NULL, xxhash64({field.name}))"

    stack_args = ", ".join(
        build_stack_entry(*indexed_field)
        for indexed_field in enumerate(entity.schema, first_column_no)
    )
    return df.selectExpr(
        f"stack({len(entity.schema)}, {stack_args}) AS (column_no, text, number)"
    )


def profile_columns(tables: Tables) -> DataFrame:
    """Compute row, null and exact distinct counts and max string length per declared column, in one scan per table."""
    entity_names, column_names = zip(
        *((entity.name, name) for entity, _ in tables for name in entity.columns)
    )
    unpivoted_df = union_all(
        _unpivot_values(entity, df, entity_names.index(entity.name))
        for entity, df in tables
    )
    placeholder_df = unpivoted_df.sparkSession.range(
        len(column_names), numPartitions=1
    ).selectExpr("int(id) AS column_no")
    is_null = col("text").isNull() & col("number").isNull()
    return (
        unpivoted_df.groupBy("column_no", "text", "number")
        .count()
        .unionByName(
            placeholder_df.withColumn("count", lit(0)), allowMissingColumns=True
        )
        .groupBy("column_no")
        .agg(
            get(string_array_literal(entity_names), "column_no").alias("entity"),
            get(string_array_literal(column_names), "column_no").alias("column_name"),
            F.sum("count").alias("row_count"),
            F.sum(when(is_null, col("count"))).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            F.max(length("text")).alias("max_length"),
        )
        .drop("column_no")
    )


def _count_key_issues(entity: Entity, df: DataFrame) -> DataFrame:
    row_hash = fingerprint(entity.columns)
    key_stats = df.groupBy(col(entity.key).alias("key")).agg(
        count("*").alias("row_count"),
        (F.min(row_hash) != F.max(row_hash)).alias("differ"),
    )
    return key_stats.selectExpr(
        "row_count",
        "if(key IS NULL, row_count, 0) AS null_key_rows",
        "int(key IS NOT NULL AND row_count > 1) AS repeated_keys",
        "int(key IS NOT NULL AND differ) AS conflicting_keys",
        "0 AS orphan_rows",
    )


def unknown_customers(
    df: DataFrame, customers: DataFrame, *group_cols: str
) -> DataFrame:
    """Return the non-null customer ids missing from ``customers``, each with its ``orphan_rows`` count."""
    id_counts = (
        df.filter("customer_id IS NOT NULL")
        .groupBy("customer_id", *group_cols)
        .agg(count("*").alias("orphan_rows"))
    )
    return id_counts.join(
        customers.select("customer_id").distinct(), "customer_id", "left_anti"
    )


def check_key_integrity(tables: Tables, customers: DataFrame) -> DataFrame:
    """Count null, duplicate, conflicting and orphaned keys per table, as these would break merges and joins."""

    def summarize_issues(entity: Entity, df: DataFrame) -> DataFrame:
        issues = _count_key_issues(entity, df)
        if entity != CUSTOMERS and "customer_id" in entity.columns:
            orphans = unknown_customers(df, customers).select("orphan_rows")
            issues = issues.unionByName(orphans, allowMissingColumns=True)
        sum_exprs = (
            coalesce(F.sum(name), lit(0)).alias(name) for name in issues.columns
        )
        return issues.agg(lit(entity.name).alias("entity"), *sum_exprs)

    return union_all(summarize_issues(*table) for table in tables)


def check_landing_integrity(landing: Landing) -> DataFrame:
    """Count accepted rows, duplicate keys, rows with no landed customer and rejected lines in each entity's landed files."""

    def extract_keys(entity: Entity) -> DataFrame:
        validated_df = landing.check(landing.lines(entity).select("line"), entity)
        return validated_df.filter(f"{IS_ACCEPTED} OR {IS_REJECTED}").selectExpr(
            f"'{entity.name}' AS entity",
            f"{entity.key} AS key",
            (
                "customer_id"
                if "customer_id" in entity.columns
                else "CAST(NULL AS STRING) AS customer_id"
            ),
            f"{IS_ACCEPTED} AS is_good",
        )

    landed_keys = materialize(
        union_all(run_concurrently(landing.spark, extract_keys, ENTITIES)),
        "landed-keys",
    )
    accepted_keys = landed_keys.filter("is_good")
    orphans = unknown_customers(
        accepted_keys, accepted_keys.filter(col("entity") == CUSTOMERS.name), "entity"
    )
    issues = (
        landed_keys.groupBy("entity", "is_good", "key")
        .count()
        .unionByName(orphans, allowMissingColumns=True)
    )
    return (
        add_entity_placeholder_rows(issues)
        .groupBy("entity")
        .agg(
            expr("sum(count) FILTER (WHERE is_good)").alias("row_count"),
            expr("count_if(is_good AND key IS NOT NULL AND count > 1)").alias(
                "repeated_keys"
            ),
            F.sum("orphan_rows").alias("orphan_rows"),
            expr("sum(count) FILTER (WHERE NOT is_good)").alias("rejected_lines"),
        )
        .fillna(0)
    )


def compute_load_delays(transactions: DataFrame) -> DataFrame:
    """Compute ingestion latency per load day. Late rows took over a day; early rows were loaded before their event time."""
    delay = col("delay")
    delays = transactions.select(
        to_date("loaded_at").alias("load_day"),
        micros_between(col("transaction_date"), col("loaded_at")).alias("delay"),
    )
    daily_stats = delays.groupBy("load_day").agg(
        count("*").alias("row_count"),
        count_if(delay > MICROS_PER_DAY).alias("late_rows"),
        count_if(delay < 0).alias("early_rows"),
        F.max(delay).alias("longest"),
    )
    return daily_stats.join(
        exact_median(delays, "load_day", "delay"), "load_day", "left"
    ).select(
        "load_day",
        "row_count",
        "late_rows",
        "early_rows",
        (col("median") / MICROS_PER_SECOND).alias("median_delay_seconds"),
        (col("longest") / MICROS_PER_SECOND).alias("max_delay_seconds"),
    )
