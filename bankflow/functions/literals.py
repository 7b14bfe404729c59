"""Literals for query plans. They are passed to Spark as SQL strings, which needs one JVM call and no Python worker."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, try_element_at
from pyspark.sql.types import StructType

# Also escape the dollar sign to prevent Spark's variable substitution of "${name}".
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})


def sql_text(value: Any) -> str:
    """Format a value as an escaped SQL string literal, or NULL for None."""
    return "NULL" if value is None else f"'{str(value).translate(_ESCAPES)}'"


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal. ``F.lit`` would interpret the value in the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def numeric_array_literal(
    values: Iterable[float], element_type: str = "bigint"
) -> Column:
    """Build an array literal from one or more numbers, using a single constant-folded string to keep the plan small."""
    return expr(
        f"CAST(split('{','.join(map(str, values))}', ',') AS array<{element_type}>)"
    )


def string_array_literal(values: Iterable[str]) -> Column:
    return expr(f"array({', '.join(map(sql_text, values))})")


def map_lookup(key: Column, mapping: Mapping[str, Any], value_type: str) -> Column:
    """Look up a string key in a small mapping, returning its value as SQL type ``value_type``, or null if missing."""
    entries_sql = ", ".join(
        sql_text(item) for entry in mapping.items() for item in entry
    )
    return try_element_at(
        expr(f"CAST(map({entries_sql}) AS map<string, {value_type}>)"), key
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from rows keyed by column name. Missing columns default to null."""
    unknown_columns = {name for row in rows for name in row} - set(schema.fieldNames())
    if unknown_columns:
        raise ValueError(f"unknown columns: {', '.join(sorted(unknown_columns))}")
    rows_sql = ", ".join(
        f"struct({', '.join(sql_text(row.get(name)) for name in schema.fieldNames())})"
        for row in rows
    )
    return spark.range(1, numPartitions=1).selectExpr(
        f"inline(array({rows_sql}) :: array<{schema.simpleString()}>)"
    )
