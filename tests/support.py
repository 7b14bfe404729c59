"""Helpers for building small tables and comparing results."""

import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bankflow.entities import Entity
from bankflow.sources.landing import Landing

_SQL_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def sample_extract_path(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds the sample extracts sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force the large-data code paths: disable auto-broadcast joins and treat a key with ten rows as a hot key."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with patch("bankflow.operators.skew.SAMPLE_SHARE", 1.0):
            yield


def _to_arrow_table(rows: Iterable[Mapping | Sequence], schema: StructType) -> pa.Table:
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(schema.fieldNames(), row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[Mapping | Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def add_parquet_file(
    table_dir: Path, rows: Iterable[Mapping | Sequence], schema: StructType
) -> None:
    table_dir.mkdir(parents=True, exist_ok=True)
    temp_path = table_dir / f"_{uuid4().hex}.parquet"
    pq.write_table(_to_arrow_table(rows, schema), temp_path, write_statistics=False)
    temp_path.rename(table_dir / temp_path.name[1:])


def read_extract_rows(extract_path: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of an extract table without using Spark."""
    return project_columns(
        pq.read_table(
            Path(extract_path, f"{table}.parquet"), columns=list(columns)
        ).to_pylist(),
        columns,
    )


def land_file(
    landing: Landing, entity: Entity, file_name: str, lines: Iterable[str]
) -> None:
    path = Path(landing.root.path, entity.name, file_name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())


def project_columns(rows: Iterable[Mapping], columns: Sequence[str]) -> list[tuple]:
    return [tuple(row.get(name) for name in columns) for row in rows]


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = Counter(
            df.withColumn("_task", spark_partition_id()).toArrow()["_task"].to_pylist()
        )
    return max(partition_sizes.values()) / partition_sizes.total()


def _sort_key(row: tuple) -> tuple:
    non_float_key = tuple(repr(value) for value in row if not isinstance(value, float))
    return non_float_key, tuple(
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    )


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return (
            math.isclose(one, other, rel_tol=1e-12, abs_tol=1e-8)
            or math.isnan(one)
            and math.isnan(other)
        )
    return one == other


def assert_rows_equal(
    actual: DataFrame, expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates. Doubles may differ by summation rounding error."""
    actual_rows = sorted(map(tuple, actual.collect()), key=_sort_key)
    expected_rows = sorted(
        map(tuple, expected.collect() if isinstance(expected, DataFrame) else expected),
        key=_sort_key,
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), (row, expected_row)
    assert len(actual_rows) == len(expected_rows), (
        len(actual_rows),
        len(expected_rows),
    )


def run_sql(sql: str, extract_path: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for path in Path(extract_path).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection.sql(sql)


def assert_matches_sql(actual: DataFrame, sql: str, extract_path: str) -> None:
    """Assert that column names, types and rows match the result of running the SQL in DuckDB."""
    expected = run_sql(sql, extract_path)
    types = [_SQL_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types]
    assert actual.dtypes == list(zip(expected.columns, types)), (
        actual.dtypes,
        expected.columns,
        types,
    )
    assert_rows_equal(actual, expected.fetchall())


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
