"""Reader for an extract: a folder with one Parquet table (a file or directory) for each of the bank's inputs."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bankflow.entities import (
    COUNTRIES_SCHEMA,
    CUSTOMERS,
    TIMESTAMP_NTZ,
    ROLE_MAPPING_SCHEMA,
    STRING,
    TRANSACTIONS,
    LONG,
    Entity,
    build_schema,
)

# Default reporting date for the predefined queries.
REPORTING_DAY = date(2024, 9, 1)

LANDING_LINES_SCHEMA = build_schema(
    file_name=STRING, line_no=LONG, entity=STRING, landed_at=TIMESTAMP_NTZ, line=STRING
)


@dataclass(frozen=True)
class Extract:
    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def raw_path(self, entity: Entity) -> str:
        return self.path(f"raw_{entity.name}")

    def raw(self, entity: Entity) -> DataFrame:
        """Read all raw rows of an entity, including ``loaded_at``."""
        return self._read(self.raw_path(entity), entity.feed_schema)

    def declared(self, entity: Entity) -> DataFrame:
        """Read all raw rows of an entity, with only the columns declared in its schema."""
        return self._read(self.raw_path(entity), entity.schema)

    def customer_updates(self) -> DataFrame:
        """Read a later batch of customer rows that has not been merged yet."""
        return self._read(self.path("customer_updates"), CUSTOMERS.feed_schema)

    def staged_transactions(self) -> DataFrame:
        """Read a staging table that should match the raw transactions but was corrupted by faulty promotions."""
        return self._read(self.path("staged_transactions"), TRANSACTIONS.feed_schema)

    def role_mapping(self) -> DataFrame:
        """Read the mapping of roles to the customers they may access."""
        return self._read(self.path("role_mapping"), ROLE_MAPPING_SCHEMA)

    def countries(self) -> DataFrame:
        """Read the countries that the bank serves, each with its currency and cities."""
        return self._read(self.path("countries"), COUNTRIES_SCHEMA)

    def landing_lines(self) -> DataFrame:
        """Read the numbered lines of CSV files that have landed but are not loaded yet."""
        return self._read(self.path("landing_lines"), LANDING_LINES_SCHEMA)

    def _read(self, path: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(path)
