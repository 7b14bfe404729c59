"""Schemas, keys and clustering columns for the bank's five entities, plus schemas for supporting tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from bankflow.functions.literals import create_literal_df

STRING = StringType()
LONG = LongType()
MONEY = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from ``base_fields`` followed by one nullable column per keyword argument."""
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


@dataclass(frozen=True)
class Entity:
    """A record type ingested by the warehouse. Files are parsed by position, so column order matters."""

    name: str
    schema: StructType
    cluster_by: tuple[str, ...]
    absent_from_files: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def key(self) -> str:
        """The logical primary key. It is not enforced, so values may be null or duplicated."""
        return self.columns[0]

    @property
    def file_schema(self) -> StructType:
        return StructType(
            [field for field in self.schema if field.name not in self.absent_from_files]
        )

    @property
    def feed_schema(self) -> StructType:
        """The entity schema plus ``loaded_at``, the time the row was ingested into the raw zone."""
        return build_schema(*self.schema, loaded_at=TIMESTAMP_NTZ)


TRANSACTIONS = Entity(
    "transactions",
    build_schema(
        transaction_id=STRING,
        customer_id=STRING,
        transaction_date=TIMESTAMP_NTZ,
        amount=MONEY,
        currency=STRING,
        transaction_type=STRING,
        channel=STRING,
        merchant_name=STRING,
        merchant_category=STRING,
        location_country=STRING,
        location_city=STRING,
        is_flagged=BOOLEAN,
    ),
    cluster_by=("customer_id", "to_date(transaction_date)"),
)

CUSTOMERS = Entity(
    "customers",
    build_schema(
        customer_id=STRING,
        first_name=STRING,
        last_name=STRING,
        date_of_birth=DATE,
        gender=STRING,
        email=STRING,
        phone_number=STRING,
        address=STRING,
        city=STRING,
        country=STRING,
        occupation=STRING,
        income_bracket=STRING,
        customer_since=DATE,
    ),
    cluster_by=("income_bracket", "customer_since"),
)

ACCOUNTS = Entity(
    "accounts",
    build_schema(
        account_id=STRING,
        customer_id=STRING,
        account_type=STRING,
        account_status=STRING,
        open_date=DATE,
        current_balance=MONEY,
        currency=STRING,
        credit_limit=MONEY,
    ),
    cluster_by=("account_status", "credit_limit"),
)

CREDITS = Entity(
    "credits",
    build_schema(
        customer_id=STRING,
        credit_score=LONG,
        number_of_credit_accounts=LONG,
        total_credit_limit=MONEY,
        total_credit_used=MONEY,
        number_of_late_payments=LONG,
        bankruptcies=LONG,
    ),
    cluster_by=("credit_score", "total_credit_used"),
)

WATCHLISTS = Entity(
    "watchlists",
    build_schema(
        entity_id=STRING,
        entity_name=STRING,
        entity_type=STRING,
        risk_category=STRING,
        listed_date=DATE,
        source=STRING,
    ),
    cluster_by=("risk_category", "source"),
    absent_from_files=("source",),
)

ENTITIES = (TRANSACTIONS, CUSTOMERS, ACCOUNTS, CREDITS, WATCHLISTS)

ROLE_MAPPING_SCHEMA = build_schema(role_name=STRING, customer_id=STRING)
COUNTRIES_SCHEMA = build_schema(
    country=STRING, currency=STRING, cities=ArrayType(STRING)
)


def add_entity_placeholder_rows(df: DataFrame) -> DataFrame:
    """Add an otherwise null row for each ``entity`` so that per-entity reports include entities with no rows."""
    entity_rows = [{"entity": entity.name} for entity in ENTITIES]
    placeholders_df = create_literal_df(
        df.sparkSession, entity_rows, build_schema(entity=STRING)
    )
    return df.unionByName(placeholders_df, allowMissingColumns=True)
