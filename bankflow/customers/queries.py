"""Predefined customer queries over an extract."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bankflow.customers import cleansing, links, updates
from bankflow.customers.duplicates import CustomerResolver
from bankflow.entities import CUSTOMERS, TRANSACTIONS
from bankflow.functions.rules import register_rules
from bankflow.operators.joins import semi_join
from bankflow.operators.skew import skew_join
from bankflow.operators.versions import deduplicate_by_key, build_version_history
from bankflow.sources.extract import REPORTING_DAY, Extract
from bankflow.sources.warehouse import Warehouse, Zone

FLAGGED_REVIEW_SQL = """
SELECT transaction_id, customer_id, amount,
       risk_level(amount) AS risk_level,
       clean_first_name(first_name) AS first_name,
       clean_last_name(last_name) AS last_name,
       clean_birth_date(customer_since, date_of_birth, :today) AS date_of_birth
FROM {flagged}
"""


def _union_customer_batches(extract: Extract) -> DataFrame:
    return extract.raw(CUSTOMERS).unionByName(extract.customer_updates())


def preview_birth_dates(
    spark: SparkSession, extract_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Preview each customer's cleansed birth date."""
    return cleansing.repair_birth_dates(
        Extract(spark, extract_dir).raw(CUSTOMERS), today
    )


def preview_names(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Preview each customer's names with everything except ASCII letters and digits removed."""
    return cleansing.cleanse_names_strictly(Extract(spark, extract_dir).raw(CUSTOMERS))


def cleansing_impact(
    spark: SparkSession, extract_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Summarize the changes and data loss that cleansing would cause, by country."""
    return cleansing.summarize_cleansing_impact(
        Extract(spark, extract_dir).raw(CUSTOMERS), today
    )


def merge_cleansed_customers(
    spark: SparkSession, extract_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Load customers into a scratch staging table, cleanse it in place and return the result."""
    warehouse = Warehouse.scratch(spark)
    warehouse.staging(CUSTOMERS).append(Extract(spark, extract_dir).raw(CUSTOMERS))
    cleansing.cleanse_in_place(warehouse.staging(CUSTOMERS), today)
    return warehouse.scan(Zone.STAGING, CUSTOMERS)


def upsert_customers(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Upsert the update batch into the customer master and return each row with its merge action."""
    extract = Extract(spark, extract_dir)
    master_table = updates.customer_master(Warehouse.scratch(spark))
    updates.upsert(master_table, extract.raw(CUSTOMERS))
    updates.upsert(
        master_table, deduplicate_by_key(extract.customer_updates(), CUSTOMERS.key)
    )
    return master_table.read()


def customer_history(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return every version of each customer with its validity period (SCD Type 2)."""
    return build_version_history(
        _union_customer_batches(Extract(spark, extract_dir)), CUSTOMERS.key
    )


def customers_with_flagged_transactions(
    spark: SparkSession, extract_dir: str
) -> DataFrame:
    """Return customers with at least one flagged transaction."""
    extract = Extract(spark, extract_dir)
    return semi_join(
        extract.declared(CUSTOMERS),
        extract.raw(TRANSACTIONS).filter("is_flagged"),
        "customer_id",
    )


def sql_rule_functions(
    spark: SparkSession, extract_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Return flagged transactions with cleansed customer details, using the business rules as SQL functions."""
    register_rules(spark)
    read_raw = Extract(spark, extract_dir).raw
    flagged_df = skew_join(
        read_raw(TRANSACTIONS)
        .filter("is_flagged")
        .select("transaction_id", "customer_id", "amount"),
        read_raw(CUSTOMERS).select(
            "customer_id", "first_name", "last_name", "date_of_birth", "customer_since"
        ),
        "customer_id",
    )
    return spark.sql(FLAGGED_REVIEW_SQL, {"today": today}, flagged=flagged_df)


def linked_customer_groups(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Group customers by shared emails or phone numbers to identify households and possible fraud rings."""
    return links.group_by_shared_contacts(Extract(spark, extract_dir).raw(CUSTOMERS))


def resolve_duplicate_customers(
    spark: SparkSession, extract_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Deduplicate customers across ids into one golden record per person."""
    return CustomerResolver(
        _union_customer_batches(Extract(spark, extract_dir)), today
    ).records()


def customer_person_ids(
    spark: SparkSession, extract_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Map each customer id to its person id, so that merges can be propagated to accounts and transactions."""
    return CustomerResolver(
        _union_customer_batches(Extract(spark, extract_dir)), today
    ).ids()
