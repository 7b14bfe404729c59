"""Cleanse customer names and birth dates, and preview the impact of cleansing."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, struct

from bankflow.functions.rules import (
    MAX_AGE,
    calendar_age,
    clean_birth_date,
    clean_first_name,
    clean_last_name,
)
from bankflow.sources.tables import Table


def get_cleansing_expressions(today: date) -> dict[str, Column]:
    """Return the cleansing expressions keyed by column name. The expressions are idempotent."""
    return {
        "first_name": clean_first_name(col("first_name")),
        "last_name": clean_last_name(col("last_name")),
        "date_of_birth": clean_birth_date(
            col("customer_since"), col("date_of_birth"), today
        ),
    }


def cleanse_customers(customers: DataFrame, today: date) -> DataFrame:
    return customers.withColumns(get_cleansing_expressions(today))


def cleanse_in_place(table: Table, today: date) -> None:
    """Cleanse a customer table in place, skipping the rewrite if it is already clean.

    Cleansing is row-wise, so there is no shuffle and rows with null or duplicate ids neither collapse nor fan out.
    """
    cleansing_exprs = get_cleansing_expressions(today)
    if (
        not table.read()
        .filter(struct(*cleansing_exprs) != struct(*cleansing_exprs.values()))
        .isEmpty()
    ):
        table.update(cleansing_exprs)


def repair_birth_dates(customers: DataFrame, today: date) -> DataFrame:
    cleansed_dob = get_cleansing_expressions(today)["date_of_birth"]
    return customers.select(
        "customer_id", "first_name", "last_name", cleansed_dob.alias("cleansed_dob")
    )


def cleanse_names_strictly(customers: DataFrame) -> DataFrame:
    """Apply the stricter first-name cleansing rule to both first and last names."""
    return customers.select(
        "customer_id",
        *(
            clean_first_name(col(name)).alias(f"{name}_cleaned")
            for name in ("first_name", "last_name")
        ),
    )


def summarize_cleansing_impact(customers: DataFrame, today: date) -> DataFrame:
    """Count, per country, the rows cleansing would change, including emptied names and unrepairable birth dates."""
    cleansing_exprs = get_cleansing_expressions(today)
    first_name_changed = cleansing_exprs["first_name"] != col("first_name")
    age = calendar_age(col("date_of_birth"), today)
    metrics = {
        "first_names_changed": first_name_changed,
        "first_names_emptied": first_name_changed
        & (cleansing_exprs["first_name"] == ""),
        "last_names_changed": cleansing_exprs["last_name"] != col("last_name"),
        "dob_missing": age.isNull(),
        "dob_too_old": age > MAX_AGE,
        "dob_future": age < 0,
        "dob_unrepairable": cleansing_exprs["date_of_birth"].isNull(),
    }
    return customers.groupBy("country").agg(
        count("*").alias("customer_rows"),
        *(count_if(condition).alias(name) for name, condition in metrics.items()),
    )
