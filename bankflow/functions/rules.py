"""The bank's business rules, as column expressions and as SQL functions."""

from datetime import date

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, lit, regexp_replace, replace, when, year

HIGH_RISK_THRESHOLD = 1000
MEDIUM_RISK_THRESHOLD = 500
MIN_CREDIT_SCORE = 300
MAX_CREDIT_SCORE = 850
MAX_AGE = 100
ASSUMED_JOINING_AGE = 18
NON_ALPHANUMERIC_PATTERN = "[^A-Za-z0-9]"


def is_high_risk(amount: Column) -> Column:
    return amount > HIGH_RISK_THRESHOLD


def risk_level(amount: Column, whole_units: bool = False) -> Column:
    """Classify an amount as HIGH above 1000, MEDIUM from 500 to 1000 and LOW otherwise, regardless of currency.

    Null is LOW and NaN is HIGH. With ``whole_units``, the amount is first rounded half away from zero.
    """
    if whole_units:
        amount = F.round(amount)
    return (
        when(is_high_risk(amount), "HIGH")
        .when(amount >= MEDIUM_RISK_THRESHOLD, "MEDIUM")
        .otherwise("LOW")
    )


def valid_credit_score(score: Column) -> Column:
    """Return the score, or null if it is out of range. Bureaus send sentinel values such as 0 and 999 for "unknown"."""
    return when(score.between(MIN_CREDIT_SCORE, MAX_CREDIT_SCORE), score)


def calendar_age(date_of_birth: Column, today: date) -> Column:
    """Compute age as the difference in calendar years, ignoring month and day."""
    return today.year - year(date_of_birth)


def is_plausible_birth_date(date_of_birth: Column, today: date) -> Column:
    return calendar_age(date_of_birth, today).between(0, MAX_AGE)


def clean_birth_date(
    customer_since: Column, date_of_birth: Column, today: date
) -> Column:
    """Impute a missing or implausible birth date by assuming that the customer joined on turning 18."""
    imputed_date = add_months(customer_since, -12 * ASSUMED_JOINING_AGE)
    return when(is_plausible_birth_date(date_of_birth, today), date_of_birth).otherwise(
        imputed_date
    )


def clean_first_name(name: Column) -> Column:
    """Keep only ASCII letters and digits. Accented letters are removed, not transliterated."""
    return regexp_replace(name, NON_ALPHANUMERIC_PATTERN, "")


def clean_last_name(name: Column) -> Column:
    """Remove spaces. Tabs, punctuation and accents are preserved."""
    return replace(name, lit(" "), lit(""))


SQL_RULES = (
    f"""risk_level(amount DOUBLE) RETURNS STRING
        RETURN if(amount > {HIGH_RISK_THRESHOLD}, 'HIGH', if(amount >= {MEDIUM_RISK_THRESHOLD}, 'MEDIUM', 'LOW'))""",
    f"""clean_birth_date(customer_since DATE, date_of_birth DATE, today DATE DEFAULT current_date()) RETURNS DATE
        RETURN if(year(today) - year(date_of_birth) BETWEEN 0 AND {MAX_AGE},
                  date_of_birth, add_months(customer_since, -12 * {ASSUMED_JOINING_AGE}))""",
    f"clean_first_name(name STRING) RETURNS STRING RETURN regexp_replace(name, '{NON_ALPHANUMERIC_PATTERN}', '')",
    "clean_last_name(name STRING) RETURNS STRING RETURN replace(name, ' ', '')",
)


def register_rules(spark: SparkSession, database: str | None = None) -> None:
    """Register the rules as SQL UDFs, replacing existing definitions. Spark inlines them into the calling query.

    The functions are persisted in ``database`` if one is given, and are otherwise session-scoped.
    """
    function_prefix = f"FUNCTION {database}." if database else "TEMPORARY FUNCTION "
    for rule in SQL_RULES:
        spark.sql(f"CREATE OR REPLACE {function_prefix}{rule}")
