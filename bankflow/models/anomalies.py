"""Unsupervised anomaly scoring of each transaction against its customer's history.

A customer profile holds counts and sums over log amounts, locations and dayparts. Each transaction is compared with a
leave-one-out profile, so an outlier cannot mask itself. Short histories are smoothed towards priors based on the
currency, the customer's home location and the bank as a whole. Each score component is a surprisal in nats, and is 0
when its input is missing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    get,
    greatest,
    hour,
    lit,
    log,
    log1p,
    transform,
    trim,
    try_divide,
    when,
    xxhash64,
)

from bankflow.functions.keys import category_key
from bankflow.functions.measures import log_amount
from bankflow.operators.skew import lookup_join
from bankflow.operators.versions import get_latest_records
from bankflow.sources.scratch import materialize

NUM_DAYPARTS = 6
# Weight of the prior relative to a customer's own history, as a pseudo-count of transactions.
PRIOR_WEIGHT = 3.0
# Amounts are heavy-tailed, so they are modelled with a Student's t distribution.
T_DEGREES_OF_FREEDOM = 8.0
MIN_VARIANCE = 0.01
# Prior share of a customer's transactions at a single location.
HOME_CITY_SHARE = 0.7
HOME_COUNTRY_SHARE = 0.1
FOREIGN_SHARE = 0.005


def _encode_category(col_name: str) -> Column:
    """Hash a currency, country or city to a number, which is cheaper to shuffle. Missing values map to 0."""
    return when(trim(col_name) != "", xxhash64(category_key(col(col_name)))).otherwise(
        0
    )


def _summary_aggregates() -> dict[str, Column]:
    log_amt = col("size")
    return {
        "sized": F.count(log_amt),
        "size_sum": F.sum(log_amt),
        "size_squares": F.sum(log_amt * log_amt),
        "placed": count_if(col("country") != 0),
        **{
            f"daypart_{part}": count_if(col("daypart") == part)
            for part in range(NUM_DAYPARTS)
        },
    }


def _daypart_counts() -> Column:
    return array(*(f"daypart_{part}" for part in range(NUM_DAYPARTS)))


def _dated_count() -> Column:
    return sum(col(f"daypart_{part}") for part in range(NUM_DAYPARTS))


def _compute_currency_baselines(features_df: DataFrame) -> DataFrame:
    """Compute the log amount mean and variance and the daypart distribution for each currency."""
    mean = try_divide("size_sum", "sized")
    return (
        features_df.groupBy("money")
        .agg(*(expr.alias(name) for name, expr in _summary_aggregates().items()))
        .select(
            "money",
            mean.alias("usual_size"),
            (try_divide("size_squares", "sized") - mean * mean).alias("usual_variance"),
            transform(
                _daypart_counts(), lambda count: try_divide(count, _dated_count())
            ).alias("usual_dayparts"),
        )
    )


def _build_customer_profiles(features_df: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one row per customer and location with its ``visits``, its prior share and the customer's totals."""
    grouped = features_df.filter("customer_id IS NOT NULL").groupBy(
        "customer_id", "country", "city"
    )
    location_stats = materialize(
        grouped.agg(
            F.count("*").alias("visits"),
            *(expr.alias(name) for name, expr in _summary_aggregates().items()),
        ),
        "places",
    )
    home_locations = get_latest_records(customers, "customer_id").select(
        "customer_id",
        _encode_category("country").alias("home_country"),
        _encode_category("city").alias("home_city"),
    )
    totals = location_stats.groupBy("customer_id").agg(
        *(F.sum(name).alias(name) for name in _summary_aggregates())
    )
    expected_share = (
        when(F.expr("home_country <> 0 AND country <> home_country"), FOREIGN_SHARE)
        .when(F.expr("city IN (0, home_city)"), HOME_CITY_SHARE)
        .otherwise(HOME_COUNTRY_SHARE)
    )
    return (
        lookup_join(
            location_stats.drop(*_summary_aggregates()),
            totals.join(home_locations, "customer_id", "left"),
            "customer_id",
        )
        .withColumn("expected_share", expected_share)
        .drop("home_country", "home_city")
    )


def _leave_one_out_count(count: Column) -> Column:
    return coalesce(count - 1, lit(0))


def _amount_surprisal() -> Column:
    log_amt = col("size")
    other_count = _leave_one_out_count(col("sized"))
    other_sum = coalesce(col("size_sum") - log_amt, lit(0.0))
    sum_sq_dev = coalesce(
        col("size_squares")
        - log_amt * log_amt
        - try_divide(other_sum * other_sum, other_count),
        lit(0.0),
    )
    mean = (other_sum + col("usual_size")) / (other_count + 1)
    variance = (sum_sq_dev + PRIOR_WEIGHT * col("usual_variance")) / (
        other_count + PRIOR_WEIGHT
    )
    squared_z_score = (log_amt - mean) ** 2 / greatest(variance, lit(MIN_VARIANCE))
    return (
        (T_DEGREES_OF_FREEDOM + 1) / 2 * log1p(squared_z_score / T_DEGREES_OF_FREEDOM)
    )


def _smoothed_share(count: Column, total: Column, prior_share: Column) -> Column:
    return (_leave_one_out_count(count) + PRIOR_WEIGHT * prior_share) / (
        _leave_one_out_count(total) + PRIOR_WEIGHT
    )


def compute_anomaly_scores(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each transaction's amount, location and hour surprisals, and their sum as ``anomaly_score``."""
    output_cols = ("transaction_id", "customer_id", "transaction_date", "amount")
    features_df = transactions.select(
        *output_cols,
        log_amount(F.abs("amount")).alias("size"),
        (hour("transaction_date") * NUM_DAYPARTS / 24).cast("int").alias("daypart"),
        _encode_category("currency").alias("money"),
        _encode_category("location_country").alias("country"),
        _encode_category("location_city").alias("city"),
    )
    with_profiles = lookup_join(
        features_df,
        _build_customer_profiles(features_df, customers),
        ["customer_id", "country", "city"],
        "left",
    )
    with_baselines = lookup_join(
        with_profiles,
        materialize(_compute_currency_baselines(features_df), "currency-norms"),
        "money",
        "left",
    )

    location_share = _smoothed_share(
        col("visits"), col("placed"), col("expected_share")
    )
    hour_share = _smoothed_share(
        get(_daypart_counts(), "daypart"),
        _dated_count(),
        get("usual_dayparts", "daypart"),
    )
    surprisals = {
        "amount_surprise": _amount_surprisal(),
        "place_surprise": when(col("country") != 0, -log(location_share)),
        "hour_surprise": -log(hour_share * NUM_DAYPARTS),
    }
    scored = with_baselines.select(
        *output_cols,
        *(greatest(value, lit(0.0)).alias(name) for name, value in surprisals.items()),
    )
    return scored.withColumn("anomaly_score", sum(map(col, surprisals)))
