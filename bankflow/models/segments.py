"""Customer segmentation by payment frequency, amount and channel."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    lit,
    log,
    stddev_pop,
    struct,
)

from bankflow.functions.measures import log_amount
from bankflow.session import run_concurrently
from bankflow.sources.scratch import cached, materialize

DIGITAL_CHANNELS = ("online", "mobile")
# K-means can converge to a poor local optimum, so run it once per seed and keep the best model.
SEEDS = (1, 2, 3)


def compute_payment_features(transactions: DataFrame) -> DataFrame:
    """Compute each customer's payment count, mean log amount and digital share, using only finite positive amounts."""
    log_amt = log_amount(col("amount"))
    return (
        transactions.filter(col("customer_id").isNotNull() & log_amt.isNotNull())
        .groupBy("customer_id")
        .agg(
            count("*").alias("transaction_count"),
            avg(log_amt).alias("mean_log_amount"),
            (count_if(col("channel").isin(*DIGITAL_CHANNELS)) / count("*")).alias(
                "digital_share"
            ),
        )
    )


def segment_customers(transactions: DataFrame, n_segments: int) -> DataFrame:
    """Return each customer's payment features and ``segment``, assigned by k-means on the standardised features."""
    features_df = materialize(compute_payment_features(transactions), "habits")
    scaled_cols = _standardise_features(
        features_df,
        [log("transaction_count"), col("mean_log_amount"), col("digital_share")],
    )
    if not scaled_cols:
        return features_df.withColumn("segment", lit(0))

    assembled_df = features_df.withColumn(
        "features", array_to_vector(array(*scaled_cols))
    )
    with cached(assembled_df.select("features")) as train_df:
        models = run_concurrently(
            features_df.sparkSession,
            lambda seed: KMeans(
                k=n_segments, seed=seed, initSteps=3, tol=1e-3, predictionCol="segment"
            ).fit(train_df),
            SEEDS,
        )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(assembled_df)
        .drop("features")
    )


def _standardise_features(df: DataFrame, features: list[Column]) -> list[Column]:
    """Scale features to zero mean and unit variance. Constant features are uninformative and are dropped."""
    moments = df.agg(
        *(struct(avg(feature), stddev_pop(feature)) for feature in features)
    ).first()
    return [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(features, moments)
        if stddev and stddev > 1e-12
    ]
