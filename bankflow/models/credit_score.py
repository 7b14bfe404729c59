"""Credit score estimation from the other bureau report fields, used to impute missing or out-of-range scores."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, lit, log1p, try_divide

from bankflow.functions.literals import create_literal_df
from bankflow.functions.measures import clamp, null_if_not_finite
from bankflow.functions.rules import (
    MAX_CREDIT_SCORE,
    MIN_CREDIT_SCORE,
    valid_credit_score,
)


def _features() -> Column:
    """Build a vector of bounded features, each with a null indicator so the model can learn from missing values."""
    limit = null_if_not_finite(F.col("total_credit_limit"))
    used = null_if_not_finite(F.col("total_credit_used"))
    features = (
        clamp(try_divide(used, limit), 0, 1),
        clamp(F.col("number_of_late_payments"), 0, 12),
        clamp(F.col("bankruptcies"), 0, 3),
        clamp(F.col("number_of_credit_accounts"), 0, 30),
        log1p(limit),
    )
    cols = (
        col
        for feature in features
        for col in (coalesce(feature, lit(0)), feature.isNull())
    )
    return array_to_vector(array(*(col.cast("double") for col in cols)))


def fit_score_model(reports: DataFrame) -> LinearRegressionModel:
    """Fit a linear regression on the reports with a valid score. The normal equation solver needs only one pass.

    One placeholder report with a midpoint score keeps the fit defined when there is no valid training data.
    """
    placeholder = {"credit_score": (MIN_CREDIT_SCORE + MAX_CREDIT_SCORE) // 2}
    examples = (
        create_literal_df(reports.sparkSession, [placeholder], reports.schema)
        .union(reports)
        .select(
            valid_credit_score(F.col("credit_score")).alias("label"),
            _features().alias("features"),
        )
    )
    return LinearRegression(solver="normal", regParam=0.01).fit(
        examples.filter("label IS NOT NULL")
    )


def with_estimated_score(reports: DataFrame, model: LinearRegressionModel) -> DataFrame:
    """Add ``estimated_score``, clamped to the valid range. The report's own score is never used as a feature."""
    estimate = clamp(F.col("prediction"), MIN_CREDIT_SCORE, MAX_CREDIT_SCORE)
    predictions = model.transform(reports.withColumn("features", _features()))
    return predictions.select(*reports.columns, estimate.alias("estimated_score"))
