"""A scorecard for the bank's fraud flag: logistic regression on features available at transaction time."""

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_set,
    count,
    count_if,
    exp,
    floor,
    hour,
    lit,
    pmod,
    rint,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import DoubleType

from bankflow.entities import STRING, LONG, build_schema
from bankflow.functions.keys import category_key
from bankflow.functions.literals import create_literal_df, map_lookup
from bankflow.functions.measures import log_amount
from bankflow.operators.skew import lookup_join
from bankflow.sources.scratch import materialize

# Hash buckets per categorical feature. Feature hashing bounds the model size regardless of cardinality.
NUM_HASH_BUCKETS = 256
# Ridge penalty strength. It stabilises the weights of rare values, and its effect shrinks as the data grows.
PRIOR_WEIGHT = 4.0
TYPICAL_LOG_AMOUNT = 5.0
HOURS_PER_DAYPART = 6

NUMERIC_FEATURES = ("log_amount", "no_amount", "abroad")
CATEGORICAL_FEATURES = ("daypart", "channel", "transaction_type", "merchant_category")

_WEIGHTS_SCHEMA = build_schema(trait=STRING, value=STRING, weight=DoubleType())
_HOME_COUNTRIES_SCHEMA = build_schema(home_currency=STRING, home_country=STRING)

Term = tuple[str, str | None]
_INTERCEPT: Term = ("base", None)


@dataclass(frozen=True)
class FraudModel:
    """A linear model of flag log-odds, with one weight per numeric feature and one per categorical hash bucket.

    A payment is abroad if it is made outside the country where its currency is used most often. ``homes`` maps each
    currency to that country. Scoring needs one lookup join on ``homes``; the rest is row-level arithmetic.
    """

    weights: dict[Term, float]
    homes: DataFrame

    @classmethod
    def fit(cls, transactions: DataFrame) -> "FraudModel":
        """Train on all labelled rows. One pass counts each feature combination; the fit iterates over the counts."""
        feature_counts = materialize(
            transactions.filter("is_flagged IS NOT NULL")
            .groupBy(
                *(feature.alias(name) for name, feature in _feature_columns().items())
            )
            .agg(count("*").alias("rows"), count_if("is_flagged").alias("flags")),
            "fraud-cells",
        )
        n_rows, n_flagged = (
            total or 0
            for total in feature_counts.agg(F.sum("rows"), F.sum("flags")).first()
        )
        home_countries = _infer_home_countries(feature_counts)
        buckets = feature_counts.select(
            *(collect_set(name) for name in CATEGORICAL_FEATURES)
        ).first()
        terms = [(name, None) for name in NUMERIC_FEATURES]
        terms += [
            (name, bucket)
            for name, seen_buckets in zip(CATEGORICAL_FEATURES, buckets)
            for bucket in sorted(seen_buckets)
        ]
        # Spark scales the penalty by the Fisher information of the labels, so divide it out here.
        fisher_info = (n_flagged + 1) * (n_rows - n_flagged + 1) / (n_rows + 2)
        regression = GeneralizedLinearRegression(
            family="binomial",
            weightCol="rows",
            regParam=PRIOR_WEIGHT / fisher_info,
            tol=1e-3,
        )
        model = regression.fit(
            _build_training_examples(feature_counts, terms, home_countries)
        )
        return cls(
            {
                _INTERCEPT: model.intercept,
                **dict(zip(terms, map(float, model.coefficients))),
            },
            home_countries,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FraudModel":
        weights = (
            spark.read.schema(_WEIGHTS_SCHEMA).parquet(f"{path}/weights").collect()
        )
        home_countries = spark.read.schema(_HOME_COUNTRIES_SCHEMA).parquet(
            f"{path}/homes"
        )
        return cls(
            {(feature, value): weight for feature, value, weight in weights},
            home_countries,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as two Parquet tables. An existing model is never overwritten."""
        weights = [
            {"trait": term[0], "value": term[1], "weight": weight}
            for term, weight in self.weights.items()
        ]
        create_literal_df(spark, weights, _WEIGHTS_SCHEMA).write.parquet(
            f"{path}/weights"
        )
        self.homes.write.parquet(f"{path}/homes")

    def score(self, transactions: DataFrame) -> DataFrame:
        """Add ``flag_probability`` to every row, including rows with missing values. ``is_flagged`` is not used."""
        features = _feature_columns()
        features["abroad"] = _abroad_indicator(features["location_country"])
        log_odds = lit(self.weights[_INTERCEPT])
        for name in NUMERIC_FEATURES:
            log_odds += features[name] * self.weights[name, None]
        for name in CATEGORICAL_FEATURES:
            bucket_weights = {
                value: weight
                for (feature, value), weight in self.weights.items()
                if feature == name
            }
            log_odds += coalesce(
                map_lookup(features[name], bucket_weights, "double"), lit(0.0)
            )
        with_join_key = transactions.withColumn("home_currency", features["currency"])
        with_home_country = lookup_join(
            with_join_key, self.homes, "home_currency", "left"
        )
        return with_home_country.select(
            *transactions.columns, (1 / (1 + exp(-log_odds))).alias("flag_probability")
        )


def _feature_columns() -> dict[str, Column]:
    log_amt = log_amount(F.col("amount"))
    daypart = floor(hour("transaction_date") / HOURS_PER_DAYPART)
    categoricals = {
        "daypart": daypart,
        **{name: category_key(F.col(name)) for name in CATEGORICAL_FEATURES[1:]},
    }
    return {
        "log_amount": coalesce(
            rint((log_amt - TYPICAL_LOG_AMOUNT) * 10) / 10, lit(0.0)
        ),
        "no_amount": log_amt.isNull().cast("double"),
        **{
            name: pmod(xxhash64(col), lit(NUM_HASH_BUCKETS)).cast("string")
            for name, col in categoricals.items()
        },
        **{
            name: category_key(F.col(name)) for name in ("currency", "location_country")
        },
    }


def _abroad_indicator(country: Column) -> Column:
    return when(country != F.col("home_country"), 1.0).otherwise(0.0)


def _infer_home_countries(feature_counts: DataFrame) -> DataFrame:
    country_counts = (
        feature_counts.groupBy("currency", "location_country")
        .agg(F.sum("rows").alias("rows"))
        .dropna()
    )
    home_countries = country_counts.groupBy("currency").agg(
        F.max(struct("rows", "location_country")).location_country
    )
    return materialize(
        home_countries.toDF(*_HOME_COUNTRIES_SCHEMA.names), "currency-homes"
    )


def _build_training_examples(
    feature_counts: DataFrame, terms: list[Term], home_countries: DataFrame
) -> DataFrame:
    """Build one weighted example per feature combination, plus a neutral one so the fit works if a class is absent."""
    neutral_example = create_literal_df(
        feature_counts.sparkSession,
        [{"rows": 2, "flags": 1}],
        build_schema(rows=LONG, flags=LONG),
    )
    examples = (
        lookup_join(
            feature_counts.withColumnRenamed("currency", "home_currency"),
            home_countries,
            "home_currency",
            "left",
        )
        .withColumn("abroad", _abroad_indicator(F.col("location_country")))
        .unionByName(neutral_example, allowMissingColumns=True)
        .groupBy(*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)
        .agg(
            F.sum("rows").alias("rows"), (F.sum("flags") / F.sum("rows")).alias("label")
        )
    )
    features = (
        F.col(name) if value is None else F.col(name) == value for name, value in terms
    )
    vector = array_to_vector(
        array(*(zeroifnull(feature.cast("double")) for feature in features))
    )
    return materialize(examples, "fraud-examples").select(
        "rows", "label", vector.alias("features")
    )
