"""Settings and helpers shared by the predefined queries and the corpus pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession

from bankflow.llm.columns import is_held_out
from bankflow.llm.fair_mixing import Mixture, assign_cyclic_weights, mix_sources
from bankflow.llm.toxicity import ToxicityModel, train_toxicity_model

# One in N documents is held out of training so that each model can be evaluated.
LANGUAGE_FOLDS, TOXICITY_FOLDS = 10, 5
# Source weights (assigned round-robin), mix size relative to the corpus, and maximum number of epochs per document.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET_RATIO = 1.5
MAX_EPOCHS = 2


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def build_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    labels = read_table(spark, folder, "labels").filter(~is_held_out(TOXICITY_FOLDS))
    return train_toxicity_model(read_table(spark, folder, "documents"), labels)


def build_training_mix(docs: DataFrame, size: Column | None = None) -> Mixture:
    weights = assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    return mix_sources(
        docs, weights, budget_share=MIX_BUDGET_RATIO, max_epochs=MAX_EPOCHS, size=size
    )
