"""Build a training mix from raw documents: toxicity filtering, deduplication, decontamination and source mixing.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage takes the Spark session, the previous stage's output and the corpus directory. All but the last only filter
rows, preserving their values and any extra columns. Every stage accepts an empty DataFrame.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from bankflow.llm.columns import lower_ascii
from bankflow.llm.decontamination import drop_contaminated
from bankflow.llm.exact_dedup import DedupRule, drop_exact_duplicates
from bankflow.llm.jaccard_join import drop_near_duplicates
from bankflow.llm.recipe import read_table, build_toxicity_model, build_training_mix
from bankflow.llm.steps import checkpoint
from bankflow.llm.toxicity import drop_toxic
from bankflow.session import build_session
from bankflow.sources.scratch import clear_scratch


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled data in ``sf_dir``. Null and empty texts are kept."""
    return drop_toxic(docs, build_toxicity_model(spark, sf_dir))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the smallest id. Null is treated as empty."""
    return drop_exact_duplicates(docs, DedupRule(lower_ascii))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the smallest id in each cluster. Rows with no words or a null id are kept."""
    return drop_near_duplicates(docs)


def without_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document occurrence in the training mix, with its ``epoch`` and ``position``.

    Documents with no words are dropped.
    """
    return build_training_mix(docs).stream()


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("decontamination", without_leaks),
    ("mixing", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each stage's output to scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint(stage(spark, docs, sf_dir), name)
    return docs


def main(corpus_dir: str, output_dir: str) -> None:
    spark = build_session()
    try:
        run(spark, corpus_dir).orderBy("position").write.parquet(output_dir)
    finally:
        clear_scratch(spark)


if __name__ == "__main__":
    main(*sys.argv[1:])
