"""Queries that run the text operators on a corpus folder with production settings.

The folder contains the Parquet tables ``documents``, ``labels``, ``benchmark``, ``pages`` and ``conversations``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, get, length, sha2, size, zeroifnull

from bankflow.llm.columns import is_held_out, lower_ascii, empty_if_null, word_count
from bankflow.llm.context_mixing import train_language_model
from bankflow.llm.decontamination import with_leaks
from bankflow.llm.exact_dedup import DedupRule, find_exact_duplicates
from bankflow.llm.jaccard_join import JaccardJoin
from bankflow.llm.licenses import with_licenses
from bankflow.llm.main_text import extract_main_text
from bankflow.llm.recipe import (
    LANGUAGE_FOLDS,
    TOXICITY_FOLDS,
    read_table,
    build_toxicity_model,
    build_training_mix,
)
from bankflow.llm.suffix_dedup import remove_repeated_substrings
from bankflow.llm.word_counts import UnigramModel


def _read_documents_with_holdout(
    spark: SparkSession, folder: str, num_folds: int
) -> DataFrame:
    return read_table(spark, folder, "documents").select(
        "doc_id", is_held_out(num_folds).alias("held_out"), "text"
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with context-mixing and unigram language models, both trained without the 10% holdout."""
    docs = _read_documents_with_holdout(spark, folder, LANGUAGE_FOLDS)
    train_docs = docs.filter("NOT held_out")
    scored = UnigramModel(train_docs).score(
        train_language_model(train_docs).score(docs)
    )
    count_cols = "n_tokens", "n_known", "train_tokens"
    return scored.select(
        "doc_id", "held_out", *count_cols, "base_score", "score", "bits_per_byte"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return how many words each document contributes to the training mix, with its source's size and target."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "source", word_count("text").alias("size")
    )
    return (
        build_training_mix(docs, col("size"))
        .usage()
        .select("doc_id", "size", "source_size", "target", "taken")
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license notices, plus the license and coverage of the highest-coverage notice.

    Ties go to the first notice.
    """
    scanned = with_licenses(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    coverage = array_max("licenses.coverage")
    best = get(F.filter("licenses", lambda notice: notice.coverage == coverage), 0)
    return scanned.select(
        "doc_id",
        best.license.alias("license"),
        zeroifnull(coverage).alias("coverage"),
        "licenses",
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, folder, "pages")).withColumn(
        "n_chars", length("text").cast("long")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained without the labels of the 20% holdout."""
    score = build_toxicity_model(spark, folder).score("text").alias("score")
    scored = _read_documents_with_holdout(spark, folder, TOXICITY_FOLDS).select(
        "doc_id", "held_out", score
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Group near duplicates into connected components, using a Jaccard threshold of 0.8 on five-word shingles."""
    return JaccardJoin(read_table(spark, folder, "documents")).components()


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark the largest id (the latest copy) in each group as kept."""
    digest = sha2(lower_ascii(empty_if_null("text")), 256).alias("text_sha256")
    docs = read_table(spark, folder, "documents").select("doc_id", "text", digest)
    groups = find_exact_duplicates(docs, DedupRule(lower_ascii, keep_largest_id=True))
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag contaminated documents and list the matching benchmark items with their positions."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    docs_with_leaks = with_leaks(docs, read_table(spark, folder, "benchmark"))
    return docs_with_leaks.select(
        "doc_id", (size("leaks") > 0).alias("contaminated"), "leaks"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document lies in repeated substrings of at least 400 bytes, with a digest of the rest."""
    return remove_repeated_substrings(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
