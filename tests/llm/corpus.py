"""Helpers for building small test corpora of synthetic text."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

_SYLLABLES = "ka lo mi ne su ta ri vo ze pa dé ün ch ing er".split()
# Column names that could collide with the operators' intermediate and output columns.
CLASHING_COLUMNS = "row row_id hash content size score place count a b group queue words host _range _piece odd.name".split()


def prose(chance: Random, words: int) -> str:
    return " ".join(
        "".join(chance.choices(_SYLLABLES, k=chance.randint(1, 3)))
        for _ in range(words)
    )


def replace_random_words(chance: Random, text: str, num_replacements: int) -> str:
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    words = text.split()
    for index in chance.sample(range(len(words)), num_replacements):
        words[index] = prose(chance, 1) + "x"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_df(spark, rows, "doc_id long, text string").coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CLASHING_COLUMNS))


def collect_by_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}
