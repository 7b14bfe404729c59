"""Exact corpus word counts and the unigram model built from them, used as a language model baseline."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    log10,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    size,
    zeroifnull,
)

from bankflow.llm.batches import (
    rechunk_batches,
    build_list_array,
    apply_text_udf,
    split_words,
)
from bankflow.llm.columns import empty_if_null, pack_row
from bankflow.llm.steps import checkpoint
from bankflow.operators.skew import lookup_join

SMOOTHING = 0.1
_CHUNK_BYTES = 8 << 20
_LOOKUP_RESULT_TYPE = "struct<words:long,log_sum:double,rare:array<string>>"
_RESULT_COLUMNS = ("n_tokens", "n_known", "train_tokens", "base_score")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in rechunk_batches(batches, _CHUNK_BYTES):
        words, _ = split_words(chunk["text"])
        yield pa.record_batch(words.value_counts().flatten(), ["word", "count"])


def _look_up_word_counts(common: pa.Table, texts: pa.Array) -> pa.StructArray:
    """Return each text's word count, the sum of smoothed log counts of its common words, and its remaining words."""
    words, counts = split_words(texts)
    vocab_indices = pc.index_in(words, common["word"]).fill_null(-1).to_numpy()
    log_counts = np.append(np.log10(common["count"].to_numpy() + SMOOTHING), 0)
    text_indices = np.repeat(np.arange(len(texts)), counts)
    log_sums = np.bincount(text_indices, log_counts[vocab_indices], len(texts)).astype(
        float
    )
    rare_words = build_list_array(
        words.filter(vocab_indices < 0),
        np.bincount(text_indices[vocab_indices < 0], minlength=len(texts)),
    )
    return pa.StructArray.from_arrays(
        [counts, log_sums, rare_words], ["words", "log_sum", "rare"]
    )


class UnigramModel:
    """Token frequencies of a training corpus. Tokens are ASCII-lowercased words plus one end-of-text token per text.

    The vocabulary remains a DataFrame. Only its ``common_words`` most frequent words of at most 64 bytes are sent to
    the tasks. All other words are looked up with a join, so the result does not depend on ``common_words``.
    """

    def __init__(self, train_df: DataFrame, common_words: int = 1 << 18):
        texts = train_df.select(make_valid_utf8(empty_if_null("text")).alias("text"))
        partial_counts = texts.mapInArrow(_count_words, "word string, count long")
        self.vocabulary = checkpoint(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
            "vocabulary",
        )
        vocab_size, total_words = self.vocabulary.select(
            count("*"), zeroifnull(F.sum("count"))
        ).first()
        self.texts = train_df.count()
        self.tokens = total_words + self.texts
        self._log_total = math.log10(
            self.tokens + SMOOTHING * (vocab_size + (self.texts > 0) + 1)
        )
        short_words = self.vocabulary.filter(octet_length("word") <= 64)
        self._common = (
            short_words.orderBy(desc("count"), "word")
            .limit(common_words)
            .toArrow()
            .combine_chunks()
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Replace each row's ``text`` with ``base_score``, the log10 probability of its tokens.

        Also adds ``n_tokens``, ``n_known`` (tokens seen in training) and ``train_tokens``. Counts use additive
        smoothing of 0.1, with one shared entry for all out-of-vocabulary words. A null or empty text has only the
        end-of-text token. Rows are scored independently, regardless of id. Existing result columns are overwritten.
        """
        lookup_result = apply_text_udf(
            partial(_look_up_word_counts, self._common),
            _LOOKUP_RESULT_TYPE,
            "text",
            _CHUNK_BYTES,
        ).alias("found")
        with_counts = docs.select(
            pack_row(docs, "text", *_RESULT_COLUMNS), lookup_result
        )
        indexed_df = checkpoint(
            with_counts.select(
                "row", "found.*", monotonically_increasing_id().alias("row_id")
            ),
            "words",
        )
        rare_sums = (
            lookup_join(
                indexed_df.select("row_id", explode("rare").alias("word")),
                self.vocabulary,
                "word",
            )
            .groupBy("row_id")
            .agg(
                count("*").alias("rare_known"),
                F.sum(log10(col("count") + SMOOTHING)).alias("rare_sum"),
            )
        )
        n_unknown = col("rare_words") - zeroifnull("rare_known")
        n_tokens = col("words") + 1
        log_sum = (
            col("log_sum") + zeroifnull("rare_sum") + n_unknown * math.log10(SMOOTHING)
        )
        return (
            indexed_df.withColumn("rare_words", size("rare"))
            .join(rare_sums, "row_id", "left")
            .select(
                "row.*",
                n_tokens.alias("n_tokens"),
                (n_tokens - n_unknown - int(self.texts == 0)).alias("n_known"),
                lit(self.tokens).cast("long").alias("train_tokens"),
                (
                    log_sum
                    + math.log10(self.texts + SMOOTHING)
                    - n_tokens * self._log_total
                ).alias("base_score"),
            )
        )
