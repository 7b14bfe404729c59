"""Toxicity classification by comparing how well two zstandard dictionaries compress each window of a text.

A window is *flagged* if the toxic dictionary saves at least a threshold number of bytes over the non-toxic one.
Logistic regression maps the count and density of a text's flagged windows to a probability. The threshold and the
regression are fitted on out-of-fold compression gains. Scoring reads every window of every text and needs no shuffle.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    make_valid_utf8,
    octet_length,
    row_number,
    xxhash64,
)

from bankflow.llm.batches import rechunk_batches, apply_text_udf
from bankflow.llm.columns import empty_if_null
from bankflow.llm.dictionaries import (
    Dictionaries,
    WordCodes,
    iter_novel_context_words,
    encode_words,
)

NUM_FOLDS = 4
GAIN_THRESHOLDS = (2, 4, 8)
# The densest span of this many windows is also a feature, so a toxic passage is not diluted in a long text.
WINDOWS_PER_SPAN = 48
_RIDGE = 0.02


def _extract_features(gains: Sequence[np.ndarray], min_gain: int) -> np.ndarray:
    """Return one row per text: an intercept term and log1p of the maximum and mean flagged windows per span."""
    counts = np.zeros((len(gains), 2))
    for row, text_gains in zip(counts, gains):
        flagged = np.flatnonzero(text_gains >= min_gain)
        if len(flagged):
            max_per_span = (
                np.searchsorted(flagged, flagged + WINDOWS_PER_SPAN)
                - np.arange(len(flagged))
            ).max()
            row[:] = (
                max_per_span,
                len(flagged)
                / max(len(text_gains), WINDOWS_PER_SPAN)
                * WINDOWS_PER_SPAN,
            )
    return np.column_stack([np.ones(len(gains)), np.log1p(counts)])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit a weighted logistic regression with damped Newton steps and return its log loss and coefficients."""
    coefficients = np.zeros(features.shape[1])
    for _ in range(60):
        probs = _sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (labels - probs)) - _RIDGE * coefficients
        hessian = (
            features.T * weights * probs * (1 - probs)
        ) @ features + _RIDGE * np.eye(len(coefficients))
        coefficients += 0.5 * np.linalg.solve(hessian, gradient)
    return (
        weights @ np.logaddexp(0, np.where(labels, -1, 1) * (features @ coefficients)),
        coefficients,
    )


@dataclass(frozen=True)
class ToxicityModel:
    dictionaries: Dictionaries
    min_gain: int
    coefficients: np.ndarray

    @classmethod
    def fitted(
        cls, texts: Sequence[WordCodes], is_toxic: np.ndarray, weights: np.ndarray
    ) -> "ToxicityModel":
        novel_words = list(iter_novel_context_words(texts))
        gains = [np.empty(0)] * len(texts)
        for fold in range(NUM_FOLDS):
            is_train = np.arange(len(texts)) % NUM_FOLDS != fold
            fold_dicts = Dictionaries.trained_on(
                [*compress(texts, is_train)],
                [*compress(novel_words, is_train)],
                is_toxic[is_train],
            )
            gains[fold::NUM_FOLDS] = fold_dicts.gains(texts[fold::NUM_FOLDS])
        fits = {
            gain: _fit_logistic_regression(
                _extract_features(gains, gain), is_toxic, weights
            )
            for gain in GAIN_THRESHOLDS
        }
        min_gain = min(fits, key=lambda gain: fits[gain][0])
        return cls(
            Dictionaries.trained_on(texts, novel_words, is_toxic),
            min_gain,
            fits[min_gain][1],
        )

    def _scores(self, texts: pa.Array) -> pa.Array:
        features = _extract_features(
            self.dictionaries.gains(encode_words(texts)), self.min_gain
        )
        return pa.array(_sigmoid((features * self.coefficients).sum(axis=1)))

    def score(self, text: Column | str) -> Column:
        """Return the toxicity probability, based only on the text. Null and empty texts have no flagged windows."""
        return apply_text_udf(self._scores, "double", text)


def _fit(
    batches: Iterator[pa.RecordBatch], totals: Mapping[int, int]
) -> Iterator[pa.RecordBatch]:
    """Fit a model on a sample and yield it as one row. Examples are weighted to match the class ratio in ``totals``."""
    texts, labels = [], []
    for chunk in rechunk_batches(batches):
        texts += encode_words(chunk["text"])
        labels += chunk["toxic"].to_pylist()
    weights = {
        label: totals[label] / labels.count(label) * len(labels) / sum(totals.values())
        for label in {*labels}
    }
    # Add an empty non-toxic text to every fold so the fit is defined even when there are no examples.
    model = ToxicityModel.fitted(
        texts + [np.empty(0, np.uint64)] * NUM_FOLDS,
        np.array(labels + [0] * NUM_FOLDS) == 1,
        np.array([weights[label] for label in labels] + [1.0] * NUM_FOLDS),
    )
    fields = (
        model.dictionaries.ordinary,
        model.dictionaries.toxic,
        model.min_gain,
        model.coefficients,
    )
    yield pa.record_batch(
        [[field] for field in fields], ["ordinary", "toxic", "min_gain", "coefficients"]
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 6000,
    sample_bytes: int = 16 << 20,
) -> ToxicityModel:
    """Train a model on the ``text`` of the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    A single task fits the model on a sample selected by id hash, capped per class at ``sample_rows`` ids and
    ``sample_bytes`` of untruncated text. Texts over 1/64 of that byte limit are excluded so a few cannot dominate
    the sample. Null ids and labels are ignored, and an id with both labels is treated as toxic. With no toxic
    examples, every text scores below 0.5. Other columns of either table are ignored.
    """
    doc_labels = (
        labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    totals = dict(doc_labels.groupBy("toxic").count().collect())
    hash_order = [xxhash64("doc_id"), col("doc_id")]
    non_toxic, toxic = (
        doc_labels.filter(col("toxic") == label).orderBy(*hash_order).limit(sample_rows)
        for label in (0, 1)
    )
    running_window = (
        Window.partitionBy("toxic")
        .orderBy(*hash_order, "text")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sample = (
        docs.select("doc_id", "text")
        .join(broadcast(non_toxic.union(toxic)), "doc_id")
        .withColumn("text", make_valid_utf8(empty_if_null("text")))
        .filter(octet_length("text") <= sample_bytes // 64)
        .withColumns(
            {
                "bytes": F.sum(octet_length("text")).over(running_window),
                "place": row_number().over(running_window),
            }
        )
        .filter(col("bytes") <= sample_bytes)
        .repartition(1)
        .sortWithinPartitions("toxic", "place")
    )
    fit = partial(_fit, totals=totals)
    model_df = sample.mapInArrow(
        fit, "ordinary binary, toxic binary, min_gain long, coefficients array<double>"
    )
    # Spark starts no task for an empty sample, so fall back to fitting on the driver.
    (model,) = model_df.toArrow().to_pylist() or next(fit(iter(()))).to_pylist()
    dictionaries = Dictionaries(model["ordinary"], model["toxic"])
    return ToxicityModel(
        dictionaries, model["min_gain"], np.array(model["coefficients"])
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose ``text`` scores below the threshold, with all columns. Rows are scored independently."""
    return docs.filter(model.score("text") < threshold)
