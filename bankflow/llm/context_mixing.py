"""A byte-level language model based on online logistic context mixing, trained and applied as Spark jobs.

Training counts every byte of the corpus under several contexts (``bit_predictors``). The counts are kept in a table
that scales with the corpus (``context_counts``), and scoring (``bit_mixer``) joins the texts with it. One text in 32 is
held out to tune the mixer's initial weights, which must reflect how reliable the counts are on unseen text. The holdout
is counted afterwards, so the final counts, like the byte-to-bit encoding, cover every text.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode, xxhash64
from pyspark.sql.types import StructType

from bankflow.llm.batches import rechunk_batches
from bankflow.llm.bit_mixer import NUM_GATES, BitMixer
from bankflow.llm.bit_predictors import (
    NUM_PREDICTORS,
    ByteCode,
    to_byte_streams,
    get_predictor_ids,
)
from bankflow.llm.columns import empty_if_null
from bankflow.llm.context_counts import (
    WORK_UNIT_BYTES,
    ContextCounts,
    BlockPredictions,
    Lots,
    iter_shard_counts,
)
from bankflow.llm.steps import checkpoint

TUNING_SAMPLE_DIVISOR = 32
TUNING_STEPS = 3
# L2 regularization strength. Pulls the weights of rarely used gates toward a uniform mix.
_RIDGE = 3.0
_TERMS_SCHEMA = "terms array<long>"


def _sum_terms(df: DataFrame, *shape: int) -> np.ndarray:
    """Sum the ``terms`` arrays element-wise across all rows."""
    total = np.zeros(shape, np.int64)
    for index, value in (
        df.select(posexplode("terms")).groupBy("pos").sum("col").collect()
    ):
        total.flat[index] = value
    return total


def _count_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(256, np.int64)
    for chunk in rechunk_batches(batches):
        counts += np.bincount(
            np.frombuffer(b"".join(to_byte_streams(chunk["text"])), np.uint8),
            minlength=len(counts),
        )
    yield pa.record_batch({"terms": [counts]})


def _count_bytes_from_events(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute byte frequencies from a counts table, where each text byte is one event of the first predictor."""
    counts = np.zeros(256, np.int64)
    for events, event_counts in iter_shard_counts(batches):
        is_first_predictor = get_predictor_ids(events) == 0
        np.add.at(
            counts,
            events[is_first_predictor].astype(np.uint8),
            event_counts[is_first_predictor],
        )
    yield pa.record_batch({"terms": [counts]})


def _tune_mixer(mixer: BitMixer, work_units: Lots) -> BitMixer:
    """Apply one Newton step to every gate's initial weights. Derivatives are summed in fixed point (thousandths)."""

    def compute_derivatives(_: pa.Table, informed: BlockPredictions) -> pa.Table:
        totals = sum(
            mixer.derivatives(block, predictions) for block, predictions in informed
        )
        return pa.table({"terms": [np.rint(1000 * totals).astype(np.int64).ravel()]})

    totals = (
        _sum_terms(
            work_units.apply(compute_derivatives, _TERMS_SCHEMA),
            NUM_GATES,
            1 + NUM_PREDICTORS,
            NUM_PREDICTORS,
        )
        / 1000
    )
    gradients = totals[:, 0] - _RIDGE * (mixer.weights - 1 / NUM_PREDICTORS)
    steps = np.linalg.solve(
        totals[:, 1:] + _RIDGE * np.eye(NUM_PREDICTORS), gradients[..., None]
    )[..., 0]
    damped_steps = steps / np.maximum(2 * np.abs(steps).max(axis=1, keepdims=True), 1)
    return replace(mixer, weights=(mixer.weights + damped_steps).astype(np.float32))


def _score_work_unit(
    mixer: BitMixer, lot: pa.Table, informed: BlockPredictions
) -> pa.Table:
    bits = np.zeros(len(lot))
    sizes = np.zeros(len(lot))
    for block, predictions in informed:
        np.add.at(bits, block.texts, mixer.information(block, predictions))
        np.add.at(sizes, block.texts, block.sizes)
    return pa.table(
        {
            "row": lot["row"],
            "score": -bits * math.log10(2),
            "bits_per_byte": bits / sizes,
        }
    )


@dataclass(frozen=True)
class ContextMixingModel:
    mixer: BitMixer
    counts: ContextCounts

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (the log10 probability of the words in ``text`` plus its end marker) and ``bits_per_byte``.

        Null or empty text is scored as just the end marker. Rows are scored independently, so identical texts get
        identical scores regardless of other columns. Existing columns with the same names as the outputs are replaced.
        """
        work_units = self.counts.look_up(
            docs, self.mixer.code, "score", "bits_per_byte"
        )
        schema = (
            StructType([work_units.rows.schema["row"]])
            .add("score", "double")
            .add("bits_per_byte", "double")
        )
        return work_units.apply(partial(_score_work_unit, self.mixer), schema).select(
            "row.*", "score", "bits_per_byte"
        )


def train_language_model(
    docs: DataFrame, lot_bytes: int = WORK_UNIT_BYTES
) -> ContextMixingModel:
    """Train on the ``text`` of all rows, including duplicates. With empty input, every bit has probability 0.5.

    ``lot_bytes`` is the approximate amount of text a task processes at a time. It does not limit the model size.
    """
    texts = docs.select(empty_if_null("text").alias("text"))
    is_holdout = xxhash64("text") % TUNING_SAMPLE_DIVISOR == 0
    holdout_df = checkpoint(texts.filter(is_holdout), "tuning")
    counts = ContextCounts.of(texts.filter(~is_holdout), lot_bytes)
    byte_counts = counts.table.mapInArrow(
        _count_bytes_from_events, _TERMS_SCHEMA
    ).union(holdout_df.mapInArrow(_count_bytes, _TERMS_SCHEMA))
    code = ByteCode.for_counts(_sum_terms(byte_counts, 256))
    mixer = BitMixer.even(code)
    work_units = counts.look_up(holdout_df, code).answered()
    for _ in range(TUNING_STEPS):
        mixer = _tune_mixer(mixer, work_units)
    model = ContextMixingModel(mixer, counts.including(holdout_df))
    counts.discard()
    return model
