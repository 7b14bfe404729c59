"""Logistic mixing of the bit predictors' outputs, with online adaptation to each text.

Based on Mahoney, "Adaptive Weighing of Context Models for Lossless Data Compression" (2005) and its logistic
successors. A bit's logit is a weighted sum of the predictors' logits. A gate selects the weight set from the confidence
of the word and phrase contexts and the current match length. A final stage adds a bias for the code tree node. Weights
and biases are updated in mini-batches from the errors on a text's earlier bytes only, so the probabilities define a
decodable code. Each text is modeled independently.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from bankflow.llm.batches import ranges
from bankflow.llm.bit_predictors import (
    CONFIDENCE_THRESHOLDS,
    LOGIT_UNIT,
    NUM_TREE_NODES,
    PHRASE,
    NUM_PREDICTORS,
    REPEAT_LENGTHS,
    WORD,
    Block,
    ByteCode,
    Predictions,
)

NUM_GATES = (len(CONFIDENCE_THRESHOLDS) + 1) ** 2 * (len(REPEAT_LENGTHS) + 1)
# Initial and maximum mini-batch length in bytes. The length doubles up to the maximum, with one update per mini-batch.
FIRST_STRETCH, LONGEST_STRETCH = 64, 4096
# The learning rate decays with a parameter's usage count, which starts at these pseudo-counts.
WEIGHT_INERTIA, OFFSET_INERTIA = 300, 60
WEIGHT_RATE, OFFSET_RATE = 1.0, 4.0
_LOGIT_LIMIT = 14


class _MiniBatch(NamedTuple):
    """A mini-batch with one span of every text segment: per-byte ``pieces`` and ``gates``, plus per-bit arrays.

    Bytes are sorted by descending code length, and bits by their depth in the code tree. The bytes that have a bit at a
    given depth are therefore the first ``widths[depth]``, so mapping between bytes and bits only requires slicing.
    """

    pieces: np.ndarray
    gates: np.ndarray
    widths: list[int]
    nodes: np.ndarray
    signs: np.ndarray
    opinions: np.ndarray
    is_last: bool

    def per_byte(self, bit_values: np.ndarray) -> np.ndarray:
        sums = bit_values[..., : self.widths[0]].copy()
        start = self.widths[0]
        for width in self.widths[1:]:
            sums[..., :width] += bit_values[..., start : start + width]
            start += width
        return sums

    def mixed(self, weights: np.ndarray) -> np.ndarray:
        logits = np.empty(len(self.signs), np.float32)
        start = 0
        for width in self.widths:
            bit_slice = slice(start, start + width)
            np.einsum(
                "ij,ij->j",
                weights[:, :width],
                self.opinions[:, bit_slice],
                out=logits[bit_slice],
            )
            start += width
        return logits

    def chances(self, logits: np.ndarray) -> np.ndarray:
        """Return the predicted probability of each observed bit, overwriting ``logits`` in place."""
        logits *= self.signs
        odds = np.exp(logits.clip(-_LOGIT_LIMIT, _LOGIT_LIMIT, out=logits), out=logits)
        return np.divide(odds, odds + 1, out=odds)


def _expand_to_bits(byte_values: np.ndarray, widths: list[int]) -> np.ndarray:
    return np.concatenate([byte_values[..., :width] for width in widths], axis=-1)


def _gather_logits(
    predictions: Predictions,
    heads: list[np.ndarray],
    positions: np.ndarray,
    widths: list[int],
) -> np.ndarray:
    """Gather each predictor's per-bit logits for the bytes at ``positions``. ``heads`` covers the first seven bits."""
    head_widths, tail_widths = widths[:7], widths[7:]
    logits = np.empty((NUM_PREDICTORS, sum(widths)), np.float32)
    if tail_widths:
        depths = np.repeat(np.arange(len(head_widths), len(widths)) + 1, tail_widths)
        logits[:, sum(head_widths) :] = predictions.values.take(
            _expand_to_bits(
                predictions.slots.take(positions[: tail_widths[0]], 1), tail_widths
            )
            + depths
        )
    for row, head in zip(logits, heads):
        head_logits = head.take(positions, mode="clip").view(np.int8).reshape(-1, 8)
        np.concatenate(
            [head_logits[:width, depth] for depth, width in enumerate(head_widths, 1)],
            out=row[: sum(head_widths)],
        )
        row *= LOGIT_UNIT
    return logits


@dataclass(frozen=True)
class BitMixer:
    code: ByteCode
    weights: np.ndarray

    @classmethod
    def even(cls, code: ByteCode) -> "BitMixer":
        return cls(
            code, np.full((NUM_GATES, NUM_PREDICTORS), 1 / NUM_PREDICTORS, np.float32)
        )

    def _stretches(
        self, block: Block, predictions: Predictions
    ) -> Iterator[_MiniBatch]:
        """Yield mini-batches. Sorting by rank groups equal bytes, so their code steps can be repeated from a table."""
        heads = [predictions.heads(predictor) for predictor in range(NUM_PREDICTORS)]
        word_conf, phrase_conf = (
            heads[predictor].astype(np.uint8) for predictor in (WORD, PHRASE)
        )
        gates = (word_conf * (len(CONFIDENCE_THRESHOLDS) + 1) + phrase_conf) * (
            len(REPEAT_LENGTHS) + 1
        ) + block.repeat
        sorted_symbols = np.argsort(-self.code.lengths, kind="stable")
        ranks = np.argsort(sorted_symbols).astype(np.uint8).take(block.symbols)
        depth_mask = (
            np.arange(self.code.lengths.max())[:, None]
            < self.code.lengths[sorted_symbols]
        )
        steps = self.code.steps[sorted_symbols].T[depth_mask]
        step_ranks = depth_mask.nonzero()[1]
        step_nodes = steps >> 1
        step_signs = (2 * (steps & 1) - 1).astype(np.float32)
        starts = np.cumsum(block.sizes) - block.sizes
        offset = 0
        while offset < block.sizes[0]:
            length = min(max(offset, FIRST_STRETCH), LONGEST_STRETCH)
            counts = np.minimum(block.sizes[block.sizes > offset] - offset, length)
            positions = ranges(starts[: len(counts)] + offset, counts)
            order = np.argsort(batch_ranks := ranks.take(positions), kind="stable")
            positions = positions.take(order)
            segment_ids = np.repeat(np.arange(len(counts)), counts).take(order)
            rank_counts = np.bincount(batch_ranks, minlength=len(sorted_symbols))
            widths = list(filter(None, (depth_mask @ rank_counts).tolist()))
            nodes, signs = (
                np.repeat(step_values, rank_counts[step_ranks])
                for step_values in (step_nodes, step_signs)
            )
            logits = _gather_logits(predictions, heads, positions, widths)
            offset += length
            yield _MiniBatch(
                segment_ids,
                gates.take(positions),
                widths,
                nodes,
                signs,
                logits,
                offset >= block.sizes[0],
            )

    def information(self, block: Block, predictions: Predictions) -> np.ndarray:
        """Return each segment's code length in bits. Segments are sorted longest first, so active ones form a prefix."""
        segment_count = len(block.sizes)
        weights = np.tile(self.weights.T, segment_count)
        weight_counts = np.full(segment_count * NUM_GATES, WEIGHT_INERTIA)
        biases = np.zeros(segment_count * NUM_TREE_NODES, np.float32)
        bias_counts = np.full(segment_count * NUM_TREE_NODES, OFFSET_INERTIA)
        bits = np.zeros(segment_count)
        for batch in self._stretches(block, predictions):
            weight_indices = batch.pieces * NUM_GATES + batch.gates
            bias_indices = _expand_to_bits(batch.pieces * NUM_TREE_NODES, batch.widths)
            bias_indices += batch.nodes
            logits = batch.mixed(weights.take(weight_indices, axis=1, mode="wrap"))
            logits += biases.take(bias_indices, mode="wrap")
            probs = batch.chances(logits)
            bits -= np.bincount(
                batch.pieces, batch.per_byte(np.log(probs)), segment_count
            ) / np.log(2)
            if batch.is_last:
                break
            errors = np.subtract(1, probs, out=probs)
            errors *= batch.signs
            gradients = batch.per_byte(
                np.multiply(batch.opinions, errors, out=batch.opinions)
            )
            _apply_gradient_step(
                weights, weight_counts, weight_indices, gradients, WEIGHT_RATE
            )
            _apply_gradient_step(
                biases[None], bias_counts, bias_indices, errors[None], OFFSET_RATE
            )
        return bits

    def derivatives(self, block: Block, predictions: Predictions) -> np.ndarray:
        """Return each gate's log-likelihood gradient at its initial weights, followed by the negative Hessian's rows."""
        totals = np.zeros((NUM_GATES, 1 + NUM_PREDICTORS, NUM_PREDICTORS))
        for batch in self._stretches(block, predictions):
            probs = batch.chances(batch.mixed(self.weights.T.take(batch.gates, axis=1)))
            for row, factor in enumerate(
                np.vstack([batch.signs, batch.opinions * probs]) * (1 - probs)
            ):
                for column, sums in enumerate(batch.per_byte(batch.opinions * factor)):
                    totals[:, row, column] += np.bincount(batch.gates, sums, NUM_GATES)
        return totals


def _apply_gradient_step(
    parameters: np.ndarray,
    usage_counts: np.ndarray,
    indices: np.ndarray,
    gradients: np.ndarray,
    learning_rate: float,
) -> None:
    """Apply an in-place gradient step to each row of parameters, scaled inversely by each parameter's usage count."""
    usage_counts += np.bincount(indices, minlength=len(usage_counts))
    # Avoid zeros_like: np.add.at takes a much slower path with the dtype of an unpickled array.
    gradient_sums = np.zeros(parameters.shape, np.float32)
    for row, gradient in zip(gradient_sums, gradients):
        np.add.at(row, indices, gradient)
    parameters += gradient_sums * (learning_rate / usage_counts.astype(np.float32))
