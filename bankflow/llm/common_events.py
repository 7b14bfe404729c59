"""A bounded cache of predictions for the most common events, available to every task.

The cache only saves lookups. A hit requires an exact match on the event, and misses fall back to the full counts, so
scores do not depend on what is cached.
"""

from typing import NamedTuple

import numpy as np

from bankflow.llm.batches import GOLDEN_RATIO_MULTIPLIER, ranges
from bankflow.llm.bit_predictors import (
    REPEAT,
    NUM_REPEAT_CASES,
    ByteCode,
    get_prediction_sizes,
    compute_predictions,
    get_predictor_ids,
    repeat_events,
    sort_events,
)

_COPY_BATCH_SIZE = 1 << 14


def find_most_common_indices(
    events: np.ndarray, counts: np.ndarray, limit: int
) -> np.ndarray:
    """Return the indices of the ``limit`` most frequent events and of all repeat predictor events, which are few."""
    is_common = get_predictor_ids(events) == REPEAT
    is_common[np.argpartition(-counts, min(limit, len(counts) - 1))[:limit]] = True
    return np.flatnonzero(is_common)


def gather_slices(
    values: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Concatenate the given slices of ``values``. A slice that runs past the end is padded with the last value."""
    batches = (
        np.array_split(arr, len(starts) // _COPY_BATCH_SIZE + 1)
        for arr in (starts, sizes)
    )
    return np.concatenate(
        [values.take(indices, mode="clip") for indices in map(ranges, *batches)]
    )


def _split_bucket_and_tag(
    events: np.ndarray, num_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each event into a ``num_bits``-bit bucket and a tag whose low ``num_bits`` bits are zero.

    Together, the bucket and tag uniquely identify the event.
    """
    tags = events * GOLDEN_RATIO_MULTIPLIER
    buckets = tags >> 64 - num_bits
    tags <<= num_bits
    return buckets.view(np.int64), tags


class CommonEvents(NamedTuple):
    """Hash table that maps events to the offsets of their cached predictions in ``values``.

    Each bucket keeps its most frequent event. Its element of ``entries`` packs that event's tag with its offset, in
    eight-byte words, so one read fetches both. Offset 0 is reserved to mark an empty bucket.
    ``repeat_slots`` holds the offset for every repeat predictor case, including unseen ones.
    """

    entries: np.ndarray
    repeat_slots: np.ndarray
    values: np.ndarray

    @classmethod
    def of(
        cls, events: np.ndarray, counts: np.ndarray, values: np.ndarray, code: ByteCode
    ) -> "CommonEvents":
        """Build the cache from all shards' ``find_most_common_indices`` events, their counts and their predictions."""
        repeats = repeat_events(np.arange(NUM_REPEAT_CASES))
        is_repeat = get_predictor_ids(events) == REPEAT
        seen_repeats, indices = sort_events(events[is_repeat])
        values = np.concatenate(
            [
                values,
                compute_predictions(
                    repeats, seen_repeats, counts[is_repeat][indices], code
                ),
            ]
        )
        sizes = get_prediction_sizes(np.concatenate([events, repeats]), code)
        non_repeats = np.flatnonzero(~is_repeat)[np.argsort(counts[~is_repeat])]
        order = np.append(non_repeats, np.arange(len(events), len(sizes)))
        num_words = (sizes[order] + 7) // 8
        values = np.pad(
            gather_slices(values, (np.cumsum(sizes) - sizes)[order], 8 * num_words),
            (8, 0),
        )
        starts, repeat_starts = np.split(
            (np.cumsum(num_words) - num_words + 1).astype(np.uint32), [len(non_repeats)]
        )
        num_bits = int(repeat_starts[0]).bit_length()
        entries, (buckets, tags) = np.zeros(
            1 << num_bits, np.uint64
        ), _split_bucket_and_tag(events[non_repeats], num_bits)
        entries[buckets] = tags | starts
        return cls(entries, 8 * repeat_starts, values)

    def find(self, events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each event's offset into ``values`` and the indices of cache misses, whose offsets are undefined."""
        starts = np.empty(len(events), np.uint32)
        is_missing = np.empty(len(events), bool)
        for batch_start in range(0, len(events), _COPY_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _COPY_BATCH_SIZE)
            buckets, probes = _split_bucket_and_tag(
                events[batch], len(self.entries).bit_length() - 1
            )
            probes ^= self.entries.take(buckets, mode="clip")
            starts[batch] = probes
            # Subtracting one wraps an empty bucket's zero around, so it fails the same range check as a tag mismatch.
            probes -= 1
            np.greater_equal(probes, len(self.entries) - 1, out=is_missing[batch])
        starts <<= 3
        return starts, np.flatnonzero(is_missing)
