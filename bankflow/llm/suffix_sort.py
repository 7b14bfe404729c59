"""Find repeated windows by sorting one bucket of suffixes and comparing adjacent entries.

A window is a substring with a fixed byte length. A suffix represents the windows that start between ``near`` and
``far`` bytes before it, where ``far`` is less than the current *stride*. Suffixes are selected by content, so equal
windows select the same offset. All windows of a suffix contain its *core*, its first ``window - stride + 1`` bytes.

Sorting groups suffixes with equal cores into a *run*. Comparing adjacent suffixes usually confirms that all windows in
a run are repeated. Otherwise, each suffix in the run is split into suffixes of a smaller stride, which are sorted
recursively. At a stride of 1, a suffix, its window and its core are identical, so the comparison is always conclusive.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from bankflow.llm.batches import ranges, slice_by_size

FAN_OUT = 16
# Batch size for sorting suffixes of a smaller stride.
_SORT_LIMIT = 1 << 15


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort a matrix's rows, using three-way radix quicksort (Bentley and Sedgewick, 1997).

    Each partition is split on one column into rows less than, equal to and greater than a pivot, and only the equal
    rows advance to the next column. Each step is vectorized across all partitions.
    """
    order = np.arange(len(keys))
    rng = np.random.default_rng(0)
    starts = np.array([0])
    sizes = np.array([len(keys)])
    columns = np.array([0])
    while (unsorted := (sizes > 1) & (columns < keys.shape[1])).any():
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        columns = columns[unsorted]
        positions = ranges(starts, sizes)
        rows = order[positions]
        values = keys[rows, np.repeat(columns, sizes)]
        pivots = np.repeat(keys[order[starts + rng.integers(sizes)], columns], sizes)
        partition_ids = (
            np.repeat(3 * np.arange(len(sizes)), sizes)
            + (values >= pivots)
            + (values > pivots)
        )
        order[positions] = rows[np.argsort(partition_ids, kind="stable")]
        sizes = np.bincount(partition_ids, minlength=3 * len(sizes)).reshape(-1, 3)
        starts = starts[:, None] + np.cumsum(sizes, axis=1) - sizes
        columns = columns[:, None] + [0, 1, 0]
    return order


def next_stride(stride: int) -> int:
    return max(stride // FAN_OUT, 1)


class Suffixes(NamedTuple):
    """Suffixes stored as offsets into a bucket's byte buffer. ``origin`` is each suffix's source row in the bucket."""

    origin: np.ndarray
    place: np.ndarray
    near: np.ndarray
    far: np.ndarray

    def take(self, indexer: np.ndarray) -> "Suffixes":
        return Suffixes(*(column[indexer] for column in self))

    def split(self, stride: int) -> Iterator["Suffixes"]:
        """Yield suffixes of a smaller stride that represent the same windows, batched so no match spans two batches."""
        counts = self.far // stride - self.near // stride + 1
        steps = ranges(self.near // stride, counts)
        parents = self.take(np.repeat(np.arange(len(counts)), counts))
        shifts = steps * stride
        near = np.maximum(parents.near - shifts, 0)
        far = np.minimum(parents.far - shifts, stride - 1)
        children = Suffixes(parents.origin, parents.place - shifts, near, far)
        for batch in slice_by_size(np.bincount(steps), _SORT_LIMIT):
            yield children.take((steps >= batch.start) & (steps < batch.stop))


def _common_prefix_lengths(rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each pair of adjacent rows, capped at the shorter length."""
    mismatches = rows[1:] != rows[:-1]
    lcp = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), rows.shape[1])
    return np.minimum(lcp, np.minimum(lengths[1:], lengths[:-1]))


def _max_of_neighbors(pair_values: np.ndarray) -> np.ndarray:
    return np.maximum(np.append(pair_values, 0), np.append(0, pair_values))


class SuffixBucket:
    """Repeated spans found within one range partition of the suffix array.

    ``starts`` and ``ends`` delimit the repeated bytes around each row, and are equal if there are none.
    ``edges`` holds the distinct suffixes of the first and last runs, which may continue in adjacent buckets.
    """

    def __init__(self, data: bytes, suffixes: Suffixes, window: int, stride: int):
        self._window = window
        self._bytes = np.frombuffer(bytes(window) + data + bytes(window), np.uint8)
        self.starts = suffixes.place.copy()
        self.ends = suffixes.place.copy()
        sorted_suffixes, run_ids, is_unresolved = self._compare_neighbours(
            suffixes, stride
        )
        is_boundary = (run_ids == run_ids[0]) | (run_ids == run_ids[-1])
        self.edges = sorted_suffixes.take(is_boundary)
        self._refine(sorted_suffixes.take(is_unresolved & ~is_boundary), stride)

    def _refine(self, suffixes: Suffixes, stride: int) -> None:
        for batch in suffixes.split(next_stride(stride)):
            sorted_suffixes, _, is_unresolved = self._compare_neighbours(
                batch, next_stride(stride)
            )
            self._refine(sorted_suffixes.take(is_unresolved), next_stride(stride))

    def _keys(self, suffixes: Suffixes, stride: int) -> np.ndarray:
        """Build a sort key for each suffix from the bytes its windows cover.

        A key holds the bytes from the suffix onward, then the preceding bytes in reverse. Both parts are zero-padded.
        """
        window = self._window
        positions = suffixes.place + self._window
        keys = np.zeros((len(positions), -(-(window + stride) // 8) * 8), np.uint8)
        keys[:, :window] = sliding_window_view(self._bytes, window)[positions]
        keys[:, :window] *= np.arange(window) < (window - suffixes.near)[:, None]
        keys[:, window : window + stride] = sliding_window_view(self._bytes, stride)[
            positions - stride, ::-1
        ]
        keys[:, window : window + stride] *= np.arange(stride) < suffixes.far[:, None]
        return keys

    def _compare_neighbours(
        self, suffixes: Suffixes, stride: int
    ) -> tuple[Suffixes, np.ndarray, np.ndarray]:
        """Sort the suffixes and record the repeated spans found by comparing adjacent entries.

        Return the distinct suffixes in sorted order, their run ids, and a mask of those in unresolved runs.
        """
        window = self._window
        keys = self._keys(suffixes, stride)
        order = multikey_quicksort(keys.view(">u8"))
        sorted_suffixes = suffixes.take(order)
        keys = keys[order]
        forward_lcp = _common_prefix_lengths(
            keys[:, :window], window - sorted_suffixes.near
        )
        backward_lcp = _common_prefix_lengths(keys[:, window:], sorted_suffixes.far)

        is_repeat = forward_lcp + backward_lcp >= window
        bytes_after = _max_of_neighbors(forward_lcp * is_repeat)
        bytes_before = _max_of_neighbors(backward_lcp * is_repeat)
        has_match = bytes_after > 0
        np.minimum.at(
            self.starts,
            sorted_suffixes.origin[has_match],
            (sorted_suffixes.place - bytes_before)[has_match],
        )
        np.maximum.at(
            self.ends,
            sorted_suffixes.origin[has_match],
            (sorted_suffixes.place + bytes_after)[has_match],
        )

        extent = window - sorted_suffixes.near + sorted_suffixes.far
        run_ids = np.append(0, np.cumsum(forward_lcp < window - stride + 1))
        is_unresolved = (np.bincount(run_ids) > 1) & (
            np.bincount(run_ids, bytes_before + bytes_after < extent) > 0
        )
        is_distinct = np.append(
            True, forward_lcp + backward_lcp < np.maximum(extent[1:], extent[:-1])
        )
        return (
            sorted_suffixes.take(is_distinct),
            run_ids[is_distinct],
            is_unresolved[run_ids[is_distinct]],
        )
