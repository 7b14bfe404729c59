"""Approximate passage search within an edit budget, using q-gram filtering and banded alignment.

Based on Rasmussen, Stoye and Myers, "Efficient q-gram filters for finding all epsilon-matches over a given length"
(2006). By the q-gram lemma, a passage of m characters that matches with k edits shares at least m - q + 1 - kq q-grams
with the text. These lie on k + 1 adjacent diagonals, where a diagonal is a q-gram's position in the text minus its
position in the passage. Diagonals are grouped into stripes at least that wide, and any two adjacent stripes form a
band. Only bands with enough shared q-grams are aligned, starting from each offset that meets the same bound for shorter
q-grams. The filter has no false negatives within the edit budget.

A passage is any substring of an item that meets a minimum length. A passage of twice that length has a half with an
equal or lower edit rate, so only shorter passages are searched. Long items are indexed as tiles that overlap by more
than the longest such passage. Items too short for the lemma are matched exactly, on word boundaries.
"""

import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from bankflow.llm.batches import ranges, slice_by_size

Q, _SHORT_Q = 8, 4
# Short passages get a smaller edit budget so that the lemma still requires at least this many shared q-grams.
MIN_SHARED_QGRAMS = 8
_SPACE = ord(" ")
_HITS_AT_ONCE = 1 << 20
_BANDS_AT_ONCE = 1 << 9
_OFFSETS_AT_ONCE = 1 << 12


def build_normalization_table() -> np.ndarray:
    """Build a lookup table that maps alphanumeric code points to lowercase and all others to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(char.lower()[0]) if char.isalnum() else _SPACE for char in characters),
        np.uint32,
    )


class NormalizedTexts(NamedTuple):
    """Concatenated lowercase texts with a single space between words.

    ``bounds`` holds each text's start offset, and ``sources`` holds each character's offset in its original text.
    """

    characters: np.ndarray
    bounds: np.ndarray
    sources: np.ndarray


def normalize_texts(texts: Sequence[str], table: np.ndarray) -> NormalizedTexts:
    characters = table[
        np.frombuffer(" ".join(["", *texts, ""]).encode("utf-32-le"), np.uint32)
    ]
    is_alnum = characters != _SPACE
    kept_indices = np.flatnonzero(is_alnum[1:] | is_alnum[:-1])
    starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    bounds = np.searchsorted(kept_indices, starts)
    return NormalizedTexts(
        characters[1:][kept_indices],
        bounds,
        kept_indices - np.repeat(starts[:-1], np.diff(bounds)),
    )


def _hash_qgrams(characters: np.ndarray, q: int = Q) -> np.ndarray:
    """Hash the q-gram at each position along the last axis. Collisions can only inflate the shared counts."""
    hashes = characters
    for power in range(q.bit_length() - 1):
        width = 1 << power
        hashes = (
            hashes[..., :-width] * np.uint32(pow(0x9E3779B1, width, 1 << 32))
            + hashes[..., width:]
        )
    return hashes * np.uint32(0x9E3779B1)


def _short_hashes(characters: np.ndarray) -> np.ndarray:
    return (_hash_qgrams(characters, _SHORT_Q) >> 16).astype(np.uint16)


def _suffix_minimum(values: np.ndarray) -> np.ndarray:
    """Return the minimum from each position to the end of the last axis."""
    return np.minimum.accumulate(values[..., ::-1], axis=-1)[..., ::-1]


def _extract_regions(
    texts: NormalizedTexts, text_ids: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Return one row of ``length`` characters per start offset, zero-padded outside the bounds of its text."""
    text_starts = texts.bounds[text_ids, None]
    text_ends = texts.bounds[text_ids + 1, None] - 1
    positions = text_starts + starts[:, None] + np.arange(length)
    return texts.characters.take(positions, mode="clip") * (
        (positions >= text_starts) & (positions < text_ends)
    )


class Match(NamedTuple):
    text: int
    item: int
    edits: int
    length: int
    start: int
    end: int

    def rank(self) -> tuple[int, ...]:
        """Return a sort key that orders matches by fewest edits, then longest passage, then earliest position."""
        return self.edits, -self.length, self.start, self.end


class _ShortItemIndex:
    """Index of items shorter than ``min_chars``, which must match exactly and on word boundaries."""

    def __init__(self, items: NormalizedTexts, min_chars: int):
        self._items = defaultdict(list)
        sizes = np.diff(items.bounds) - 1
        for item in np.flatnonzero((sizes > 0) & (sizes < min_chars)).tolist():
            self._items[
                "".join(map(chr, items.characters[items.bounds[item] :][: sizes[item]]))
            ].append(item)
        by_size = groupby(sorted(self._items, key=len), len)
        self._spellings = {size: np.sort([*patterns]) for size, patterns in by_size}

    def search(self, texts: NormalizedTexts) -> Iterator[Match]:
        """Yield the first occurrence of each item in each text."""
        if not self._items:
            return
        is_space = texts.characters == _SPACE
        word_starts = np.flatnonzero(np.roll(is_space, 1))
        text_ids = np.searchsorted(texts.bounds, word_starts, side="right") - 1
        remaining_chars = texts.bounds[text_ids + 1] - word_starts
        for size, patterns in self._spellings.items():
            candidates = np.flatnonzero(
                (size < remaining_chars)
                & is_space.take(word_starts + size, mode="clip")
            )
            substrings = (
                texts.characters[word_starts[candidates, None] + np.arange(size)]
                .view(patterns.dtype)
                .ravel()
            )
            pattern_ids = np.searchsorted(patterns, substrings) % len(patterns)
            is_match = patterns[pattern_ids] == substrings
            hits = candidates[is_match]
            pattern_ids = pattern_ids[is_match]
            _, first_indices = np.unique(
                text_ids[hits] * len(patterns) + pattern_ids, return_index=True
            )
            for hit, pattern in zip(
                hits[first_indices], patterns[pattern_ids[first_indices]]
            ):
                start, last = texts.sources[
                    [word_starts[hit], word_starts[hit] + size - 1]
                ].tolist()
                yield from (
                    Match(int(text_ids[hit]), item, 0, size, start, last + 1)
                    for item in self._items[pattern]
                )


class PassageIndex:
    """Q-gram index for approximate matching of passages from a list of items.

    A passage is any substring of at least ``passage_chars`` characters, or the whole item if it is shorter.
    """

    def __init__(
        self,
        items: Sequence[str],
        max_edit_rate: float,
        passage_chars: int,
        min_chars: int,
    ):
        self._table = build_normalization_table()
        normalized = normalize_texts(items, self._table)
        stride = 2 * passage_chars
        self._edit_share = max_edit_rate
        self._longest = stride - 1
        self._tile = 2 * stride
        self._short_items = _ShortItemIndex(normalized, min_chars)
        tile_specs = [
            (item, start + offset, min(size - offset, self._tile))
            for item, (start, size) in enumerate(
                zip(normalized.bounds, np.diff(normalized.bounds) - 1)
            )
            if size >= min_chars
            for offset in range(0, max(size - stride, 1), stride)
        ]
        self._items, self._starts, self._lengths = (
            np.array(tile_specs, np.int64).reshape(-1, 3).T
        )
        self._characters = np.pad(normalized.characters, (0, self._tile))
        self._shortest = np.minimum(self._lengths, passage_chars)
        lengths = np.arange(self._longest + 1)
        qgram_counts = lengths - Q + 1
        self._budgets = np.clip(
            (qgram_counts - MIN_SHARED_QGRAMS) // Q,
            0,
            (lengths * max_edit_rate).astype(int),
        )
        self._needed = _suffix_minimum(qgram_counts - Q * self._budgets)[self._shortest]
        self._stripe = int(self._budgets[-1]) + 1

        characters = sliding_window_view(self._characters, self._tile)[self._starts]
        self._short_hashes = _short_hashes(characters)
        tiles, offsets = np.nonzero(np.arange(self._tile) <= self._lengths[:, None] - Q)
        hashes = _hash_qgrams(characters)[tiles, offsets]
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._owners = tiles[order]
        self._offsets = offsets[order]
        slot_bits = min(len(hashes).bit_length() + 4, 22)
        self._shift = 32 - slot_bits
        self._slots = np.searchsorted(
            self._hashes >> self._shift, np.arange((1 << slot_bits) + 1)
        ).astype(np.int32)
        self._is_taken = np.diff(self._slots) > 0

    def _stripe_counts(
        self, texts: NormalizedTexts, stripe_bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count shared q-grams per tile and stripe. Return sorted composite (tile, stripe) keys and their counts."""
        hashes = _hash_qgrams(texts.characters)
        positions = np.flatnonzero(self._is_taken[hashes >> self._shift])
        hashes = hashes[positions]
        slots = hashes >> self._shift
        starts = self._slots[slots]
        counts = self._slots[slots + 1] - self._slots[slots]
        shifts = (
            stripe_bounds[:-1] * self._stripe
            + self._tile
            + self._stripe
            - texts.bounds[:-1]
        )
        positions += np.repeat(
            shifts, np.diff(np.searchsorted(positions, texts.bounds))
        )
        partial_counts = [np.empty((2, 0), np.int64)]
        for batch in slice_by_size(counts, _HITS_AT_ONCE):
            qgram_ids = ranges(starts[batch], counts[batch])
            stripes = (
                np.repeat(positions[batch], counts[batch]) - self._offsets[qgram_ids]
            ) // self._stripe
            keys = self._owners[qgram_ids] * stripe_bounds[-1] + stripes
            is_shared = self._hashes[qgram_ids] == np.repeat(
                hashes[batch], counts[batch]
            )
            partial_counts.append(
                np.stack(np.unique(keys[is_shared], return_counts=True))
            )
        keys, counts = np.concatenate(partial_counts, axis=1)
        order = np.argsort(keys, kind="stable")
        starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
        return keys[order[starts]], np.add.reduceat(counts[order], starts)

    def _dense_bands(
        self, texts: NormalizedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the tile, text and first diagonal of every band that meets the q-gram lemma's threshold."""
        stripe_bounds = np.append(
            0, np.cumsum((np.diff(texts.bounds) + self._tile) // self._stripe + 3)
        )
        keys, counts = self._stripe_counts(texts, stripe_bounds)
        thresholds = self._needed[keys // stripe_bounds[-1]]
        band_counts = counts + np.roll(counts, -1) * (np.roll(keys, -1) == keys + 1)
        bands = np.union1d(
            keys[band_counts >= thresholds], keys[counts >= thresholds] - 1
        )
        tiles, stripes = np.divmod(bands, stripe_bounds[-1])
        text_ids = np.searchsorted(stripe_bounds, stripes, side="right") - 1
        return (
            tiles,
            text_ids,
            (stripes - stripe_bounds[text_ids] - 1) * self._stripe - self._tile,
        )

    def _openings(self, texts: NormalizedTexts, bands: np.ndarray) -> np.ndarray:
        """Return a mask per band of the tile offsets at which a passage with enough shared short q-grams starts."""
        tiles, text_ids, diagonals = bands
        width = 2 * self._stripe
        tile_hashes = self._short_hashes[tiles]
        text_hashes = _short_hashes(
            _extract_regions(texts, text_ids, diagonals, self._tile + width)
        )
        is_missing = np.ones(tile_hashes.shape, bool)
        for shift in range(width):
            is_missing &= (
                text_hashes[:, shift : shift + tile_hashes.shape[1]] != tile_hashes
            )
        max_miss_rate = _SHORT_Q * self._edit_share
        offsets = np.arange(tile_hashes.shape[1] + 1)
        excess = np.cumulative_sum(
            is_missing, axis=1, dtype=np.int32, include_initial=True
        )
        excess -= (offsets * max_miss_rate).astype(np.int32)
        ends = offsets + self._shortest[tiles, None]
        min_excess = np.take_along_axis(
            _suffix_minimum(excess),
            np.minimum(ends - _SHORT_Q + 1, offsets[-1]),
            axis=1,
        )
        return (min_excess - excess <= (_SHORT_Q - 1) * max_miss_rate + 1) & (
            ends <= self._lengths[tiles, None]
        )

    def _candidates(self, texts: NormalizedTexts) -> Iterator[np.ndarray]:
        """Yield the tile, text, first diagonal and offset of each alignment candidate, in batches of bounded size."""
        bands = np.stack(self._dense_bands(texts))
        pending = np.empty((4, 0), np.int64)
        for start in range(0, bands.shape[1], _BANDS_AT_ONCE):
            batch = bands[:, start : start + _BANDS_AT_ONCE]
            band_indices, offsets = np.nonzero(self._openings(texts, batch))
            pending = np.hstack([pending, np.vstack([batch[:, band_indices], offsets])])
            while pending.shape[1] > _OFFSETS_AT_ONCE:
                yield pending[:, :_OFFSETS_AT_ONCE]
                pending = pending[:, _OFFSETS_AT_ONCE:]
        if pending.size:
            yield pending

    def _align(
        self, regions: np.ndarray, tiles: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the edit distance, length and last diagonal of the best passage starting at each offset.

        The length is 0 if no passage matches.
        """
        width = 2 * self._stripe
        min_lengths = self._shortest[tiles]
        remaining_chars = self._lengths[tiles] - offsets
        regions = np.ascontiguousarray(regions.T)
        starts = self._starts[tiles] + offsets
        costs = np.zeros((width, len(tiles)), np.min_scalar_type(self._longest + width))
        best = np.repeat([[self._longest], [0], [0]], len(tiles), axis=1)
        for row in range(min(remaining_chars.max(), self._longest)):
            prev_costs = costs
            costs = costs + (
                regions[row : row + width] != self._characters[starts + row]
            )
            np.minimum(costs[:-1], prev_costs[1:] + 1, out=costs[:-1])
            for insertions in (1 << power for power in range((width - 1).bit_length())):
                np.minimum(
                    costs[insertions:],
                    costs[:-insertions] + insertions,
                    out=costs[insertions:],
                )
            edits, length = costs.min(axis=0), row + 1
            is_valid_length = (min_lengths <= length) & (length <= remaining_chars)
            better = np.flatnonzero(
                is_valid_length & (edits <= np.minimum(best[0], self._budgets[length]))
            )
            best[0, better], best[1, better], best[2, better] = (
                edits[better],
                length,
                costs[:, better].argmin(axis=0),
            )
        return best

    def search(self, texts: Sequence[str]) -> Iterator[Match]:
        """Yield matches, always including the best match for each item in each text.

        A match's start offset may be off by up to its edit distance.
        """
        normalized = normalize_texts(texts, self._table)
        yield from self._short_items.search(normalized)
        for tiles, text_ids, diagonals, offsets in self._candidates(normalized):
            regions = _extract_regions(
                normalized,
                text_ids,
                diagonals + offsets,
                self._longest + 2 * self._stripe,
            )
            edits, lengths, shifts = self._align(regions, tiles, offsets)
            text_starts = normalized.bounds[text_ids]
            text_ends = normalized.bounds[text_ids + 1] - 1
            starts = text_starts + diagonals + offsets + shifts
            span = normalized.sources[
                np.clip([starts, starts + lengths - 1], text_starts, text_ends - 1)
            ]
            matches = np.stack(
                [text_ids, self._items[tiles], edits, lengths, span[0], span[1] + 1],
                axis=1,
            )
            yield from map(Match._make, matches[lengths > 0].tolist())
