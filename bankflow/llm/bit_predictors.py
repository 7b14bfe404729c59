"""Bit-level text prediction from hashed contexts.

Text is normalized by lowercasing A to Z, joining words with single spaces and appending a line feed. Each byte is
Huffman-coded, which takes about half as many predictions as its eight raw bits. Each predictor has one context per
byte. An *event* is an integer that packs a 54-bit context hash, the predictor ID and the observed byte. A context's
event counts give the zero and one counts at each node of the Huffman tree.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bankflow.llm.batches import (
    GOLDEN_RATIO_MULTIPLIER,
    sliding_uint64_view,
    ranges,
    slice_by_size,
)

# Predictor contexts: the last three bytes; the current word prefix (WORD); that prefix plus the end of the previous
# word (PHRASE); and the byte that followed the previous occurrence of the last eight bytes in the same text (REPEAT).
NUM_PREDICTORS = 4
WORD, PHRASE, REPEAT = 1, 2, 3
NUM_TREE_NODES = 255
# A context's confidence is the number of these thresholds that its count reaches.
CONFIDENCE_THRESHOLDS = (1, 8, 64, 512)
COUNT_PRIOR = 0.3
# Log-odds are quantized to one byte each, with this step size.
LOGIT_UNIT = np.float32(1 / 12)
# Repeats within a text are bucketed by match length in bytes, which indicates how reliable they are.
REPEAT_LENGTHS = (1, 4, 12)
NUM_REPEAT_CASES = 256 * (len(REPEAT_LENGTHS) + 1) * 256
# Longer texts are split into segments that adapt independently, which bounds memory per task.
SEGMENT_BYTES = 1 << 19
_BLOCK_BYTES, _SPELLED_AT_ONCE = 1 << 17, 1 << 14
_UNHASHED_BITS = ((NUM_PREDICTORS << 8) - 1).bit_length()
_PADDING = b" " * 8
_NORMALIZATION_TABLE = bytes.maketrans(
    b"\t\n\v\f\r" + ascii_uppercase.encode(), b" " * 5 + ascii_lowercase.encode()
)


@dataclass(frozen=True)
class ByteCode:
    """Huffman code with each byte's code length in ``lengths`` and its tree path in ``steps``, as ``2 * node + bit``.

    ``ranks`` orders the bytes by code. ``splits`` holds the first rank in each node's 1-branch.
    """

    lengths: np.ndarray
    steps: np.ndarray
    ranks: np.ndarray
    splits: np.ndarray

    @classmethod
    def for_counts(cls, counts: np.ndarray) -> "ByteCode":
        """Build a Huffman code for all 256 bytes. Counts are smoothed to keep the codes of unseen bytes short."""
        heap = sorted(
            (int(count + 1 + counts.sum() // 2**14), [byte])
            for byte, count in enumerate(counts)
        )
        paths = [[] for _ in counts]
        split_symbols = np.empty(NUM_TREE_NODES, int)
        for node in reversed(range(NUM_TREE_NODES)):
            children = heapq.heappop(heap), heapq.heappop(heap)
            for bit, (_, leaves) in enumerate(children):
                for byte in leaves:
                    paths[byte].insert(0, 2 * node + bit)
            split_symbols[node] = children[1][1][0]
            heapq.heappush(
                heap, (children[0][0] + children[1][0], children[0][1] + children[1][1])
            )
        lengths = np.array([len(path) for path in paths])
        steps = np.array([path + [0] * (lengths.max() - len(path)) for path in paths])
        ranks = np.argsort(heap[0][1])
        return cls(lengths, steps, ranks, ranks[split_symbols])


class Block(NamedTuple):
    """A batch of text segments, with their source text indices in ``texts`` and their lengths in ``sizes``.

    Each byte in ``symbols`` has its preceding eight bytes in ``history``, the byte predicted by an earlier match in
    ``expected``, and the match length bucket in ``repeat``.
    """

    texts: np.ndarray
    sizes: np.ndarray
    symbols: np.ndarray
    history: np.ndarray
    expected: np.ndarray
    repeat: np.ndarray

    @property
    def contexts(self) -> np.ndarray:
        return np.stack(
            [
                *_history_contexts(self.history),
                repeat_events(self.repeat_cases() & ~255),
            ]
        )

    def events(self) -> np.ndarray:
        return self.contexts | self.symbols

    def repeat_cases(self) -> np.ndarray:
        """Encode each byte's repeat predictor event as an index below ``NUM_REPEAT_CASES``."""
        return (
            self.expected.astype(np.int32) * (len(REPEAT_LENGTHS) + 1) + self.repeat
        ) << 8 | self.symbols


class Predictions(NamedTuple):
    """The ``values`` from ``compute_predictions``, with a start offset in ``slots`` per predictor and block byte."""

    values: np.ndarray
    slots: np.ndarray

    def heads(self, predictor: int) -> np.ndarray:
        """Return the eight values at each offset as a uint64, so one read fetches all predictions for most bytes."""
        offsets = self.slots[predictor]
        packed = pad_to_multiple_of_eight(self.values).view("<u8")
        heads = packed.take(offsets >> 3, mode="clip")
        unaligned = np.flatnonzero(offsets.astype(np.uint8) & 7 != 0)
        offsets = offsets.take(unaligned)
        shift = (8 * (offsets & 7)).astype(np.uint64)
        heads[unaligned] = (
            heads.take(unaligned) >> shift
            | packed.take((offsets >> 3) + 1, mode="clip") << 64 - shift
        )
        return heads


def pad_to_multiple_of_eight(values: np.ndarray) -> np.ndarray:
    """Zero-pad the array so that its length is a multiple of eight."""
    return np.pad(values, (0, -len(values) % 8)) if len(values) % 8 else values


def to_byte_streams(texts: pa.Array) -> list[bytes]:
    normalized = (
        text.translate(_NORMALIZATION_TABLE)
        for text in texts.cast(pa.binary()).to_pylist()
    )
    return [
        (b" ".join(text.split()) if b"  " in text else text.strip()) + b"\n"
        for text in normalized
    ]


def _run_lengths(mask: np.ndarray) -> np.ndarray:
    """Count the consecutive true values ending at each index, capped at 32, using a doubling scan."""
    lengths = mask.astype(np.uint8)
    for stride in (1, 2, 4, 8, 16):
        lengths[stride:] += lengths[:-stride] * (lengths[stride:] == stride).view(
            np.uint8
        )
    return lengths


def _find_repeats(
    history: np.ndarray, symbols: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte that last followed each eight-byte history in its segment, and the match length bucket."""
    keys = history * GOLDEN_RATIO_MULTIPLIER
    keys &= ~np.uint64(0xFFFFFF)
    keys |= np.arange(len(history), dtype=np.uint32)
    keys.sort()
    matches = np.flatnonzero(keys[1:] ^ keys[:-1] <= 0xFFFFFF)
    earlier, later = (
        keys[offset:].take(matches).view(np.int64) & 0xFFFFFF for offset in (0, 1)
    )
    segment_ids = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    same_segment = segment_ids.take(earlier) == segment_ids.take(later)
    earlier = earlier[same_segment]
    later = later[same_segment]
    expected = np.zeros(len(history), np.uint8)
    is_repeat = np.zeros(len(history), bool)
    expected[later], is_repeat[later] = symbols.take(earlier), True
    match_lengths = _run_lengths(is_repeat)
    return expected, sum(
        (match_lengths >= length).view(np.uint8) for length in REPEAT_LENGTHS
    )


def _hash_contexts(contexts: np.ndarray, predictor: int) -> np.ndarray:
    """Hash contexts in place into events whose byte field is zero."""
    contexts *= GOLDEN_RATIO_MULTIPLIER
    contexts &= ~np.uint64((NUM_PREDICTORS << 8) - 1)
    contexts |= predictor << 8
    return contexts


def _history_contexts(history: np.ndarray) -> Iterator[np.ndarray]:
    yield _hash_contexts(history >> 40, 0)
    yield from _word_contexts(history)


def _word_contexts(history: np.ndarray) -> Iterator[np.ndarray]:
    prefix_len = _run_lengths(history.view(np.uint8)[7::8] != ord(" "))
    for predictor, extra_bytes in ((WORD, 1), (PHRASE, 4)):
        contexts = history >> (8 * (8 - extra_bytes) - 8 * prefix_len) * (
            prefix_len < 8 - extra_bytes
        ).view(np.uint8)
        contexts ^= prefix_len
        yield _hash_contexts(contexts, predictor)


def history_events(history: np.ndarray, symbols: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the events of each predictor except the repeat predictor."""
    return (
        np.bitwise_or(contexts, symbols, out=contexts)
        for contexts in _history_contexts(history)
    )


def repeat_events(cases: np.ndarray) -> np.ndarray:
    """Convert indices from ``Block.repeat_cases`` to events."""
    return _hash_contexts((cases >> 8).astype(np.uint64), REPEAT) | cases.astype(
        np.uint8
    )


def get_predictor_ids(events: np.ndarray) -> np.ndarray:
    return events.astype(np.uint16) >> 8 & NUM_PREDICTORS - 1


def iter_histories(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``texts``, ``sizes``, ``symbols`` and ``history`` as in ``iter_blocks``, without searching for repeats."""
    indexed_segments = [
        (text_index, stream[start : start + SEGMENT_BYTES])
        for text_index, stream in enumerate(to_byte_streams(texts))
        for start in range(0, len(stream), SEGMENT_BYTES)
    ]
    indexed_segments.sort(key=lambda pair: -len(pair[1]))
    sizes = np.array([len(segment) for _, segment in indexed_segments])
    for batch in slice_by_size(
        np.minimum(sizes, _BLOCK_BYTES // 32) + sizes // 4, _BLOCK_BYTES
    ):
        text_indices, segments = zip(*indexed_segments[batch])
        history = np.concatenate(
            [sliding_uint64_view(_PADDING + segment)[:-1] for segment in segments]
        )
        yield np.array(text_indices), sizes[batch], np.frombuffer(
            b"".join(segments), np.uint8
        ), history


def iter_blocks(texts: pa.Array) -> Iterator[Block]:
    """Yield text segments, longest first, in blocks that fit the CPU cache but still hold several long segments."""
    for text_indices, sizes, symbols, history in iter_histories(texts):
        yield Block(
            text_indices,
            sizes,
            symbols,
            history,
            *_find_repeats(history, symbols, sizes)
        )


def run_starts(events: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal events."""
    is_first = np.ones(len(events), bool)
    np.not_equal(events[1:], events[:-1], out=is_first[1:])
    return np.flatnonzero(is_first)


def sort_events(events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the events in ascending order, with their original indices.

    ``sort`` is much faster than ``argsort``, so each index is packed into a sort key with its event's hash prefix,
    predictor and byte. Only the few contexts left out of order by a prefix collision are then sorted again.
    """
    if not len(events):
        return events, np.empty(0, np.int64)
    index_bits = len(events).bit_length()
    keys = events >> _UNHASHED_BITS
    keys -= keys.min()
    keys >>= max(int(keys.max()).bit_length() + _UNHASHED_BITS + index_bits - 64, 0)
    keys <<= _UNHASHED_BITS
    keys |= events.astype(np.uint16) & (1 << _UNHASHED_BITS) - 1
    keys <<= index_bits
    keys |= np.arange(len(events), dtype=np.uint32)
    keys.sort()
    indices = (keys & (1 << index_bits) - 1).view(np.int64)
    events = events.take(indices, mode="clip")
    suffix_mask = np.uint64((1 << _UNHASHED_BITS + index_bits) - 1)
    colliding_prefixes = np.unique(keys[1:][events[1:] < events[:-1]] & ~suffix_mask)
    starts = np.searchsorted(keys, colliding_prefixes)
    collisions = ranges(
        starts,
        np.searchsorted(keys, colliding_prefixes | suffix_mask, side="right") - starts,
    )
    order = collisions.take(np.argsort(events.take(collisions), kind="stable"))
    events[collisions], indices[collisions] = events[order], indices[order]
    return events, indices


def _count_unique(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order, with their counts. Sorts the input in place."""
    values.sort()
    starts = run_starts(values)
    counts = np.full(len(starts), len(values) - starts[-1], np.uint32)
    np.subtract(starts[1:], starts[:-1], out=counts[:-1], casting="unsafe")
    return values.take(starts, mode="clip"), counts


def count_events(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the distinct events in the texts and their counts, as a few sorted runs.

    Events of the first and last predictors fit in 32 bits, so they are counted before hashing and hashed only once.
    """
    capacity = pc.sum(pc.binary_length(texts)).as_py() + len(texts)
    offset = 0
    fourgrams = np.empty(capacity, np.uint32)
    repeat_counts = np.zeros(NUM_REPEAT_CASES, np.int64)
    word_events = [np.empty(capacity, np.uint64) for _ in (WORD, PHRASE)]
    for block in iter_blocks(texts):
        batch = slice(offset, offset + len(block.symbols))
        np.bitwise_or(
            block.history.view("<u4")[1::2] & ~np.uint32(255),
            block.symbols,
            out=fourgrams[batch],
        )
        np.add.at(repeat_counts, block.repeat_cases(), 1)
        for i, contexts in enumerate(_word_contexts(block.history)):
            np.bitwise_or(contexts, block.symbols, out=word_events[i][batch])
        offset = batch.stop
    (fourgrams, counts), cases = _count_unique(fourgrams[:offset]), np.flatnonzero(
        repeat_counts
    )
    fourgram_events = _hash_contexts(
        (fourgrams >> 8).astype(np.uint64), 0
    ) | fourgrams.astype(np.uint8)
    events, indices = sort_events(np.append(fourgram_events, repeat_events(cases)))
    yield events, np.append(counts, repeat_counts[cases]).astype(np.uint32).take(
        indices
    )
    while word_events:
        yield _count_unique(word_events.pop(0)[:offset])


def get_prediction_sizes(events: np.ndarray, code: ByteCode) -> np.ndarray:
    return (code.lengths + 1).take(events.astype(np.uint8))


class _RankedCounts:
    """Prefix sums (``totals``) of event counts, with the bytes of each of the ``contexts`` ordered by code rank.

    Four 64-bit ``masks`` per context mark its observed ranks, so a popcount locates a prefix sum without a search.
    """

    def __init__(self, events: np.ndarray, times: np.ndarray, code: ByteCode):
        context_starts = run_starts(events >> 8)
        self.contexts = events.take(context_starts) >> 8
        symbols = events.view(np.int64) & 255
        mask_ids = np.zeros(len(events), np.int64)
        mask_ids[context_starts[1:]] = 4
        mask_ids = np.cumsum(mask_ids) + (code.ranks >> 6).take(symbols)
        bits = self.bit_of(code.ranks).take(symbols)
        self.masks = np.zeros(4 * len(context_starts), np.uint64)
        np.add.at(self.masks, mask_ids, bits)
        self.starts = np.cumulative_sum(
            np.bitwise_count(self.masks), dtype=np.int64, include_initial=True
        )
        ranked_counts = np.empty(len(events), np.int64)
        ranked_counts[self.place(mask_ids, bits - 1)] = times
        self.totals = np.cumulative_sum(ranked_counts, include_initial=True)

    @staticmethod
    def bit_of(ranks: np.ndarray) -> np.ndarray:
        return 1 << (ranks & 63).astype(np.uint64)

    def place(self, mask_ids: np.ndarray, lower_bits: np.ndarray) -> np.ndarray:
        """For each given mask, count the events in all preceding masks and in its own ``lower_bits``."""
        return self.starts.take(mask_ids) + np.bitwise_count(
            self.masks.take(mask_ids) & lower_bits
        )


def compute_predictions(
    queries: np.ndarray, events: np.ndarray, times: np.ndarray, code: ByteCode
) -> np.ndarray:
    """Return each queried event's context confidence, followed by the log-odds at each node on its byte's code path.

    ``events`` must be sorted ascending, with their counts in ``times``. An unseen context gets zero confidence and zero
    log-odds. With a context's bytes in code order, the counts under a node lie between two prefix sums, ``low`` and
    ``high``, and each step down the tree updates one of the two.
    """
    sizes = get_prediction_sizes(queries, code)
    starts = np.cumsum(sizes) - sizes
    values = np.zeros(sizes.sum(), np.int8)
    if not len(events):
        return values
    counts = _RankedCounts(events, times, code)
    splits = code.splits.take(code.steps.T >> 1)
    bits = code.steps.T & 1
    split_mask_ids = splits >> 6
    split_bits = counts.bit_of(splits) - 1
    for start in range(0, len(queries), _SPELLED_AT_ONCE):
        batch = queries[start : start + _SPELLED_AT_ONCE]
        indices = np.searchsorted(counts.contexts, batch >> 8)
        seen = np.flatnonzero(counts.contexts.take(indices, mode="clip") == batch >> 8)
        mask_ids, symbols, offsets = (
            4 * indices.take(seen),
            batch.view(np.int64).take(seen) & 255,
            starts[start:].take(seen),
        )
        low, high = (
            counts.totals.take(counts.starts[bound:].take(mask_ids)) for bound in (0, 4)
        )
        values[offsets] = sum(
            (high - low >= threshold).view(np.int8)
            for threshold in CONFIDENCE_THRESHOLDS
        )
        for depth in range(len(splits)):
            split = counts.place(
                mask_ids + split_mask_ids[depth].take(symbols),
                split_bits[depth].take(symbols),
            )
            middle = counts.totals.take(split)
            zeros = middle - low
            ones = high - middle
            bit = bits[depth].take(symbols)
            logits = np.rint(
                np.log((ones + COUNT_PRIOR) / (zeros + COUNT_PRIOR)) / LOGIT_UNIT
            )
            values[1 + depth :][offsets] = logits.clip(-127, 127).astype(np.int8)
            low, high = low + zeros * bit, middle + ones * bit
            active = np.flatnonzero(
                (low < high) & (code.lengths > depth + 1).take(symbols)
            )
            if len(active) < len(symbols):
                mask_ids, symbols, offsets, low, high = (
                    arr.take(active) for arr in (mask_ids, symbols, offsets, low, high)
                )
    return values
