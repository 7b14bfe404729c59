"""Helpers for processing whole texts with NumPy and Arrow inside Spark tasks, in size-bounded chunks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from bankflow.llm.columns import empty_if_null

CHUNK_BYTES = 1 << 20
# Fibonacci hashing constant (2**64 divided by the golden ratio): multiplying by it mixes all bits into the high bits.
GOLDEN_RATIO_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split a sequence into contiguous slices whose total size, excluding the last item, is less than ``limit``."""
    chunk_ids = (np.cumsum(sizes) - sizes) // limit
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    ]


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def _slice_texts_by_size(texts: pa.Array, chunk_bytes: int) -> list[slice]:
    return slice_by_size(pc.binary_length(texts).to_numpy(), chunk_bytes)


def rechunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks with about ``chunk_bytes`` bytes of ``text``, which must not be null."""
    for batch in batches:
        for row_slice in _slice_texts_by_size(batch["text"], chunk_bytes):
            yield batch[row_slice]


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to chunks of whole texts. Nulls become empty and invalid UTF-8 is replaced."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[row_slice])
                for row_slice in _slice_texts_by_size(texts, chunk_bytes)
            ]
        )

    return arrow_udf(apply_in_chunks, return_type)(make_valid_utf8(empty_if_null(text)))


def build_list_array(
    values: pa.Array | np.ndarray, lengths: np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on whitespace, returning a flat array of ASCII-lowercased words and each text's word count."""
    token_lists = pc.ascii_split_whitespace(
        pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    )
    words = token_lists.flatten()
    counts = token_lists.value_lengths().to_numpy().astype(np.int64)
    is_word = pc.not_equal(words, "")
    if not is_word.false_count:
        return words, counts
    empty_token_rows = np.searchsorted(
        np.cumsum(counts), pc.indices_nonzero(pc.invert(is_word)), side="right"
    )
    return words.filter(is_word), counts - np.bincount(
        empty_token_rows, minlength=len(texts)
    )


def hash_words(
    texts: pa.Array, normalize: Callable[[pa.Array], pa.Array] | None = None
) -> list[np.ndarray]:
    """Return the 64-bit word hashes of each text, in order. Each distinct word is normalized and hashed once."""
    words, counts = split_words(texts)
    encoded = words.dictionary_encode()
    vocab = (normalize(encoded.dictionary) if normalize else encoded.dictionary).cast(
        pa.binary()
    )
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab.to_numpy(zero_copy_only=False)), np.uint64
    )
    return np.split(vocab_hashes[encoded.indices.to_numpy()], np.cumsum(counts))[:-1]


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Return one combined hash for each sliding window of ``n`` consecutive hashes."""
    ngram_count = max(len(hashes) - n + 1, 0)
    combined = hashes[:ngram_count]
    for offset in range(1, n):
        combined = (
            combined * GOLDEN_RATIO_MULTIPLIER + hashes[offset : offset + ngram_count]
        )
    return combined


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a zero-copy view of each sliding 8-byte window as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=1)
