"""Word shingle sets and their prefix-filter signatures under several global orderings.

Each shingle is represented by a 64-bit hash. For two texts of a million words each, the probability of any hash
collision is about one in ten million.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, desc, make_valid_utf8

from bankflow.llm.batches import (
    CHUNK_BYTES,
    GOLDEN_RATIO_MULTIPLIER,
    rechunk_batches,
    hash_words,
    build_list_array,
    apply_text_udf,
    hash_ngrams,
    slice_by_size,
)
from bankflow.llm.columns import empty_if_null

# Maximum number of shingle frequencies sent to every task (9 MB). All other shingles are treated as rare, which affects
# performance but not correctness.
COMMON_SHINGLES = 1 << 20
_COUNT_CHUNK_BYTES = 4 << 20
_FREQUENCY_BITS = 6


def _shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles in ascending order.

    A text with fewer than ``shingle_size`` words is a single shingle, and a text with no words has none.
    """
    for hashes in hash_words(texts):
        shingles = np.sort(hash_ngrams(hashes, min(shingle_size, len(hashes))))
        yield np.delete(shingles, np.flatnonzero(shingles[1:] == shingles[:-1]))


def compare_shingle_sets(left: str, right: str, shingle_size: int) -> Column:
    """Return the ``overlap`` and summed ``sizes`` of the shingle sets of two text columns, which must be non-null."""

    def compare(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        counts = [
            (
                len(np.intersect1d(left_set, right_set, assume_unique=True)),
                len(left_set) + len(right_set),
            )
            for chunk in slice_by_size(
                pc.binary_length(left_texts).to_numpy(), CHUNK_BYTES
            )
            for left_set, right_set in zip(
                _shingle_sets(left_texts[chunk], shingle_size),
                _shingle_sets(right_texts[chunk], shingle_size),
            )
        ]
        return pa.array(counts, pa.struct({"overlap": pa.int64(), "sizes": pa.int64()}))

    return arrow_udf(compare, "struct<overlap:long,sizes:long>")(
        make_valid_utf8(left), make_valid_utf8(right)
    )


@dataclass(frozen=True)
class ShingleOrders:
    """Total orderings of all shingles. Each sorts rare shingles first and breaks ties with a different hash."""

    words: int
    common: np.ndarray
    commonness: np.ndarray

    @classmethod
    def of_corpus(cls, docs: DataFrame, shingle_size: int) -> "ShingleOrders":
        """Find frequent shingles in one pass over the corpus.

        Shingles found in only one text of a batch are dropped before the shuffle.
        """

        def count_repeated_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in rechunk_batches(batches, _COUNT_CHUNK_BYTES):
                chunk_shingles = np.concatenate(
                    list(_shingle_sets(chunk["text"], shingle_size))
                )
                shingles, counts = np.unique(chunk_shingles, return_counts=True)
                yield pa.record_batch(
                    {
                        "shingle": shingles[counts > 1].view(np.int64),
                        "texts": counts[counts > 1],
                    }
                )

        doc_freqs = (
            docs.select(empty_if_null("text").alias("text"))
            .mapInArrow(count_repeated_shingles, "shingle long, texts long")
            .groupBy("shingle")
            .agg(F.sum("texts").alias("texts"))
            .filter("texts > 2")
            .orderBy(desc("texts"), "shingle")
            .limit(COMMON_SHINGLES)
            .toArrow()
        )
        shingles = doc_freqs["shingle"].to_numpy().view(np.uint64)
        order = np.argsort(shingles)
        return cls(
            shingle_size,
            shingles[order],
            np.log2(doc_freqs["texts"].to_numpy()[order]).astype(np.uint8),
        )

    def _rank_bases(self, shingles: np.ndarray) -> np.ndarray:
        bases = np.zeros(len(shingles), np.uint64)
        if len(self.common):
            indices = np.searchsorted(self.common[:-1], shingles)
            bases += self.commonness[indices] * (self.common[indices] == shingles)
        return bases << (64 - _FREQUENCY_BITS)

    def _signatures(
        self, texts: pa.Array, threshold_pct: int, num_orders: int
    ) -> pa.StructArray:
        multipliers = np.cumprod(np.full(num_orders, GOLDEN_RATIO_MULTIPLIER))[:, None]
        sizes, fingerprints, prefixes = [], [], []
        for shingles in _shingle_sets(texts, self.words):
            ranks = (
                self._rank_bases(shingles) | (shingles * multipliers) >> _FREQUENCY_BITS
            )
            max_missing = len(shingles) * (100 - threshold_pct) // 100
            sizes.append(len(shingles))
            fingerprints.append(xxhash.xxh3_128_digest(shingles))
            prefixes.append(np.sort(ranks)[:, : max_missing + 1])
        lengths = np.array([prefix.shape[1] for prefix in prefixes])
        extra_prefixes = np.concatenate(
            [prefix[1:].ravel() for prefix in prefixes]
        ).astype(np.int32)
        columns = {
            "size": pa.array(sizes, pa.int64()),
            "fingerprint": pa.array(fingerprints, pa.binary()),
            "prefix": build_list_array(
                np.concatenate([prefix[0] for prefix in prefixes]).view(np.int64),
                lengths,
            ),
            "further": build_list_array(
                build_list_array(extra_prefixes, np.repeat(lengths, num_orders - 1)),
                np.full(len(texts), num_orders - 1),
            ),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    def signature(
        self, text: Column | str, threshold_pct: int, num_orders: int
    ) -> Column:
        """Return the prefix-filter signature of each text's shingle set.

        The struct holds the set's ``size``, its 128-bit ``fingerprint``, its ``prefix`` under the first ordering, and
        its ``further`` prefixes under the remaining orderings.

        A prefix has one more shingle than a set meeting the similarity threshold can be missing, so the prefixes of two
        similar sets overlap under every ordering. The ``further`` prefixes are truncated to 32 bits per shingle, which
        can only add false positives.
        """
        return_type = "struct<size:long,fingerprint:binary,prefix:array<long>,further:array<array<int>>>"
        return apply_text_udf(
            lambda texts: self._signatures(texts, threshold_pct, num_orders),
            return_type,
            text,
        )
