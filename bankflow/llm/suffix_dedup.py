"""Exact deduplication of long substrings using a distributed suffix array.

1. Each window is represented by its minimizer, the suffix with the smallest hash: about one per 128 bytes of text.
2. A suffix with a unique core fingerprint cannot match any other, so it is filtered out before the shuffle.
3. The rest are range-partitioned by their leading bytes, using sampled boundaries. Each partition is sorted with
   multikey quicksort and adjacent suffixes are compared (``suffix_sort``). Equal suffixes are partitioned by position,
   so very frequent passages do not cause skew.
4. The first and last runs of each partition are compared across partition boundaries: step 3 is repeated on their
   suffixes at the next smaller stride, and at a stride of 1 the boundary suffixes are compared directly.

Hashes only select the candidates to sort. Every removal is verified by byte comparison, and no duplicate is missed.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    length,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    substring,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from bankflow.llm.batches import (
    GOLDEN_RATIO_MULTIPLIER,
    rechunk_batches,
    sliding_uint64_view,
)
from bankflow.llm.columns import empty_if_null
from bankflow.llm.steps import checkpoint
from bankflow.llm.suffix_sort import SuffixBucket, Suffixes, next_stride
from bankflow.operators.joins import union_all
from bankflow.operators.skew import lookup_join

# Each row is either a repeated span from ``start`` to ``end``, or a pending ``suffix`` at ``start`` that still needs
# sorting. For a pending suffix, ``lead`` holds the preceding bytes covered by its windows.
_FINDINGS_SCHEMA = pa.schema(
    {
        "row_id": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "lead": pa.binary(),
        "suffix": pa.binary(),
    }
)
_CORE_COUNTS_SCHEMA = pa.schema(
    {"text_key": pa.int64(), "core": pa.int64(), "times": pa.int32()}
)
Batches = Iterator[pa.RecordBatch]


def _map_in_arrow(
    df: DataFrame, func: Callable[[Batches], Iterable[list[tuple]]], schema: pa.Schema
) -> DataFrame:
    def map_batches(batches: Batches) -> Batches:
        for records in func(batches):
            if records:
                yield pa.record_batch(list(zip(*records)), schema)

    return df.mapInArrow(map_batches, from_arrow_schema(schema))


def _sample_suffixes(
    text: bytes, window: int, stride: int
) -> Iterator[tuple[int, int, int, int]]:
    """Yield each minimizer's core fingerprint and position, the start of its first window and the end of its last."""
    if len(text) < window:
        return
    num_windows = len(text) - window + 1
    prefixes = sliding_uint64_view(text)[: num_windows + stride - 1]
    minimizers = (prefixes * GOLDEN_RATIO_MULTIPLIER) >> 32 << 32 | np.arange(
        len(prefixes), dtype=np.uint64
    )
    for power in range(stride.bit_length() - 1):
        minimizers = np.minimum(minimizers[: -(1 << power)], minimizers[1 << power :])
    starts = np.append(0, np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1)
    ends = np.append(starts[1:], num_windows) + window - 1
    for pos, start, end in zip(
        minimizers[starts].astype(np.uint32).tolist(), starts.tolist(), ends.tolist()
    ):
        yield xxhash.xxh3_64_intdigest(
            text[pos : pos + window - stride + 1]
        ) >> 1, pos, start, end


def _count_cores(batches: Batches, window: int, stride: int) -> Iterator[list[tuple]]:
    for chunk in rechunk_batches(batches):
        yield [
            (row["text_key"], core, count)
            for row in chunk.to_pylist()
            for core, count in Counter(
                sample[0] for sample in _sample_suffixes(row["text"], window, stride)
            ).items()
        ]


def _extract_candidate_suffixes(
    batches: Batches, window: int, stride: int
) -> Iterator[list[tuple]]:
    """Yield each text's distinct suffixes that have a shared core.

    If a suffix repeats within a text, emit spans for both the repeat and its first occurrence immediately.
    """
    for chunk in rechunk_batches(batches):
        findings = []
        for row in chunk.to_pylist():
            row_id, text, shared_cores, seen, spans = (
                row["row_id"],
                row["text"],
                set(row["cores"]),
                {},
                set(),
            )
            for core, pos, window_start, end in _sample_suffixes(text, window, stride):
                if core in shared_cores:
                    shift = pos - seen.setdefault(
                        (text[window_start:pos], text[pos:end]), pos
                    )
                    if shift:
                        spans |= {
                            (window_start, end),
                            (window_start - shift, end - shift),
                        }
            findings += [
                (row_id, pos, None, lead, suffix)
                for (lead, suffix), pos in seen.items()
            ]
            findings += [(row_id, start, end, None, None) for start, end in spans]
        yield findings


def _sort_bucket(batches: Batches, window: int, stride: int) -> Iterator[list[tuple]]:
    """Sort one range partition and yield its repeated spans, then the next-stride suffixes of its boundary runs."""
    rows = [
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    ]
    if not rows:
        return
    row_ids, starts, leads, suffixes = zip(*rows)
    data = b"".join(map(bytes.__add__, leads, suffixes))
    lead_lengths = np.array(list(map(len, leads)))
    suffix_lengths = np.array(list(map(len, suffixes)))
    positions = np.cumsum(lead_lengths + suffix_lengths) - suffix_lengths
    text_shifts = np.array(starts) - positions
    bucket = SuffixBucket(
        data,
        Suffixes(
            np.arange(len(rows)), positions, window - suffix_lengths, lead_lengths
        ),
        window,
        stride,
    )
    spans = zip(
        row_ids,
        (bucket.starts + text_shifts).tolist(),
        (bucket.ends + text_shifts).tolist(),
    )
    yield [
        (row_id, start, end, None, None) for row_id, start, end in spans if start < end
    ]
    for chunk in bucket.edges.split(next_stride(stride)):
        yield [
            (
                row_ids[origin],
                pos + int(text_shifts[origin]),
                None,
                data[pos - far : pos],
                data[pos : pos + window - near],
            )
            for origin, pos, near, far in zip(*(column.tolist() for column in chunk))
        ]


def _with_shared_cores(docs: DataFrame, window: int, stride: int) -> DataFrame:
    """Return each text as bytes, with a ``row_id`` and its ``cores`` that repeat in the corpus (null if none)."""
    text_key = xxhash64("doc_id", "text").alias("text_key")
    texts = docs.select(
        "doc_id", text_key, empty_if_null("text").cast("binary").alias("text")
    )
    cores = checkpoint(
        _map_in_arrow(
            texts.drop("doc_id"),
            partial(_count_cores, window=window, stride=stride),
            _CORE_COUNTS_SCHEMA,
        ),
        "cores",
    )
    repeated_cores = (
        cores.groupBy("core")
        .agg(F.sum("times").alias("times"))
        .where("times > 1")
        .select("core")
    )
    cores_by_text = lookup_join(cores, repeated_cores, "core", "left_semi").groupBy(
        "text_key"
    )
    shared_cores = checkpoint(
        cores_by_text.agg(collect_set("core").alias("cores")), "shared-cores"
    )
    row_id = monotonically_increasing_id().alias("row_id")
    return checkpoint(
        texts.join(shared_cores, "text_key", "left").select(
            row_id, "doc_id", "text", "cores"
        ),
        "texts",
    )


def _find_repeated_spans(
    candidates: DataFrame, window: int, stride: int, bucket_size: int
) -> DataFrame:
    """Return spans (``row_id``, ``start``, ``end``) whose union covers exactly the repeated windows."""
    min_buckets = int(candidates.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    extract_suffixes = partial(
        _extract_candidate_suffixes, window=window, stride=stride
    )
    findings = [
        checkpoint(
            _map_in_arrow(
                candidates.select("row_id", "text", "cores"),
                extract_suffixes,
                _FINDINGS_SCHEMA,
            ),
            "suffixes",
        )
    ]
    strides = [stride]
    while strides[-1] > 1:
        strides.append(next_stride(strides[-1]))
    for stride in strides:
        pending = (
            findings[-1]
            .where("end IS NULL")
            .select("row_id", "start", "lead", "suffix")
        )
        num_buckets = max(min_buckets, math.ceil(pending.count() / bucket_size))
        partitioned = pending.repartitionByRange(
            num_buckets, "suffix", "lead", "row_id", "start"
        )
        sort_partition = partial(_sort_bucket, window=window, stride=stride)
        findings.append(
            checkpoint(
                _map_in_arrow(partitioned, sort_partition, _FINDINGS_SCHEMA), "sorted"
            )
        )
    boundary_suffixes = (
        findings[-1]
        .where("end IS NULL")
        .withColumn("copies", F.count("*").over(Window.partitionBy("suffix")))
    )
    boundary_spans = boundary_suffixes.where("copies > 1").select(
        "row_id", "start", (col("start") + window).alias("end")
    )
    return union_all(
        [
            *(
                df.where("end IS NOT NULL").select(boundary_spans.columns)
                for df in findings
            ),
            boundary_spans,
        ]
    )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted ``spans`` array for each text."""
    window_spec = Window.partitionBy("row_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", col("start") > prev_max_end)
        .withColumn("span_no", count_if("opens").over(window_spec))
        .groupBy("row_id", "span_no")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("row_id")
        .agg(sort_array(collect_list("span")).alias("spans"))
    )


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 400, bucket_size: int = 30_000
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once in the corpus.

    Return each row's ``doc_id``, its UTF-8 length ``n_bytes``, the maximal removed ``spans`` (zero-based, end
    exclusive) and the ``kept`` bytes, which may start or end inside a multi-byte character. All occurrences are
    removed, including overlapping ones within a text, and matches never cross document boundaries. Each task holds
    about ``bucket_size`` suffixes.

    Null texts are treated as empty. Each row is a separate document regardless of its id, so duplicate rows count as
    repeats of each other. Other columns are ignored, and empty input produces an empty result.
    """
    if min_bytes < 24:
        raise ValueError("min_bytes must be at least 24")
    stride = 1 << (2 * min_bytes // 3).bit_length() - 1
    texts = _with_shared_cores(docs, min_bytes, stride)
    candidates = texts.where("cores IS NOT NULL")
    unique_texts = texts.where("cores IS NULL")
    spans = _merge_overlapping_spans(
        _find_repeated_spans(candidates, min_bytes, stride, bucket_size)
    )
    gap_starts = array_prepend(col("spans.end"), lit(0).cast("long"))
    gap_ends = array_append(col("spans.start"), col("n_bytes"))
    gaps = zip_with(
        gap_starts,
        gap_ends,
        lambda start, end: substring("text", start + 1, end - start).cast("string"),
    )
    return (
        candidates.join(spans, "row_id", "left")
        .unionByName(unique_texts, allowMissingColumns=True)
        .withColumns(
            {
                "spans": coalesce("spans", array()),
                "n_bytes": length("text").cast("long"),
            }
        )
        .select(
            "doc_id",
            "n_bytes",
            "spans",
            array_join(gaps, "").cast("binary").alias("kept"),
        )
    )
