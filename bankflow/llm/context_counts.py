"""Count every context in a corpus into a table that scales with the corpus, and join those counts with texts.

The table is sharded by context hash, and the texts are split into work units (the ``lot`` column). Predictions for the
most frequent events are broadcast to all tasks (``common_events``). For its remaining distinct events, a work unit
sends one lookup request per shard and receives only the matching predictions. Events are packed many to a row. The
number of shards and work units scales with the amount of text, so no process ever holds all of a large model.

A text's events are several times larger than the text itself. Counting and joining therefore run in passes, each over
a subset of the texts, and the shuffle files of one pass are dropped before the next begins.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructType

from bankflow.llm.batches import rechunk_batches
from bankflow.llm.bit_predictors import (
    NUM_PREDICTORS,
    REPEAT,
    Block,
    ByteCode,
    Predictions,
    iter_blocks,
    count_events,
    iter_histories,
    history_events,
    pad_to_multiple_of_eight,
    get_prediction_sizes,
    compute_predictions,
    run_starts,
    sort_events,
)
from bankflow.llm.columns import empty_if_null, pack_row
from bankflow.llm.common_events import CommonEvents, find_most_common_indices
from bankflow.llm.steps import checkpoint, checkpoint_to
from bankflow.operators.joins import union_all
from bankflow.sources.folders import OwnFolder
from bankflow.sources.scratch import create_scratch_folder

WORK_UNIT_BYTES = 4 << 20
COUNTING_WAVES, JOINING_WAVES = 3, 6
# Inputs of up to this many work units are not worth splitting into multiple passes.
_SMALL_WORK_UNIT_COUNT = 12
_GROUPS_PER_TASK = 4
# Broadcast one common event per _TEXT_PER_COMMON bytes of input, capped at one per _LOT_PER_COMMON bytes of a work unit.
_TEXT_PER_COMMON, _LOT_PER_COMMON = 256, 2
_LARGE_COUNT = 255
# Hashes do not benefit from dictionary encoding or higher compression levels.
_FAST_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.compression.codec.zstd.level": "1",
}
_COUNTS_SCHEMA = "shard long, events binary, times binary"
_PARTIAL_COUNTS_SCHEMA = f"{_COUNTS_SCHEMA}, large binary"
_COMMON_EVENTS_SCHEMA = "events binary, times binary, opinions binary"
_LOOKUP_REQUEST_SCHEMA = "lot long, shard long, events binary"
_LOOKUP_RESPONSE_SCHEMA = "lot long, shard long, opinions binary"
BlockPredictions = Iterator[tuple[Block, Predictions]]


def _group_round_robin(
    rows: DataFrame, group_id: Column, num_groups: int
) -> GroupedData:
    """Group rows by an ID below ``num_groups``. Groups are few and large, so partition round-robin, not by hash."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        num_groups, num_cores * math.ceil(num_groups / (num_cores * _GROUPS_PER_TASK))
    )
    return (
        rows.withColumn("group", group_id.cast("int"))
        .repartitionById(num_partitions, "group")
        .groupBy("group")
    )


def _texts(work_unit: pa.Table) -> pa.Array:
    return pc.struct_field(work_unit["row"], "text").fill_null("").combine_chunks()


def _pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack values into a binary array with one row per pair of consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _unpack(rows: pa.ChunkedArray, kind: type) -> np.ndarray:
    """Unpack binary rows into a flat array of dtype ``kind``. Values are not copied if there is only one chunk."""
    if not pc.sum(pc.binary_length(rows)).as_py():
        return np.empty(0, kind)
    rows = (rows.chunk(0) if rows.num_chunks == 1 else rows.combine_chunks()).cast(
        pa.large_binary()
    )
    _, offsets, values = rows.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [rows.offset, rows.offset + len(rows)]
    ]
    return np.frombuffer(values[start:end], kind)


def _get_shard_bounds(events: np.ndarray, shards: int) -> np.ndarray:
    """Return the shard boundaries in a sorted event array. All events of a context fall in the same shard."""
    lower_bounds = (np.arange(shards, dtype=np.uint64) << 32) // shards << 32
    return np.append(np.searchsorted(events, lower_bounds), len(events))


def _split_by_shard(events: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the IDs and boundaries of the non-empty shards in a sorted event array."""
    bounds = _get_shard_bounds(events, shards)
    shard_ids = np.flatnonzero(np.diff(bounds))
    return shard_ids, np.append(bounds[shard_ids], len(events))


def iter_shard_counts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the sorted events and their counts for each row of a counts table."""
    for batch in batches:
        for events, counts in zip(batch["events"], batch["times"]):
            counts = zstandard.decompress(counts.as_buffer())
            yield np.frombuffer(events.as_buffer(), np.uint64), np.frombuffer(
                counts, np.int64
            )


def _encode_shard_counts(
    events: np.ndarray, counts: np.ndarray, shards: int
) -> list[pa.Array]:
    """Encode each shard's ``events``, one-byte saturated counts (``times``) and overflow counts (``large``)."""
    bounds = _get_shard_bounds(events, shards)
    overflow_indices = np.flatnonzero(counts >= _LARGE_COUNT)
    capped_counts = counts.astype(np.uint8)
    capped_counts[overflow_indices] = _LARGE_COUNT
    return [
        _pack(events, bounds),
        _pack(capped_counts, bounds),
        _pack(counts.take(overflow_indices), np.searchsorted(overflow_indices, bounds)),
    ]


def _compute_partial_counts(
    shards: int, lot_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in rechunk_batches(batches, lot_bytes):
        encoded_runs = (
            _encode_shard_counts(events, counts, shards)
            for events, counts in count_events(chunk["text"])
        )
        columns = [
            pc.binary_join_element_wise(*parts, b"") for parts in zip(*encoded_runs)
        ]
        partial_counts = pa.record_batch(
            [np.arange(shards), *columns], ["shard", "events", "times", "large"]
        )
        has_events = pc.not_equal(partial_counts["events"], b"")
        yield (
            partial_counts.filter(has_events)
            if has_events.false_count
            else partial_counts
        )


def _merge_shard_counts(key: tuple, shard: pa.Table) -> pa.Table:
    """Merge a shard's ``_compute_partial_counts`` rows with its existing row, the only one with a null ``large``."""
    partial_rows = shard.filter(shard["large"].is_valid())
    existing_rows = shard.filter(shard["large"].is_null())
    counts = _unpack(partial_rows["times"], np.uint8).astype(np.uint32)
    counts[counts == _LARGE_COUNT] = _unpack(partial_rows["large"], np.uint32)
    partial_counts = _unpack(partial_rows["events"], np.uint64), counts
    events, counts = map(
        np.concatenate,
        zip(partial_counts, *iter_shard_counts(existing_rows.to_batches())),
    )
    events, order = sort_events(events)
    starts = run_starts(events)
    prefix_sums = np.cumulative_sum(
        counts.take(order, mode="clip"), dtype=np.int64, include_initial=True
    )
    totals = np.diff(prefix_sums.take(starts), append=prefix_sums[-1])
    row = {
        "events": [events.take(starts).tobytes()],
        "times": [zstandard.compress(totals.tobytes(), 1)],
    }
    return pa.table({"shard": [key[0].as_py()], **row})


def _common(
    limit: int, code: ByteCode, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for events, counts in iter_shard_counts(batches):
        top_indices = find_most_common_indices(events, counts, limit)
        if len(top_indices):
            columns = (
                events[top_indices],
                counts[top_indices],
                compute_predictions(events[top_indices], events, counts, code),
            )
            yield pa.record_batch(
                [[column.tobytes()] for column in columns],
                ["events", "times", "opinions"],
            )


def _build_lookup_requests(
    shards: int, common_events: CommonEvents, work_unit: pa.Table
) -> pa.Table:
    event_arrays = (
        events
        for *_, symbols, history in iter_histories(_texts(work_unit))
        for events in history_events(history, symbols)
    )
    rare_events = np.concatenate(
        [events.take(common_events.find(events)[1]) for events in event_arrays]
    )
    rare_events.sort()
    rare_events = rare_events.take(run_starts(rare_events))
    shard_ids, bounds = _split_by_shard(rare_events, shards)
    return pa.table(
        {
            "lot": pa.repeat(work_unit["lot"][0], len(shard_ids)),
            "shard": shard_ids,
            "events": _pack(rare_events, bounds),
        }
    )


def _unique_with_inverse(events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct events and the index of each input event among them."""
    events, order = sort_events(events)
    inverse = np.zeros(len(events), np.int32)
    inverse[order[1:]] = np.cumsum(events[1:] != events[:-1], dtype=np.int32)
    return events.take(run_starts(events)), inverse


def _build_lookup_responses(
    code: ByteCode, requests: pa.Table, shard_counts: pa.Table
) -> pa.Table:
    predictions = pa.array([], pa.binary())
    if requests.num_rows:
        requested_events, inverse = _unique_with_inverse(
            _unpack(requests["events"], np.uint64)
        )
        events, counts = next(
            iter_shard_counts(shard_counts.to_batches()),
            (np.empty(0, np.uint64), np.empty(0, np.int64)),
        )
        offsets = np.append(0, np.cumsum(get_prediction_sizes(requested_events, code)))
        _, value_offsets, values = (
            _pack(compute_predictions(requested_events, events, counts, code), offsets)
            .take(inverse)
            .buffers()
        )
        request_offsets = (
            np.append(0, np.cumsum(pc.binary_length(requests["events"]).to_numpy()))
            // requested_events.itemsize
        )
        predictions = _pack(
            np.frombuffer(values, np.int8),
            np.frombuffer(value_offsets, np.int32).take(request_offsets),
        )
    return requests.select(["lot", "shard"]).append_column("opinions", predictions)


def _iter_block_predictions(
    texts: pa.Array, responses: pa.Table, code: ByteCode, common_events: CommonEvents
) -> BlockPredictions:
    """Pair blocks with predictions. Sorted by shard, responses align with the distinct rare events and need no keys."""
    block_slots, unresolved, rare_events = [], [], []
    for block in iter_blocks(texts):
        slots = np.empty((NUM_PREDICTORS, len(block.symbols)), np.uint32)
        slots[REPEAT] = common_events.repeat_slots.take(block.repeat_cases())
        for predictor_slots, events in zip(
            slots, history_events(block.history, block.symbols)
        ):
            predictor_slots[:], missing = common_events.find(events)
            unresolved.append((predictor_slots, missing))
            rare_events.append(events.take(missing))
        block_slots.append((block, slots))
    requested_events, inverse = _unique_with_inverse(np.concatenate(rare_events))
    sizes = get_prediction_sizes(requested_events, code)
    offsets = (
        (np.cumsum(sizes) - sizes + len(common_events.values))
        .astype(np.uint32)
        .take(inverse)
    )
    for (predictor_slots, missing), resolved_slots in zip(
        unresolved, np.split(offsets, np.cumsum([len(part) for part in rare_events]))
    ):
        predictor_slots[missing] = resolved_slots
    values = np.concatenate(
        [
            common_events.values,
            pad_to_multiple_of_eight(
                _unpack(responses.sort_by("shard")["opinions"], np.int8)
            ),
        ]
    )
    return ((block, Predictions(values, slots)) for block, slots in block_slots)


@dataclass(frozen=True)
class LookupBatch:
    """One pass over ``lots`` work units: input ``rows`` (``row`` struct, ``lot`` ID) and responses (``answers``)."""

    rows: DataFrame
    answers: DataFrame
    lots: int

    def apply(
        self, func: Callable[[pa.Table, pa.Table], pa.Table], schema: StructType | str
    ) -> DataFrame:
        grouped_rows, grouped_responses = (
            _group_round_robin(df, col("lot"), self.lots)
            for df in (self.rows, self.answers)
        )
        return checkpoint(
            grouped_rows.cogroup(grouped_responses).applyInArrow(func, schema), "wave"
        )


@dataclass(frozen=True)
class Lots:
    """Texts joined with counts. ``waves`` has one batch per pass; ``common`` broadcasts the ``CommonEvents`` fields."""

    waves: list[LookupBatch]
    code: ByteCode
    common: Broadcast

    @property
    def rows(self) -> DataFrame:
        return union_all(batch.rows for batch in self.waves)

    def answered(self) -> "Lots":
        """Return a copy with the lookup responses checkpointed, for reuse across several ``apply`` calls."""
        return replace(
            self,
            waves=[
                replace(batch, answers=checkpoint(batch.answers, "answers"))
                for batch in self.waves
            ],
        )

    def apply(
        self,
        func: Callable[[pa.Table, BlockPredictions], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Call ``func`` on each work unit, passing its rows and its text blocks paired with their predictions."""
        code, common_broadcast = self.code, self.common

        def process_work_unit(work_unit: pa.Table, responses: pa.Table) -> pa.Table:
            return func(
                work_unit,
                _iter_block_predictions(
                    _texts(work_unit),
                    responses,
                    code,
                    CommonEvents(*common_broadcast.value),
                ),
            )

        return union_all(batch.apply(process_work_unit, schema) for batch in self.waves)


@dataclass(frozen=True)
class ContextCounts:
    """Event counts, stored in a ``table`` with one row per shard. ``lot_bytes`` does not affect the counts."""

    table: DataFrame
    shards: int
    lot_bytes: int
    _folder: OwnFolder | None = None

    @classmethod
    def of(cls, texts: DataFrame, lot_bytes: int = WORK_UNIT_BYTES) -> "ContextCounts":
        total_bytes = (
            texts.select(F.sum(octet_length(empty_if_null("text")) + 1)).first()[0] or 1
        )
        num_passes = min(
            math.ceil(total_bytes / (_SMALL_WORK_UNIT_COUNT * lot_bytes)),
            COUNTING_WAVES,
        )
        empty_df = texts.sparkSession.createDataFrame([], _COUNTS_SCHEMA).limit(0)
        counts = cls(empty_df, math.ceil(total_bytes / (2 * lot_bytes)), lot_bytes)
        for pass_index in range(num_passes):
            previous_counts = counts
            counts = counts.including(
                texts.filter(pmod(xxhash64("text"), lit(num_passes)) == pass_index)
            )
            previous_counts.discard()
        return counts

    def including(self, texts: DataFrame) -> "ContextCounts":
        """Return new counts with ``texts`` added in a single pass, keeping the same sharding."""
        count_partition = partial(_compute_partial_counts, self.shards, self.lot_bytes)
        partial_counts = texts.select(empty_if_null("text").alias("text")).mapInArrow(
            count_partition, _PARTIAL_COUNTS_SCHEMA
        )
        combined_df = partial_counts.unionByName(self.table, allowMissingColumns=True)
        merged_df = _group_round_robin(
            combined_df, col("shard"), self.shards
        ).applyInArrow(_merge_shard_counts, _COUNTS_SCHEMA)
        folder = create_scratch_folder(texts.sparkSession, "contexts")
        return replace(
            self,
            table=checkpoint_to(merged_df, folder, **_FAST_PARQUET_OPTIONS),
            _folder=folder,
        )

    def discard(self) -> None:
        """Delete the table's scratch folder. This instance becomes unusable, but counts derived from it stay valid."""
        if self._folder:
            self._folder.remove()

    def look_up(self, docs: DataFrame, code: ByteCode, *exclude_cols: str) -> Lots:
        """Join rows with the counts. Each pass scans all the counts, so relatively small inputs use fewer passes."""
        indexed_df = docs.select(
            pack_row(docs, *exclude_cols), monotonically_increasing_id().alias("row_id")
        )
        bucket = pmod(F.hash("row_id"), lit(JOINING_WAVES))
        sized_df = indexed_df.withColumns(
            {"size": octet_length(empty_if_null("row.text")) + 1, "share": bucket}
        )
        partitioned_df = checkpoint_to(
            sized_df, create_scratch_folder(docs.sparkSession, "lots"), "share"
        )
        total_bytes = partitioned_df.select(F.sum("size")).first()[0] or 1
        common_broadcast = self._common_events(
            min(total_bytes // _TEXT_PER_COMMON, self.lot_bytes // _LOT_PER_COMMON),
            code,
        )
        bytes_per_pass = (
            max(_SMALL_WORK_UNIT_COUNT, 2 * self.shards // JOINING_WAVES)
            * self.lot_bytes
        )
        buckets_per_pass = max(JOINING_WAVES * bytes_per_pass // total_bytes, 1)
        lookup_batches = []
        for first_bucket in range(0, JOINING_WAVES, buckets_per_pass):
            buckets = range(
                first_bucket, min(first_bucket + buckets_per_pass, JOINING_WAVES)
            )
            num_work_units = math.ceil(
                total_bytes * len(buckets) / (JOINING_WAVES * self.lot_bytes)
            )
            work_unit_id = pmod(xxhash64("row_id"), lit(num_work_units)).alias("lot")
            rows = partitioned_df.filter(col("share").isin(*buckets)).select(
                "row", work_unit_id
            )
            lookup_batches.append(
                LookupBatch(
                    rows,
                    self._answers(rows, num_work_units, code, common_broadcast),
                    num_work_units,
                )
            )
        return Lots(lookup_batches, code, common_broadcast)

    def _common_events(self, limit: int, code: ByteCode) -> Broadcast:
        """Broadcast the most frequent events. Events are sharded by hash, so each shard gets an equal quota."""
        top_events = self.table.mapInArrow(
            partial(_common, limit // self.shards, code), _COMMON_EVENTS_SCHEMA
        ).toArrow()
        common_events = CommonEvents.of(
            *map(_unpack, top_events.columns, (np.uint64, np.int64, np.int8)), code
        )
        # Broadcast a plain tuple, since the class can only be unpickled where this package is installed.
        return self.table.sparkSession.sparkContext.broadcast(tuple(common_events))

    def _answers(
        self,
        rows: DataFrame,
        num_work_units: int,
        code: ByteCode,
        common_broadcast: Broadcast,
    ) -> DataFrame:
        """Look up rare events. If work units far outnumber shards, salt the requests and replicate each shard."""
        shards = self.shards
        num_replicas = math.ceil(num_work_units / (2 * self.shards))
        requests = _group_round_robin(rows, col("lot"), num_work_units).applyInArrow(
            lambda work_unit: _build_lookup_requests(
                shards, CommonEvents(*common_broadcast.value), work_unit
            ),
            _LOOKUP_REQUEST_SCHEMA,
        )
        replicated_counts = self.table.withColumn(
            "team", explode(sequence(lit(0).cast("long"), lit(num_replicas - 1)))
        )
        grouped_requests, grouped_counts = (
            _group_round_robin(
                df, col("shard") * num_replicas + col("team"), shards * num_replicas
            )
            for df in (
                requests.withColumn("team", col("lot") % num_replicas),
                replicated_counts,
            )
        )
        return grouped_requests.cogroup(grouped_counts).applyInArrow(
            lambda shard_requests, shard_counts: _build_lookup_responses(
                code, shard_requests, shard_counts
            ),
            _LOOKUP_RESPONSE_SCHEMA,
        )
