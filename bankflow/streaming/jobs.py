"""Shared infrastructure for incremental jobs: checkpointing and on-demand or scheduled execution."""

from abc import ABC, abstractmethod
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from bankflow.entities import Entity
from bankflow.sources.folders import LISTING_SCHEMA, list_files, without_wildcards
from bankflow.sources.tables import Table
from bankflow.sources.warehouse import Warehouse

EVERY_MINUTE = "1 minute"
# Backlogs are processed in batches of at most this size, which bounds each shuffle and the work lost on failure.
MAX_BATCH_BYTES = 1 << 40
# Each batch adds a file to a job's metadata table. Compact after this many batches (one day at one per minute).
BATCHES_BETWEEN_MERGES = 1440


def _file_stream(
    spark: SparkSession, max_batch_bytes: int, in_order: bool
) -> DataStreamReader:
    """Create a file stream reader.

    Spark ignores files more than ``maxFileAge`` older than the newest one. That would drop late files, so the limit
    is effectively disabled unless files arrive in order.
    """
    max_age = "30d" if in_order else "36500d"
    return spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=max_age, maxBytesPerTrigger=max_batch_bytes
    )


def stream_new_files(
    spark: SparkSession, pattern: str, max_batch_bytes: int, in_order: bool = False
) -> DataFrame:
    """Stream the ``path`` of each new file without opening it, so the job can decide how to read it."""
    return (
        _file_stream(spark, max_batch_bytes, in_order)
        .load(pattern, "binaryFile", LISTING_SCHEMA)
        .select("path")
    )


def append_batch_metadata(table: Table, metadata_df: DataFrame, batch_id: int) -> None:
    """Append a batch's metadata rows, periodically compacting the table to avoid accumulating small files."""
    table.append_batch(metadata_df, batch_id)
    if (batch_id + 1) % BATCHES_BETWEEN_MERGES == 0:
        table.rewrite(lambda df: df.hint("rebalance"))


@dataclass(frozen=True)
class ChangeFeed:
    """A feed of the rows added to an append-only Parquet directory, starting from its first row.

    When backed by a ``table``, the feed continues across compaction and truncation.
    """

    spark: SparkSession
    entity: Entity
    path: str
    max_batch_bytes: int = MAX_BATCH_BYTES
    table: Table | None = None

    @classmethod
    def of_raw(
        cls,
        warehouse: Warehouse,
        entity: Entity,
        max_batch_bytes: int = MAX_BATCH_BYTES,
    ) -> "ChangeFeed":
        raw_table = warehouse.raw(entity)
        return cls(
            warehouse.spark, entity, raw_table.folder.path, max_batch_bytes, raw_table
        )

    def rows(self, consumer: "IncrementalJob") -> DataFrame:
        reader = _file_stream(
            self.spark, self.max_batch_bytes, in_order=bool(self.table)
        )
        return reader.schema(self.entity.feed_schema).parquet(self._pattern(consumer))

    def files(self, consumer: "IncrementalJob") -> DataFrame:
        """Stream the feed as one ``path`` per file, to be passed to ``read``."""
        return stream_new_files(
            self.spark,
            self._pattern(consumer),
            self.max_batch_bytes,
            in_order=bool(self.table),
        )

    def files_so_far(self, consumer: "IncrementalJob") -> DataFrame:
        return list_files(self.spark, self._pattern(consumer))

    def read(self, paths: Iterable[str]) -> DataFrame:
        return self.spark.read.schema(self.entity.feed_schema).parquet(
            *map(without_wildcards, paths)
        )

    def _pattern(self, consumer: "IncrementalJob") -> str:
        """Return the consumer's path pattern, saving its starting table version on first use.

        Data compacted after that version is read from the original files.
        """
        if not self.table:
            return self.path
        start_version_dir = (
            consumer.warehouse.positions / f"{consumer.name}.joined" / self.entity.name
        )
        if not start_version_dir.names():
            (start_version_dir / str(self.table.version)).create()
        return self.table.arrivals_since(int(start_version_dir.names()[0]))


class IncrementalJob(ABC):
    """A named stream consumer that tracks its progress with a streaming checkpoint in the warehouse.

    Spark commits a batch only after ``process`` returns. A failed batch is therefore replayed, so ``process`` must
    be idempotent.
    """

    output_mode = "append"

    def __init__(self, warehouse: Warehouse, name: str):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.name = name

    @abstractmethod
    def stream(self) -> DataFrame:
        """Return the streaming DataFrame that the job consumes."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def run(self) -> None:
        """Process all available input, then stop."""
        query = self._start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def start(self, interval: str = EVERY_MINUTE) -> StreamingQuery:
        """Start the job in the background, polling for new input at the given trigger interval."""
        query = self._start(processingTime=interval)
        self.warehouse.standing_jobs.append(query)
        return query

    def _start(self, **trigger_options) -> StreamingQuery:
        return (
            self.stream()
            .writeStream.queryName(f"{self.warehouse.name}.{self.name}")
            .outputMode(self.output_mode)
            .option("checkpointLocation", (self.warehouse.positions / self.name).path)
            .foreachBatch(self.process)
            .trigger(**trigger_options)
            .start()
        )
