"""Promote newly loaded rows from the raw zone to clustered staging tables exactly once."""

from collections.abc import Mapping
from datetime import datetime
from threading import RLock
from typing import Self
from uuid import UUID

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, count, desc, lit, when
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from bankflow.entities import ENTITIES, Entity
from bankflow.functions.literals import timestamp_ntz_literal
from bankflow.operators.joins import union_all
from bankflow.sources.warehouse import Warehouse
from bankflow.streaming.jobs import (
    EVERY_MINUTE,
    ChangeFeed,
    IncrementalJob,
    append_batch_metadata,
)


class Promotion(IncrementalJob):
    """Appends a change feed to its entity's staging table and records the run history.

    Rows are not deduplicated: a key that is delivered twice is staged twice. Values are unchanged, except for the
    columns overridden by ``corrections``. A run is recorded on completion and counts all rows promoted since the last
    recorded run, across all of its batches and any earlier failed attempt.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        feed: ChangeFeed,
        corrections: Mapping[str, Column] | None = None,
    ):
        super().__init__(warehouse, f"promote_{feed.entity.name}")
        self.staging = warehouse.staging(feed.entity)
        self._runs = warehouse.promotion_runs(feed.entity)
        self._taken = warehouse.promoted_files(feed.entity)
        self._feed = feed
        self._corrections = dict(corrections or {})
        self._is_standing = False
        self._recording = RLock()

    @classmethod
    def of_raw(
        cls,
        warehouse: Warehouse,
        entity: Entity,
        corrections: Mapping[str, Column] | None = None,
    ) -> Self:
        """Create a promotion job that reads from the entity's raw table in this warehouse."""
        return cls(warehouse, ChangeFeed.of_raw(warehouse, entity), corrections)

    def stream(self) -> DataFrame:
        return self._feed.files(self)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with self._recording:
            self.staging.append_batch(
                self._rows_of(batch_df).withColumns(self._corrections), batch_id
            )
            append_batch_metadata(self._taken, batch_df.coalesce(1), batch_id)
            if self._is_standing:
                self.record_run(datetime.now())

    def read(self) -> DataFrame:
        return self.staging.read().select(*self._feed.entity.columns)

    def run(self, scheduled_time: datetime | None = None) -> None:
        """Promote all pending rows. A scheduler passes the same ``scheduled_time`` when it retries a run."""
        scheduled_time, self._is_standing = scheduled_time or datetime.now(), False
        super().run()
        self.record_run(scheduled_time)

    def start(self, interval: str = EVERY_MINUTE) -> StreamingQuery:
        self._is_standing = True
        query = super().start(interval)
        self.spark.streams.addListener(_IdleRunListener(self, query))
        return query

    def pending(self) -> DataFrame:
        """Return the rows the next run will promote, reading only their files and without advancing the checkpoint."""
        pending_files_df = self._feed.files_so_far(self).join(
            self._taken.read(), "path", "left_anti"
        )
        return self._rows_of(pending_files_df).select(*self._feed.entity.columns)

    def has_pending(self) -> bool:
        return not self.pending().isEmpty()

    def record_run(self, scheduled_time: datetime) -> None:
        """Add a run to the history. A retry of the last recorded run adds its row count to the existing record."""
        with self._recording:
            last_run = None if self._runs.is_blank() else self._last_run()
            is_retry = bool(last_run) and last_run.scheduled_time == scheduled_time
            run_no = last_run.run_no + (not is_retry) if last_run else 1
            rows_moved = count("*") + (last_run.rows_moved if is_retry else 0)
            run_df = self.staging.batches_after(
                last_run.batch_id if last_run else -1
            ).select(
                lit(self._feed.entity.name).alias("entity"),
                lit(run_no).alias("run_no"),
                timestamp_ntz_literal(scheduled_time).alias("scheduled_time"),
                when(rows_moved > 0, "SUCCEEDED").otherwise("SKIPPED").alias("state"),
                rows_moved.alias("rows_moved"),
                lit(self.staging.last_batch_id()).alias("batch_id"),
            )
            if not is_retry:
                append_batch_metadata(self._runs, run_df, run_no)
            elif self.staging.last_batch_id() != last_run.batch_id:
                self._runs.rewrite(
                    lambda history_df: history_df.filter(col("run_no") != run_no).union(
                        run_df
                    )
                )

    def _last_run(self) -> Row:
        """Return the latest run from its batch file, falling back to the full history if that has been compacted."""
        return (
            self._runs.last_batch().first()
            or self._runs.read().orderBy(desc("run_no")).first()
        )

    def _rows_of(self, files_df: DataFrame) -> DataFrame:
        """Read the listed files. Only their paths are collected to the driver, as Spark requires to plan any scan."""
        return self._feed.read(row.path for row in files_df.collect())


class _IdleRunListener(StreamingQueryListener):
    """Records skipped runs for a background promotion job, since Spark starts no batch when there is no new input.

    Spark reports an idle stream at most every ten seconds by default, so shorter trigger intervals record only some
    of the skipped runs.
    """

    def __init__(self, promotion: Promotion, query: StreamingQuery):
        self._promotion = promotion
        self._query = query

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        if "addBatch" not in event.progress.durationMs:
            self._record_idle_run(event.progress.runId)

    def onQueryIdle(self, event) -> None:
        self._record_idle_run(event.runId)

    def onQueryTerminated(self, event) -> None:
        if str(event.runId) == self._query.runId:
            self._promotion.spark.streams.removeListener(self)

    def _record_idle_run(self, run_id: UUID) -> None:
        if str(run_id) == self._query.runId and self._query.isActive:
            self._promotion.record_run(datetime.now())


def get_run_history(warehouse: Warehouse) -> DataFrame:
    """Return the state and row count of every promotion run across all entities, ordered by scheduled time."""
    return (
        union_all(warehouse.promotion_runs(entity).read() for entity in ENTITIES)
        .select(
            "entity", col("run_no").cast("int"), "scheduled_time", "state", "rows_moved"
        )
        .orderBy("scheduled_time", "entity", "run_no")
    )
