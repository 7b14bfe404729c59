"""Ingest each landed CSV file into the raw zone exactly once, quarantining invalid lines."""

from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    localtimestamp,
    struct,
    when,
    zeroifnull,
)

from bankflow.entities import ENTITIES, Entity, add_entity_placeholder_rows
from bankflow.functions.literals import map_lookup, timestamp_ntz_literal
from bankflow.operators.joins import union_all
from bankflow.session import run_concurrently
from bankflow.sources.damage import find_corrupt_files
from bankflow.sources.landing import (
    Landing,
    summarize_blocks,
    with_line_position,
    number_rejected_lines,
)
from bankflow.sources.landing_format import (
    IS_ACCEPTED,
    IS_REJECTED,
    parse_lines,
    is_data_line_sql,
)
from bankflow.sources.tables import write_aside, write_split
from bankflow.sources.warehouse import Warehouse
from bankflow.streaming.jobs import (
    MAX_BATCH_BYTES,
    IncrementalJob,
    append_batch_metadata,
    stream_new_files,
)


class Ingestion(IncrementalJob):
    """Loads an entity's new files, appending valid lines to its raw table and invalid lines to its quarantine table.

    The first pass only counts lines, to derive line numbers and verify that every file is fully readable. A corrupt
    file is recorded with the reason and contributes no rows. The second pass parses and writes each line once, and
    shuffles only rejected lines. Files are tracked by path: identical content under a new name is loaded again, but
    an overwritten file is not.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        landing: Landing,
        entity: Entity,
        max_batch_bytes: int = MAX_BATCH_BYTES,
    ):
        super().__init__(warehouse, f"ingest_{entity.name}")
        self.raw = warehouse.raw(entity)
        self.rejects = warehouse.rejects(entity)
        self._loads = warehouse.loads(entity)
        self._landing = landing
        self._entity = entity
        self._max_batch_bytes = max_batch_bytes

    def stream(self) -> DataFrame:
        files_df = stream_new_files(
            self.spark, self._landing.folder(self._entity).path, self._max_batch_bytes
        )
        return self._landing.locate(files_df, self._entity).withColumn(
            "loaded_at", localtimestamp()
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        files = batch_df.collect()
        names = {file.path: file.file_name for file in files}
        loaded_at = timestamp_ntz_literal(
            files[0].loaded_at if files else datetime.now()
        )
        with ExitStack() as stack:
            try:
                errors = {}
                lines_df, blocks_df = self._counted(list(names), stack)
            except Py4JJavaError as exc:
                errors = {
                    names[path]: reason
                    for path, reason in find_corrupt_files(
                        self.spark, list(names), exc
                    ).items()
                }
                lines_df, blocks_df = self._counted(
                    [path for path in names if names[path] not in errors], stack
                )
            parsed_df = self._parsed(lines_df, loaded_at)
            valid, invalid = stack.enter_context(
                write_split(parsed_df, isnull("rejection"), self.warehouse.root)
            )
            rejected_df = invalid.read().select("file_name", "rejection.*")
            self.rejects.append_batch(
                number_rejected_lines(rejected_df, blocks_df, self._entity), batch_id
            )
            self.raw.append_batch(valid, batch_id)
            append_batch_metadata(
                self._loads,
                _build_load_records(batch_df, blocks_df, rejected_df, errors, batch_id),
                batch_id,
            )

    def _counted(
        self, paths: Sequence[str], stack: ExitStack
    ) -> tuple[DataFrame, DataFrame]:
        lines_df = with_line_position(self._landing.lines(self._entity, paths))
        blocks_df = summarize_blocks(
            lines_df, data_lines=count_if(expr(is_data_line_sql(self._entity)))
        )
        return (
            lines_df,
            stack.enter_context(write_aside(blocks_df, self.warehouse.root)).read(),
        )

    def _parsed(self, lines_df: DataFrame, loaded_at: Column) -> DataFrame:
        """Parse data lines into raw rows. ``rejection`` holds the quarantine details and is null for valid lines."""
        rejection = when(
            expr(IS_REJECTED),
            struct("part", "block", "place", "line", "reason", "bad_column"),
        )
        return (
            self._landing.check(lines_df, self._entity)
            .filter(f"{IS_ACCEPTED} OR {IS_REJECTED}")
            .select(
                *self._entity.columns,
                loaded_at.alias("loaded_at"),
                "file_name",
                rejection.alias("rejection"),
            )
        )

    def read(self) -> DataFrame:
        return self.raw.read().select(*self._entity.columns)

    def history(self) -> DataFrame:
        """Return the load time, loaded and rejected line counts, and any failure ``reason`` per file or part."""
        return self._loads.read()

    def waiting_lines(self) -> DataFrame:
        """Return the lines of files that have landed but are not yet loaded, reading each up to any corruption."""
        paths = [row.path for row in self.waiting_files().select("path").collect()]
        return self._landing.lines(self._entity, paths, up_to_damage=True)

    def waiting_files(self) -> DataFrame:
        return self._landing.files(self._entity).join(
            self.history(), ["file_name", "part"], "left_anti"
        )


def _build_load_records(
    files_df: DataFrame,
    blocks_df: DataFrame,
    rejected_df: DataFrame,
    errors: Mapping[str, str],
    batch_id: int,
) -> DataFrame:
    counts_df = blocks_df.selectExpr(
        "file_name", "part", "data_lines AS rows_loaded", "0 AS rows_rejected"
    ).union(rejected_df.selectExpr("file_name", "part", "-1", "1"))
    return (
        files_df.unionByName(counts_df, allowMissingColumns=True)
        .groupBy("file_name", "part")
        .agg(
            F.max("loaded_at").alias("loaded_at"),
            *_totals("rows_loaded", "rows_rejected"),
        )
        .withColumns(
            {
                "reason": map_lookup(col("file_name"), errors, "string"),
                "batch_id": lit(batch_id),
            }
        )
    )


def _totals(*columns: str) -> list[Column]:
    return [zeroifnull(F.sum(column)).alias(column) for column in columns]


def refresh_all(warehouse: Warehouse, landing: Landing) -> DataFrame:
    """Ingest all pending files and return ``rows_added`` and the resulting ``raw_rows`` count per entity."""

    def refresh_entity(entity: Entity) -> DataFrame:
        job = Ingestion(warehouse, landing, entity)
        entity_expr = f"'{entity.name}' AS entity"
        previous_batch_id = warehouse.loads(entity).last_batch_id()
        job.run()
        added_df = (
            job.history()
            .filter(col("batch_id") > previous_batch_id)
            .selectExpr(entity_expr, "rows_loaded")
        )
        return added_df.unionByName(
            job.raw.read().selectExpr(entity_expr, "true AS is_raw"),
            allowMissingColumns=True,
        )

    return (
        add_entity_placeholder_rows(
            union_all(run_concurrently(warehouse.spark, refresh_entity, ENTITIES))
        )
        .groupBy("entity")
        .agg(
            coalesce(F.sum("rows_loaded"), lit(0)).alias("rows_added"),
            count("is_raw").alias("raw_rows"),
        )
    )


def load_numbered_lines(warehouse: Warehouse, lines_df: DataFrame) -> None:
    """Load file contents from a DataFrame with ``entity``, ``file_name``, ``line_no`` and ``line`` columns.

    This is a plain append and is not idempotent: unlike ``Ingestion``, it does not track what it has loaded.
    """

    def load_entity(entity: Entity) -> None:
        data_df = lines_df.filter(
            f"entity = '{entity.name}' AND {is_data_line_sql(entity)}"
        )
        timestamped_df = data_df.select(
            "entity",
            "file_name",
            "line_no",
            "line",
            localtimestamp().alias("loaded_at"),
        )
        with write_split(
            parse_lines(timestamped_df, entity), expr(IS_ACCEPTED), warehouse.root
        ) as (valid, invalid):
            warehouse.rejects(entity).append(invalid)
            warehouse.raw(entity).append(valid)

    run_concurrently(warehouse.spark, load_entity, ENTITIES)


def read_quarantined_lines(warehouse: Warehouse) -> DataFrame:
    """Return all rejected lines with their file name, line number and rejection reason."""
    return union_all(warehouse.rejects(entity).read() for entity in ENTITIES)


def count_rejects_by_reason(warehouse: Warehouse) -> DataFrame:
    """Count rejected lines per entity, reason and column, with an example line to send to the data producer."""
    grouped = read_quarantined_lines(warehouse).groupBy(
        "entity", "reason", "bad_column"
    )
    return grouped.agg(
        count("*").alias("rejected_lines"), F.min("line").alias("example")
    )


def get_load_status(warehouse: Warehouse, landing: Landing) -> DataFrame:
    """Return the ``state`` and the loaded and rejected line counts of each landed file.

    A file is PENDING, LOADED, or REJECTED entirely with a ``reason``. Processed files are looked up in the load
    history, so only pending files are opened and no raw table is scanned.
    """

    def get_entity_status(entity: Entity) -> DataFrame:
        job = Ingestion(warehouse, landing, entity)
        key_exprs = (f"'{entity.name}' AS entity", "file_name")
        processed_df = job.history().selectExpr(
            *key_exprs,
            "rows_loaded + rows_rejected AS data_lines",
            "rows_loaded",
            "rows_rejected",
            "reason",
        )
        pending_files_df = job.waiting_files().selectExpr(
            *key_exprs, "0 AS data_lines", "true AS waits"
        )
        pending_lines_df = (
            job.waiting_lines()
            .filter(is_data_line_sql(entity))
            .selectExpr(*key_exprs, "1", "true")
        )
        return processed_df.unionByName(
            pending_files_df.union(pending_lines_df), allowMissingColumns=True
        )

    is_pending = count("waits") > 0
    reason = F.max("reason")
    return (
        union_all(run_concurrently(warehouse.spark, get_entity_status, ENTITIES))
        .groupBy("entity", "file_name")
        .agg(
            is_pending.alias("pending"),
            *_totals("data_lines", "rows_loaded", "rows_rejected"),
            when(reason.isNotNull(), "REJECTED")
            .when(is_pending, "PENDING")
            .otherwise("LOADED")
            .alias("state"),
            reason.alias("reason"),
        )
    )
