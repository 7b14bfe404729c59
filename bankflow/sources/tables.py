"""Versioned Parquet tables with exactly-once appends and atomic overwrites.

Plain Parquet has no transactions, and Spark cannot overwrite a table that it is reading. Every write therefore goes
to a hidden folder and is committed with a single rename::

    <table>/v000002-<id>/batch-17-<id>/part-*.parquet

An append adds a segment folder to the latest version. An overwrite adds a version and points the catalog at it. Each
table must have one writer at a time, and the file system must rename folders atomically.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, xxhash64
from pyspark.sql.types import StructType

from bankflow.functions.literals import create_literal_df
from bankflow.operators.layout import cluster_by_range, sort_within_partitions
from bankflow.operators.skew import is_broadcastable
from bankflow.sources.folders import (
    Folder,
    OwnFolder,
    get_readable_paths,
    without_wildcards,
)

ROWS_PER_FILE = 4_000_000
COMPACTED_FILE_BYTES = 256 << 20
_COMPACTED = "compacted"


@dataclass(frozen=True)
class PendingWrite:
    """Uncommitted Parquet files in a hidden folder. A table commits them by renaming the folder."""

    folder: Folder
    schema: StructType

    def read(self) -> DataFrame:
        return self.folder.spark.read.schema(self.schema).parquet(self.folder.path)


@contextmanager
def write_aside(rows: DataFrame, near: Folder) -> Iterator[PendingWrite]:
    """Write the rows to a temporary folder so they can be read before being committed to a table.

    ``near`` must be on the table's file system. Uncommitted files are deleted on exit.
    """
    with OwnFolder(near, "_aside") as folder:
        pending = PendingWrite(folder / "rows", rows.schema)
        _write_parquet(rows, pending.folder)
        yield pending


@contextmanager
def joined_once(
    rows: DataFrame, largest_input: DataFrame, near: Folder
) -> Iterator[DataFrame]:
    """Yield a join result for clustering. Large joins are materialized first, as clustering reads its input twice."""
    if is_broadcastable(largest_input):
        yield rows
    else:
        with write_aside(rows, near) as pending:
            yield pending.read()


@contextmanager
def write_split(
    rows: DataFrame, condition: Column, near: Folder
) -> Iterator[tuple[PendingWrite, PendingWrite]]:
    """Like ``write_aside``, but yield two pending writes: the rows that match the condition, and the rest.

    Both are written in a single pass, so two tables can be loaded without recomputing or caching the rows.
    """
    with OwnFolder(near, "_aside") as folder:
        _write_parquet(
            rows.withColumn("meets", condition.eqNullSafe(True)),
            folder,
            split_by="meets",
        )
        matched_folder = folder / "meets=true"
        unmatched_folder = folder / "meets=false"
        matched_folder.create()
        unmatched_folder.create()
        yield PendingWrite(matched_folder, rows.schema), PendingWrite(
            unmatched_folder, rows.schema
        )


class Table:
    """A catalog table with a declared schema, stored under ``folder`` and sorted by the ``cluster_by`` expressions.

    ``split_by`` is an optional integer expression that partitions each write, so ``read_beside`` can prune partitions.
    """

    def __init__(
        self,
        name: str,
        folder: Folder,
        schema: StructType,
        cluster_by: Sequence[str] = (),
        split_by: str | None = None,
    ):
        self.spark = folder.spark
        self.name = name
        self.schema = schema
        self.cluster_by = tuple(cluster_by)
        self.folder = folder
        self._split_by = split_by
        self._own_versions: list[tuple[OwnFolder, set[str]]] = []
        if not folder.names():
            (folder / "v000000").create()
        if self.spark.catalog.tableExists(name):
            _update_table_location(name, folder)
        else:
            self._enter_catalog()

    @property
    def location(self) -> Folder:
        return get_latest_version(self.folder)

    @property
    def version(self) -> int:
        return _version_number(self.location.name)

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes do not affect the result."""
        return self._read(self.location)

    def read_beside(self, rows: DataFrame) -> DataFrame:
        """Read only the partitions that the given rows map to. No other files are opened."""
        partition_values = ",".join(
            str(value)
            for (value,) in rows.selectExpr(self._split_by).distinct().collect()
        )
        pattern = (
            f"{without_wildcards(self.location.path)}/*/split={{{partition_values}}}"
        )
        return self._scan(get_readable_paths(self.spark, pattern))

    def arrivals_since(self, version: int) -> str:
        """Return a glob pattern for a version's rows and all rows added later, without duplicates from compaction.

        The pattern starts at the most recent overwrite if that is newer than ``version``.
        """
        last_overwrite = max(
            (
                _version_number(name)
                for name in self.folder.names()
                if _COMPACTED not in name
            ),
            default=0,
        )
        start = f"{max(version, last_overwrite):06d}"
        later_globs = (
            f"v{start[:index]}[!0-{digit}]*/{{batch,rows}}*"
            for index, digit in enumerate(start)
        )
        return f"{without_wildcards(self.folder.path)}/{{v{start}*/*,{','.join(later_globs)}}}"

    def is_blank(self) -> bool:
        """Return whether nothing has been written since the table was created or truncated."""
        location = self.location
        return not any((location / segment).names() for segment in location.names())

    def append(self, rows: DataFrame | PendingWrite) -> None:
        """Append rows, matching columns by name. Rows are not deduplicated."""
        self._add(rows, "rows")

    def insert_values(self, rows: Sequence[Mapping[str, Any]]) -> None:
        """Append a small number of literal rows, each a mapping of column name to value."""
        self.append(create_literal_df(self.spark, rows, self.schema))

    def append_batch(self, rows: DataFrame | PendingWrite, batch_id: int) -> DataFrame:
        """Append a micro-batch, unless it is a replay of the last one, and return its stored rows."""
        return (
            self.last_batch()
            if self._is_replay(batch_id)
            else self._read(self._add(rows, f"batch-{batch_id}"))
        )

    def last_batch_id(self) -> int:
        """Return the ID of the last committed micro-batch, or -1 if there is none."""
        return _last_batch(self.location.names())[0]

    def last_batch(self) -> DataFrame:
        """Return the rows of the last micro-batch, or an empty DataFrame if the table has since been overwritten."""
        location = self.location
        segment = _last_batch(location.names())[1]
        return (
            self._read(location / segment) if segment else self._read(location).limit(0)
        )

    def batches_after(self, batch_id: int) -> DataFrame:
        """Return the rows of micro-batches after ``batch_id``, excluding any that have since been overwritten."""
        location = self.location
        return self._scan(
            (location / name).path
            for name in location.names()
            if _last_batch([name])[0] > batch_id
        )

    def reshape(self, rows: DataFrame, cluster_by: Sequence[str]) -> None:
        """Overwrite the data, schema and clustering key together. A failed write leaves the table unchanged."""
        previous_definition = self.schema, self.cluster_by
        self.schema, self.cluster_by = rows.schema, tuple(cluster_by)
        try:
            self.replace(rows)
        except BaseException:
            self.schema, self.cluster_by = previous_definition
            raise

    def replace(self, rows: DataFrame | PendingWrite) -> None:
        """Overwrite the table with the given rows. A failed write leaves the table unchanged."""
        self._new_version(lambda _, new: self._write(rows, new / "rows"))

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        rows_per_file: int = ROWS_PER_FILE,
    ) -> None:
        """Overwrite the table with ``transform`` applied to its rows. A failed write leaves the table unchanged."""
        self._new_version(
            lambda old, new: self._write(
                transform(self._read(old)), new / "rows", rows_per_file
            )
        )

    def rewrite_for_batch(
        self, transform: Callable[[DataFrame], DataFrame], batch_id: int
    ) -> None:
        """Rewrite the table for a micro-batch, unless the batch is a replay of the last one."""
        if not self._is_replay(batch_id):
            self._new_version(
                lambda old, new: self._write(
                    transform(self._read(old)), new / f"batch-{batch_id}"
                )
            )

    def update(self, assignments: Mapping[str, Column]) -> None:
        """Update the given columns in every row. A failed write leaves the table unchanged.

        Intended for columns outside the clustering key. There is no shuffle, and rows from different source files are
        never merged into one file, however Spark packs them into tasks, so each file keeps its key range.
        """

        def write_version(old: Folder, new: Folder) -> None:
            updated_df = self._read(old).withColumns(
                {**assignments, "origin": xxhash64("_metadata.file_path")}
            )
            sorted_df = sort_within_partitions(
                self._typed(updated_df, "origin"), ["origin", *self.cluster_by]
            )
            _write_parquet(sorted_df, new / "rows", split_by="origin")

        self._new_version(write_version)

    def compact(self) -> None:
        """Compact the table into fewer, larger files without a shuffle. A failed write leaves the table unchanged.

        Earlier versions are retained for change feeds that have not yet consumed all of their rows.
        """

        def write_version(old: Folder, new: Folder) -> None:
            _write_parquet(
                self._read(old).coalesce(
                    math.ceil(old.size_bytes() / COMPACTED_FILE_BYTES)
                ),
                new / _COMPACTED,
            )

        if not self.is_blank():
            self._own_versions.clear()
            self._new_version(write_version, f"-{_COMPACTED}")

    def truncate(self) -> None:
        """Remove all rows. The stream that writes to the table keeps its checkpoint, so they are not reloaded."""
        self._new_version(lambda old, new: None)

    def superseded_versions(self) -> list[Folder]:
        """Return earlier versions still in storage, oldest first. They can be deleted once their readers finish."""
        return [
            self.folder / version
            for version in sorted(self.folder.names(), key=_version_number)[:-1]
        ]

    def _is_replay(self, batch_id: int) -> bool:
        last_id = self.last_batch_id()
        if batch_id < last_id:
            raise ValueError(
                f"{self.name} already holds batch {last_id}; the position of its stream was lost or reset"
            )
        return batch_id == last_id

    def _read(self, folder: Folder) -> DataFrame:
        return self._scan([folder.path])

    def _scan(self, paths: Iterable[str]) -> DataFrame:
        """Read the paths with a unique ``scan`` option, so Spark cannot reuse a stale scan of the same folder."""
        return (
            self.spark.read.schema(self.schema)
            .options(recursiveFileLookup=True, scan=uuid4().hex)
            .parquet(*paths)
        )

    def _write(
        self,
        rows: DataFrame | PendingWrite,
        folder: Folder,
        rows_per_file: int = ROWS_PER_FILE,
    ) -> None:
        if isinstance(rows, PendingWrite):
            has_default_layout = not self.cluster_by and not self._split_by
            if has_default_layout and set(column_types(self.schema)) <= set(
                column_types(rows.schema)
            ):
                rows.folder.move_to(folder)
                return
            rows = rows.read()
        if self._split_by:
            split_df = self._typed(rows).withColumn("split", expr(self._split_by))
            _write_parquet(
                cluster_by_range(split_df, ["split", *self.cluster_by]),
                folder,
                rows_per_file,
                "split",
            )
        else:
            _write_parquet(
                cluster_by_range(self._typed(rows), self.cluster_by),
                folder,
                rows_per_file,
            )

    def _typed(self, rows: DataFrame, *extra_cols: str) -> DataFrame:
        return rows.selectExpr(
            *(
                f"CAST(`{name}` AS {dtype})"
                for name, dtype in column_types(self.schema)
            ),
            *extra_cols,
        )

    def _add(self, rows: DataFrame | PendingWrite, prefix: str) -> Folder:
        with OwnFolder(self.folder, "_pending") as pending:
            self._write(rows, pending)
            segment = OwnFolder(self.location, prefix)
            pending.move_to(segment)
        if self._own_versions:
            self._own_versions[-1][1].add(segment.name)
        self.spark.catalog.refreshTable(self.name)
        return segment

    def _new_version(
        self, write_version: Callable[[Folder, Folder], None], suffix: str = ""
    ) -> None:
        old = self.location
        segments = old.names()
        version = OwnFolder(
            self.folder, f"v{_version_number(old.name) + 1:06d}{suffix}"
        )
        with OwnFolder(self.folder, "_pending") as pending:
            pending.create()
            write_version(old, pending)
            # Add an empty marker folder for the last batch so the new version can still detect a replay.
            if last_segment := _last_batch(segments)[1]:
                (pending / last_segment).create()
            if self.location.name != old.name or old.names() != segments:
                raise RuntimeError(
                    f"{self.name} was written to while it was being replaced; it is unchanged"
                )
            pending.move_to(version)
        if column_types(self.spark.table(self.name).schema) == column_types(
            self.schema
        ):
            _update_table_location(self.name, self.folder)
        else:
            self.spark.sql(f"DROP TABLE {self.name}")
            self._enter_catalog()
        self._retire_own_versions(version)

    def _enter_catalog(self) -> None:
        folder = self.location.absolute
        self.spark.catalog.createTable(
            self.name, folder, "parquet", self.schema, recursiveFileLookup="true"
        )

    def _retire_own_versions(self, latest_version: OwnFolder) -> None:
        """Delete superseded versions written entirely by this run, retaining the previous one for active readers."""
        self._own_versions.append((latest_version, set(latest_version.names())))
        if len(self._own_versions) > 2:
            version, owned_segments = self._own_versions.pop(0)
            if owned_segments.issuperset(version.names()):
                version.remove()


def get_latest_version(folder: Folder) -> Folder:
    return folder / max(folder.names(), key=_version_number)


def reset_table(name: str, folder: Folder) -> None:
    """Truncate a table regardless of its schema and clear its record of committed micro-batches."""
    OwnFolder(
        folder, f"v{_version_number(get_latest_version(folder).name) + 1:06d}"
    ).create()
    if folder.spark.catalog.tableExists(name):
        _update_table_location(name, folder)


def _update_table_location(name: str, folder: Folder) -> None:
    folder.spark.sql(
        f"ALTER TABLE {name} SET LOCATION :folder",
        {"folder": get_latest_version(folder).absolute},
    )


def _write_parquet(
    rows: DataFrame,
    folder: Folder,
    rows_per_file: int = ROWS_PER_FILE,
    split_by: str | None = None,
) -> None:
    rows.write.option("maxRecordsPerFile", rows_per_file).parquet(
        folder.path, partitionBy=split_by
    )


def column_types(schema: StructType) -> list[tuple[str, str]]:
    return [(field.name, field.dataType.simpleString()) for field in schema]


def _version_number(version: str) -> int:
    return int(version[1:].partition("-")[0])


def _last_batch(segments: Sequence[str]) -> tuple[int, str]:
    batches = (
        (int(segment.split("-")[1]), segment)
        for segment in segments
        if segment.startswith("batch-")
    )
    return max(batches, default=(-1, ""))
