"""The landing folder, where CSV files arrive in one subfolder per entity.

A landed file is a direct child of its entity's folder: either a single file or a folder of part files from a
distributed writer, which is reported as one file. Files must appear atomically and are immutable. Empty files and names
that start with ``_`` or ``.`` are ignored, so upload under such a name and rename once the upload completes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    count,
    get,
    lit,
    monotonically_increasing_id,
    replace,
    split,
    substring_index,
    url_decode,
    when,
)

from bankflow.entities import Entity
from bankflow.sources.folders import Folder, list_files, without_wildcards
from bankflow.sources.landing_format import (
    NULL_TEXT,
    filter_accepted,
    parse_lines,
    rejected,
)
from bankflow.sources.scratch import create_scratch_folder
from bankflow.sources.warehouse import REJECTS_SCHEMA

# Use LF as the only line separator. Large files remain splittable across tasks.
_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}

_BLOCK_KEYS = ["file_name", "part", "block"]


class Landing:
    """Reads the landed files under ``root``, treating ``null_text`` as the null marker."""

    def __init__(self, spark: SparkSession, root: str, null_text: str = NULL_TEXT):
        self.spark = spark
        self.root = Folder(spark, root)
        self.null_text = null_text

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Landing":
        """Return a new, empty landing folder in the shared scratch space."""
        return cls(spark, create_scratch_folder(spark, "landing").path)

    def folder(self, entity: Entity) -> Folder:
        """Return the entity's folder, creating it if it does not exist."""
        folder = self.root / entity.name
        folder.create()
        return folder

    def manifest(self) -> DataFrame:
        """List all landed files, even in unknown folders, with size and modification time. No files are opened."""
        files = self.spark.read.format("binaryFile").load(
            self.root.path, recursiveFileLookup=True
        )
        segments = split(_relative_path(self.root), "/", 3)
        in_subfolder = array_size(segments) > 1
        return files.groupBy(
            when(in_subfolder, _decode_path_segment(segments[0])).alias("entity"),
            _decode_path_segment(get(segments, in_subfolder.cast("int"))).alias(
                "file_name"
            ),
        ).agg(
            F.sum("length").alias("size_bytes"),
            F.min("modificationTime").cast("timestamp_ntz").alias("landed_at"),
        )

    def lines(
        self,
        entity: Entity,
        files: Sequence[str] | None = None,
        up_to_damage: bool = False,
    ) -> DataFrame:
        """Read the lines of all the entity's files, or of the given paths. ``block`` identifies the input split.

        A corrupt file fails the read unless ``up_to_damage`` is set, which returns the lines before the corruption.
        """
        paths = (
            [self.folder(entity).path]
            if files is None
            else list(map(without_wildcards, files))
        )
        text_df = self.spark.read.options(
            **_TEXT_OPTIONS, ignoreCorruptFiles=up_to_damage
        ).text(paths)
        return self.locate(
            text_df.selectExpr("_metadata.file_block_start AS block", "value AS line"),
            entity,
        )

    def files(self, entity: Entity) -> DataFrame:
        """List the ``file_name``, ``part`` and ``path`` of every landed file for the entity."""
        return self.locate(list_files(self.spark, self.folder(entity).path), entity)

    def locate(self, scan_df: DataFrame, entity: Entity) -> DataFrame:
        """Prepend the source ``file_name`` and ``part`` columns to a batch or streaming scan.

        ``part`` is empty for a single file and ``/<name>`` for a part file inside a folder.
        """
        return (
            scan_df.withColumn("below", _relative_path(self.folder(entity)))
            .withColumn("below", _decode_path_segment(col("below")))
            .withColumn("file_name", substring_index("below", "/", 1))
            .selectExpr(
                "file_name",
                "substr(below, length(file_name) + 1) AS part",
                *scan_df.columns,
            )
        )

    def check(self, lines: DataFrame, entity: Entity) -> DataFrame:
        return parse_lines(lines, entity, self.null_text)

    def read(self, entity: Entity) -> tuple[DataFrame, DataFrame]:
        """Return the valid rows and rejected lines of an entity's files, without loading them into the warehouse."""
        lines = with_line_position(self.lines(entity))
        parsed_df = self.check(lines, entity)
        rejected_df = number_rejected_lines(
            rejected(parsed_df), summarize_blocks(lines), entity
        )
        return filter_accepted(parsed_df).select(*entity.columns), rejected_df


def with_line_position(lines: DataFrame) -> DataFrame:
    """Add ``place``, a line position that is consecutive within each block. Must be applied directly to a scan."""
    return lines.withColumn("place", monotonically_increasing_id())


def summarize_blocks(lines: DataFrame, **extra_aggregates: Column) -> DataFrame:
    """Return one row per file block (input split), with optional extra aggregates over its lines.

    Adding the block's ``offset`` to a line's ``place`` gives the line number within its part file. The window runs
    over the blocks of a part file rather than its lines, so it scales to files of any size.
    """
    part_window = Window.partitionBy("file_name", "part").orderBy("block")
    aggregates = {"lines": count("*"), "last_place": F.max("place"), **extra_aggregates}
    return (
        lines.groupBy(*_BLOCK_KEYS)
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .withColumn("offset", F.sum("lines").over(part_window) - col("last_place"))
    )


def number_rejected_lines(
    rejected_df: DataFrame, blocks_df: DataFrame, entity: Entity
) -> DataFrame:
    """Add source line numbers to rejected lines. ``blocks_df`` must summarize all lines, not just the rejected ones.

    A line from a part file is reported under ``<folder>/<part>``, since its line number is relative to that file.
    """
    joined_df = rejected_df.join(
        blocks_df.select(*_BLOCK_KEYS, "offset"), _BLOCK_KEYS, "left"
    )
    location_cols = {
        "file_name": concat("file_name", "part"),
        "line_no": col("place") + col("offset"),
    }
    return joined_df.withColumns({"entity": lit(entity.name), **location_cols}).select(
        *REJECTS_SCHEMA.fieldNames()
    )


def _relative_path(folder: Folder) -> Column:
    return substring_index("_metadata.file_path", f"{folder.url_path}/", -1)


def _decode_path_segment(segment: Column) -> Column:
    return when(
        segment.contains("%"), url_decode(replace(segment, lit("+"), lit("%2B")))
    ).otherwise(segment)
