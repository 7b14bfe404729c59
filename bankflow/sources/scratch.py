"""Scratch space that is shared by all executors and survives executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if

from bankflow.sources.folders import Folder, OwnFolder

# Name prefix for the folders and catalog databases of scratch warehouses.
SCRATCH_WAREHOUSE = "scratch"

# This process's scratch folders, keyed by Spark application ID and scratch root.
_run_folders: dict[tuple[str, str], OwnFolder] = {}


@cache
def _local_scratch() -> TemporaryDirectory:
    return TemporaryDirectory(prefix="bankflow-", ignore_cleanup_errors=True)


def _scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return Path(_local_scratch().name).as_uri()


def _get_run_folder(spark: SparkSession) -> OwnFolder:
    root = _scratch_root(spark)
    return _run_folders.setdefault(
        (spark.sparkContext.applicationId, root),
        OwnFolder(Folder(spark, root), "bankflow"),
    )


def create_scratch_folder(spark: SparkSession, prefix: str) -> OwnFolder:
    """A new folder under ``spark.checkpoint.dir``. Only a local session may go without that setting."""
    return OwnFolder(Folder(spark, _get_run_folder(spark).path), prefix)


def clear_scratch(spark: SparkSession) -> None:
    """Delete this run's scratch files and databases. Call it last, as unsaved results may still depend on them."""
    folder = _get_run_folder(spark)
    for database in spark.catalog.listDatabases(f"{SCRATCH_WAREHOUSE}_*"):
        if f"/{folder.name}/" in database.locationUri:
            spark.sql(f"DROP DATABASE {database.name} CASCADE")
    folder.remove()


def _write_and_reload(rows: DataFrame, folder: Folder) -> DataFrame:
    rows.write.parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write the DataFrame to scratch space and read it back, so it is computed only once.

    This truncates the lineage in a way that survives executor loss and, unlike a checkpoint, gives the optimizer
    accurate size statistics.
    """
    return _write_and_reload(rows, create_scratch_folder(rows.sparkSession, prefix))


def materialize_as_temp_view(rows: DataFrame, view_name: str) -> DataFrame:
    """Materialize the DataFrame and register it as a session-scoped temporary view."""
    materialized_df = materialize(rows, "temporary")
    materialized_df.createOrReplaceTempView(view_name)
    return materialized_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


class IterationCheckpoint:
    """Checkpoints the state of an iterative job. Each save replaces the previous one to keep storage use bounded."""

    def __init__(self, label: str):
        self._label = label
        self._folder: OwnFolder | None = None

    def save(self, state_df: DataFrame, is_changed: Column) -> tuple[DataFrame, bool]:
        """Materialize the next state and report, in the same pass, whether any row matches ``is_changed``."""
        folder = create_scratch_folder(state_df.sparkSession, self._label)
        observation = Observation()
        saved_df = _write_and_reload(
            state_df.observe(observation, count_if(is_changed).alias("changes")), folder
        )
        if self._folder:
            self._folder.remove()
        self._folder = folder
        return saved_df, observation.get["changes"] > 0
