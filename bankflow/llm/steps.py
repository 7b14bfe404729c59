"""Checkpointing of intermediate results between the steps of a job."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from bankflow.sources.folders import OwnFolder
from bankflow.sources.scratch import materialize

_CHECKPOINT_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


@contextmanager
def _use_checkpoint_settings(spark: SparkSession) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in _CHECKPOINT_SETTINGS}
    try:
        for key, value in _CHECKPOINT_SETTINGS.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def checkpoint(rows: DataFrame, label: str) -> DataFrame:
    """Materialize the DataFrame in shared scratch storage and let Spark clean up its upstream shuffle files.

    Downstream steps read the written table, so they tolerate executor loss, and a job's peak local disk usage is that
    of its largest step rather than the sum of all steps.
    """
    with _use_checkpoint_settings(rows.sparkSession):
        return materialize(rows, label)


def checkpoint_to(
    rows: DataFrame, folder: OwnFolder, *split_by: str, **options: str
) -> DataFrame:
    """Like ``checkpoint``, but write to the given scratch folder and pass ``options`` to the Parquet writer.

    The output is partitioned by the ``split_by`` columns, so filters on them benefit from partition pruning.
    """
    with _use_checkpoint_settings(rows.sparkSession):
        rows.write.partitionBy(*split_by).options(**options).parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
