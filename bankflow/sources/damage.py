"""Detection of corrupt or truncated compressed files."""

import re
from collections.abc import Sequence
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from bankflow.session import run_concurrently
from bankflow.sources.folders import without_wildcards

# Candidate files are read concurrently in this many groups, and only the groups that fail are split again.
NUM_FILE_GROUPS = 8
# Matches exceptions thrown by a decompressor. Network errors and lost executors do not indicate a corrupt file.
_DECODING_ERROR = re.compile(
    r"Caused by: (?:\w+\.)*(.+)\n\s+at (?:java\.base/)?"
    r"(?:org\.apache\.hadoop\.io\.compress|java\.util\.zip|com\.github\.luben)"
)


def find_corrupt_files(
    spark: SparkSession, paths: Sequence[str], read_error: Py4JJavaError
) -> dict[str, str]:
    """Map each corrupt file to its error message after reading ``paths`` failed with ``read_error``.

    The error is re-raised if it cannot be attributed to any file.
    """
    error_match = _DECODING_ERROR.search(str(read_error))
    if error_match and len(paths) == 1:
        return {paths[0]: error_match[1]}
    groups = (
        [
            paths[start::NUM_FILE_GROUPS]
            for start in range(min(NUM_FILE_GROUPS, len(paths)))
        ]
        if error_match
        else []
    )
    corrupt_files = {
        path: reason
        for result in run_concurrently(spark, partial(_try_reading, spark), groups)
        for path, reason in result.items()
    }
    if not corrupt_files:
        raise read_error
    return corrupt_files


def _try_reading(spark: SparkSession, paths: Sequence[str]) -> dict[str, str]:
    try:
        spark.read.text(list(map(without_wildcards, paths))).count()
    except Py4JJavaError as read_error:
        return find_corrupt_files(spark, paths, read_error)
    return {}
