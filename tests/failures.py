"""Fault injection helpers for testing incremental jobs."""

from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from bankflow.streaming.jobs import IncrementalJob


def run_and_crash_after(job: IncrementalJob, target: object, method_name: str) -> None:
    """Run the job and inject a failure right after the given method returns, before the checkpoint is committed."""
    original_method = getattr(target, method_name)

    def wrapper(*args):
        original_method(*args)
        raise RuntimeError("planted crash")

    with patch.object(target, method_name, wrapper), pytest.raises(
        StreamingQueryException, match="planted crash"
    ):
        job.run()
