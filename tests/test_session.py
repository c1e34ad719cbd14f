"""Tests for shared folder resolution and concurrent job execution."""

import time
from unittest.mock import Mock

import pytest

from ridetide.session import run_concurrently, create_scratch_folder, get_shared_folder


def mock_cluster_session(checkpoint_dir: str | None) -> Mock:
    """Return a mock SparkSession for a YARN cluster."""
    session = Mock(conf={"spark.checkpoint.dir": checkpoint_dir})
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_uses_checkpoint_dir_as_shared_folder():
    assert get_shared_folder(mock_cluster_session("hdfs:///shared")) == "hdfs:///shared"


def test_cluster_never_falls_back_to_local_folder():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_cluster_session(None))


def test_scratch_folders_are_unique_and_inside_shared_folder(spark):
    first, second = (create_scratch_folder(spark, "test") for _ in range(2))
    assert first != second and get_shared_folder(spark) in second


def test_job_failure_is_raised_after_other_jobs_complete(spark):
    def slow_job():
        time.sleep(0.2)
        completed.append(True)

    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, slow_job)
    assert completed
