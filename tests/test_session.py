"""Tests for checkpoint directory resolution and concurrent Spark actions."""

from threading import Barrier
from unittest.mock import Mock

import pytest

from tillworks.session import get_shared_dir, run_concurrently


def make_cluster_session(checkpoint_dir):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_uses_configured_checkpoint_dir():
    session = make_cluster_session("hdfs:///scratch/")
    assert get_shared_dir(session) == "hdfs:///scratch"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///scratch/")


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_cluster_session(None))


def test_actions_run_concurrently_and_propagate_errors(spark):
    barrier = Barrier(2, timeout=60)
    assert sorted(run_concurrently(spark, lambda _: barrier.wait(), "ab").values()) == [
        0,
        1,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda n: 1 / n, [1, 0])
