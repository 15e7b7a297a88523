"""Tests that scratch space on a cluster uses the shared checkpoint directory, never local disk."""

from unittest.mock import Mock

import pytest

from seatwise.sources import scratch


def make_mock_cluster_session(checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_each_run_gets_unique_folder_under_checkpoint_dir():
    session = make_mock_cluster_session("hdfs:///shared/")
    first, second = (scratch.new_scratch_folder(session, "load") for _ in range(2))
    assert first.startswith("hdfs:///shared/seatwise/load-") and first != second
    session.sparkContext.setCheckpointDir.assert_not_called()


def test_raises_on_cluster_without_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(make_mock_cluster_session(None))
