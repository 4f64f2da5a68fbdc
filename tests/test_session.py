from unittest import mock

import pytest

from claimsieve.session import run_concurrently, shared_folder


def make_cluster_session(checkpoint_dir):
    session = mock.Mock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = checkpoint_dir
    return session


def test_cluster_uses_configured_checkpoint_dir():
    session = make_cluster_session("hdfs:///checkpoints")
    assert shared_folder(session) == "hdfs:///checkpoints"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///checkpoints")


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(make_cluster_session(None))


def test_run_concurrently_preserves_result_order_and_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("test.owner", "caller")
    try:
        assert run_concurrently(
            spark, [lambda: sc.getLocalProperty("test.owner"), spark.range(3).count]
        ) == ["caller", 3]
    finally:
        sc.setLocalProperty("test.owner", None)
