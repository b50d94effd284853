"""Tests for scratch directories and Spark session settings."""

from __future__ import annotations

from unittest import mock

import pytest

from tunelake.session import default_settings, new_shared_path


def mock_cluster_session(checkpoint_dir: str | None) -> mock.Mock:
    spark_context = mock.Mock(master="yarn", **{"getCheckpointDir.return_value": None})
    return mock.Mock(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_shared_path_uses_configured_checkpoint_dir_on_cluster():
    assert new_shared_path(mock_cluster_session("hdfs://shared/"), "steps").startswith(
        "hdfs://shared/steps-"
    )


def test_shared_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_shared_path(mock_cluster_session(None), "steps")


def test_default_settings_preserve_explicit_config_and_revert_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.streaming.numRecentProgressUpdates"
    with default_settings(spark, {configured_key: "3", unset_key: "7"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "7")
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )
