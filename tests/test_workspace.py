"""Test that intermediate data uses the shared directory, never a node-local one on a cluster."""

from unittest.mock import Mock

import pytest

from fxspark import workspace
from fxspark.session import default_settings, shuffle_size
from fxspark.sources import storage


def session(master, checkpoint_dir):
    spark = Mock(conf={workspace.CHECKPOINT_SETTING: checkpoint_dir})
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_cluster_requires_configured_checkpoint_dir():
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_SETTING):
        workspace.shared_dir(session("yarn", None))


def test_shared_dir_uses_configured_checkpoint_dir():
    spark = session("yarn", "hdfs:///shared")
    workspace.shared_dir(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first = workspace.scratch_dir(spark)
    second = workspace.scratch_dir(spark)
    assert first != second and not storage.exists(spark, first)
    assert first.startswith(spark.sparkContext.getCheckpointDir())


def test_job_defaults_preserve_session_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {configured_key: "1", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert spark.conf.get(unset_key, None) is None


def test_shuffle_partition_count_scales_with_input_size(spark):
    partition_counts = [int(*shuffle_size(spark, size).values()) for size in (0, 2**40)]
    assert partition_counts == [spark.sparkContext.defaultParallelism, 2**15]
