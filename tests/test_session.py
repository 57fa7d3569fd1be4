"""Tests for scratch and checkpoint directories."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlsplit

import pytest

from matinee import session


def make_cluster_session(checkpoint_dir):
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = "yarn"
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_scratch_dirs_use_configured_checkpoint_dir():
    spark = make_cluster_session("hdfs:///shared/")
    first = session.new_scratch_dir(spark)
    second = session.new_scratch_dir(spark)

    assert first != second and first.startswith("hdfs:///shared/matinee-")
    spark.sparkContext.setCheckpointDir.assert_called_with("hdfs:///shared/")


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(make_cluster_session(None))


def test_checkpoint_is_written_to_disk(spark):
    session.get_shared_dir(spark)
    checkpoint_dir = Path(urlsplit(spark.sparkContext.getCheckpointDir()).path)
    existing_checkpoints = set(checkpoint_dir.glob("rdd-*"))
    checkpointed_df = session.checkpoint(spark.range(5))

    assert (
        set(checkpoint_dir.glob("rdd-*")) - existing_checkpoints
        and checkpointed_df.count() == 5
    )
