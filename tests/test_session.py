"""Check that intermediate results use shared storage and that file sizes reflect the data size."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from hourcast.session import CHECKPOINT_SETTING, get_shared_dir, stash


def fake_cluster_session(conf):
    session = Mock(conf=conf)
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_uses_configured_checkpoint_dir():
    session = fake_cluster_session({CHECKPOINT_SETTING: "hdfs:///scratch"})
    get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///scratch")


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        get_shared_dir(fake_cluster_session({}))


def test_materialised_identical_rows_keep_uncompressed_size(spark):
    materialised_df = stash(spark.range(10_000).select(F.lit("x" * 100).alias("name")))
    files = [Path(urlsplit(uri).path) for uri in materialised_df.inputFiles()]
    assert all(
        path.is_relative_to(urlsplit(get_shared_dir(spark)).path) for path in files
    )
    assert sum(path.stat().st_size for path in files) >= 10_000 * 100
