from pathlib import Path
from unittest.mock import Mock

import pytest

from chicane.runtime import (
    CHECKPOINT_DIR_SETTING,
    run_concurrently,
    materialized,
    get_checkpoint_folder,
)
from chicane.sources.folders import Folder


def new_session(master, checkpoint_dir):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_session_requires_checkpoint_dir():
    assert (
        get_checkpoint_folder(new_session("yarn", "hdfs:///shared")).path
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        get_checkpoint_folder(new_session("yarn", None))


def test_local_session_falls_back_to_default_checkpoint_dir():
    session = new_session("local[2]", None)
    folder = get_checkpoint_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(folder.path)


def test_materialized_writes_to_checkpoint_dir_and_cleans_up_on_exit(spark):
    with materialized(spark.range(3).coalesce(1)) as df:
        [path] = df.inputFiles()
        assert Folder(spark, path).exists()
    assert not Folder(spark, path).exists()
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(checkpoint_dir).name in Path(path).parts


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(3).count, spark.range(1).count]) == [
        3,
        1,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(3).count, lambda: 1 / 0])
