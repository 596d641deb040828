from __future__ import annotations

from pathlib import Path
from unittest import mock

import pytest

from sortyard.session import CHECKPOINT_DIR, checkpoint, scratch_folder, shared_folder


def test_checkpoints_and_scratch_tables_use_configured_dir(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    df = checkpoint(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert df.count() == 3

    first_dir, second_dir = (Path(scratch_folder(spark, "trial")) for _ in range(2))
    assert first_dir != second_dir
    assert first_dir.is_relative_to(checkpoint_dir)


def mock_unconfigured_session(master: str) -> mock.Mock:
    session = mock.Mock()
    session.sparkContext.master = master
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    return session


@pytest.mark.parametrize(
    "master", ["yarn", "spark://master:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_does_not_fall_back_to_local_dir(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        shared_folder(mock_unconfigured_session(master))


def test_local_mode_falls_back_to_temp_dir():
    assert Path(shared_folder(mock_unconfigured_session("local[8]"))).is_dir()
