"""Intermediate results are written to the shared checkpoint directory, and each run cleans up only its own files."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from skyferry.sources.scratch import materialize, get_scratch_dir, temporary_scratch


def test_temporary_scratch_removes_only_its_own_files(spark):
    def write_scratch_file():
        return Path(materialize(spark.range(3)).inputFiles()[0].removeprefix("file://"))

    persistent_file = write_scratch_file()
    with temporary_scratch(spark):
        temp_file = write_scratch_file()
        assert temp_file.exists()
    assert persistent_file.exists() and not temp_file.exists()
    assert all(
        path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        for path in (persistent_file, temp_file)
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(conf={}, sparkContext=context))
