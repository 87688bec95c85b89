"""Tests for the location and cleanup of intermediate tables."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from reelsync.plans.sync import sync_indexes
from reelsync.session import temporary_settings
from reelsync.sources.scratch import (
    Scratch,
    _get_scratch_root,
    materialise,
    get_shared_folder,
)
from tests.support import LARGE_TABLE_CONF


def make_fake_session(master: str, conf: dict[str, str]):
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def list_scratch_folders(spark) -> set[Path]:
    return set(Path(urlparse(_get_scratch_root(spark)).path).glob("*"))


def test_scratch_tables_are_written_to_configured_checkpoint_dir(spark):
    assert (
        get_shared_folder(
            make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    assert all(
        urlparse(get_shared_folder(spark)).path in file
        for file in materialise(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"])
def test_checkpoint_dir_is_required_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session(master, {}))


def test_checkpoint_dir_is_optional_in_local_mode():
    assert Path(get_shared_folder(make_fake_session("local[2]", {}))).is_dir()


def test_scratch_context_removes_only_its_own_tables(spark):
    outer_df = materialise(spark.range(3))
    folders_before = list_scratch_folders(spark)
    with Scratch(spark) as scratch:
        assert scratch.keep(outer_df).count() == 3
        assert list_scratch_folders(spark) > folders_before
    assert list_scratch_folders(spark) == folders_before


def test_incremental_sync_cleans_up_scratch_tables(spark, source, workspace):
    folders_before = list_scratch_folders(spark)
    with temporary_settings(spark, LARGE_TABLE_CONF):
        sync_indexes(
            spark, source, workspace.index_dir, workspace.state_dir, incremental=True
        )
    assert list_scratch_folders(spark) == folders_before
