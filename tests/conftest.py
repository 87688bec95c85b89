import os
from pathlib import Path

import pytest

from reelsync.queries.workspace import Workspace
from reelsync.session import create_session
from reelsync.sources import clustered, lookup
from tests import awkward
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with DST and a half-hour offset. Results must not depend on the zone."""
    repo_root = str(Path(__file__).parents[1])
    os.environ["PYTHONPATH"] = os.pathsep.join(
        filter(None, [repo_root, os.environ.get("PYTHONPATH")])
    )
    session = create_session(
        "reelsync-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.shuffle.partitions": "4",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward.TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(awkward.TABLES, ())
    )


@pytest.fixture
def source(tmp_path) -> str:
    """Write the edge-case catalogue to a per-test directory that is safe to modify."""
    return write_tables(tmp_path / "source", awkward.CATALOGUE)


@pytest.fixture
def workspace(spark, awkward_dir) -> Workspace:
    """Create a workspace with indexes and high-water marks initialised from the edge-case index snapshots."""
    seeded_workspace = Workspace(spark)
    seeded_workspace.take_over(awkward_dir)
    return seeded_workspace


@pytest.fixture(params=["one batch", "many batches", "one pass"])
def any_path(request, monkeypatch):
    """Run the test once per lookup strategy, regardless of table size."""
    if request.param != "one batch":
        monkeypatch.setattr(lookup, "KEYS_PER_BATCH", 3)
    if request.param == "many batches":
        monkeypatch.setattr(clustered, "_are_sparse", lambda *_: True)


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")
