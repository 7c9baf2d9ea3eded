from __future__ import annotations

import os
from pathlib import Path

import pytest

from moodmill.session import build_session
from tests.support.awkward_tables import build_edge_case_tables
from tests.support.dataset import Dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> Dataset:
    """Small generated tables covering the edge cases that the jobs must handle."""
    return Dataset.write(tmp_path_factory.mktemp("awkward"), build_edge_case_tables())


@pytest.fixture(scope="session")
def sample() -> Dataset:
    """Several thousand realistic tweets, enough to evaluate model quality."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return Dataset(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")
