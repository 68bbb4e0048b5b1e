"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from cellweek.models.classifiers import HotspotModel
from cellweek.plans.stages import run_all_stages
from cellweek.session import build_session
from cellweek.sources.workspace import Workspace
from tests import tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(8, {"spark.driver.memory": "6g"})
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return tables.write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return tables.write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(tables.SCHEMAS, [])
    )


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture(scope="session")
def trained(spark, medium_data, tmp_path_factory) -> Workspace:
    """Return a workspace populated by a full pipeline run."""
    workspace_dir = str(tmp_path_factory.mktemp("trained"))
    run_all_stages(spark, medium_data, workspace_dir)
    return Workspace(spark, workspace_dir)


@pytest.fixture(scope="session")
def forest(trained) -> HotspotModel:
    return HotspotModel.load(trained.model("random_forest"))
