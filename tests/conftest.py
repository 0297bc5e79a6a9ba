from __future__ import annotations

import os
from pathlib import Path

import pytest

from bloomtide.session import build_session
from bloomtide.sources.warehouse import Warehouse
from tests.awkward_tables import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry failed tasks, as on a cluster, so tests can inject a mid-task failure.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return a function that resolves a sample dataset name, such as ``sf0.01``, to its directory."""

    def resolve_sample_dir(name: str) -> str:
        if "TEST_DATA_DIR" not in os.environ:
            pytest.fail(
                "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
                pytrace=False,
            )
        path = Path(os.environ["TEST_DATA_DIR"]) / name
        if name == "odd" and not path.exists():
            pytest.skip("the optional tables with extra nulls and repeats are absent")
        return str(path)

    return resolve_sample_dir


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sf0.01", "odd", "awkward", "empty"])
def any_data(request, sample_dir):
    """Parametrize a test over the dataset directories that every job must handle correctly."""
    if request.param in ("awkward", "empty"):
        return request.getfixturevalue(f"{request.param}_dir")
    return sample_dir(request.param)


@pytest.fixture
def tables(tmp_path_factory):
    """Return a function that writes rows as raw tables in a new directory. Unspecified tables are empty."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), **rows_by_table
    )


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "warehouse")


@pytest.fixture
def warehouse(spark, out_dir):
    return Warehouse(spark, out_dir)
