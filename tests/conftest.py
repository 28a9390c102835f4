import os
from pathlib import Path

import pytest

from milepost.operators import graphs, joins, slicing
from milepost.plans import racing
from milepost.session import build_session
from tests.awkward_data import write_edge_case_tables, write_tables

# Disable the optimising JIT compiler, which only slows down the many short test queries.
JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(monkeypatch):
    """Force small inputs through the large-input code paths: slicing, salting and blocking."""
    monkeypatch.setattr(slicing, "POINTS_PER_SLICE", 6)
    monkeypatch.setattr(slicing, "MAX_SAMPLED_SHARE", 1.0)
    monkeypatch.setattr(slicing, "SLICES_PER_PARTITION", 64)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(racing, "BLOCK_SIZE", 3)
    monkeypatch.setattr(racing, "MAX_LISTED_SCENES", 7)
    monkeypatch.setattr(graphs, "EDGES_PER_CONTRACTION", 20)
