import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from duetide import build_session
from duetide.config import TODAY_VARIABLE
from tests import awkward
from tests.support import TODAY, SourceDirectory


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session", autouse=True)
def fixed_today() -> Iterator[None]:
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setenv(TODAY_VARIABLE, TODAY.isoformat())
        yield


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    """Path to a sample portfolio with hundreds of companies."""
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_sample() -> str:
    """Path to a sample portfolio with thousands of companies, enough to measure model accuracy."""
    return sample_folder("sf0.1")


@pytest.fixture
def source(tmp_path) -> SourceDirectory:
    """Empty source tables for the test to populate."""
    return SourceDirectory(tmp_path / "source")


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture(scope="session")
def awkward_source(tmp_path_factory) -> str:
    """Path to synthetic tables with nulls, duplicates, ties and malformed text."""
    source_dir = SourceDirectory(tmp_path_factory.mktemp("awkward"))
    awkward.fill(source_dir, seed=1)
    return source_dir.path
