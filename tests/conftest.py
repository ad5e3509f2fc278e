import os
from pathlib import Path

import pytest

from tests import awkward_shop
from tests.support import shuffled_joins, write_tables
from tillhouse import Run, build_session


def sample_folder(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        message = "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        pytest.fail(message, pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone with daylight saving time to expose unintended timestamp shifts.
        "spark.sql.session.timeZone": "Europe/Paris",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample():
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def small_sample():
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def large_sample():
    return sample_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward_shop.tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def run(spark, tmp_path):
    return Run.start(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def warehouse(run):
    return run.warehouse


@pytest.fixture
def no_broadcast(spark):
    with shuffled_joins(spark):
        yield
