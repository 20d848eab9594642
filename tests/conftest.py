import os
from pathlib import Path

import pytest

from martwright.session import create_session
from martwright.sources.literal import literal_frame
from martwright.sources.warehouse import Warehouse
from tests.made_up import make_dirty_tables, write_tables


@pytest.fixture(scope="session")
def spark():
    session = create_session(min(8, os.cpu_count()))
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), make_dirty_tables(seed=1))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a small DataFrame from a schema and rows."""
    return lambda schema, *rows: literal_frame(spark, rows, schema)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.at(spark, str(tmp_path / "warehouse"))
