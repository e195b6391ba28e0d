import os
from pathlib import Path

import pytest

from kerbstone.session import local_session
from kerbstone.sources.warehouse import Warehouse
from tests.samples import EdgeCaseTables, SkewedTables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = local_session(
        overrides={
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # A time zone with a half-hour offset and DST exposes code that assumes a UTC session.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def test_data():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_tables(test_data):
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return EdgeCaseTables(seed=1).write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def crowded_tables(tmp_path_factory):
    return SkewedTables(seed=2).write(tmp_path_factory.mktemp("crowded"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")
