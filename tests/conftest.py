"""Fixtures: a shared Spark session, the sample tables under ``TEST_DATA_DIR``, and small edge-case tables."""

import os

import pytest

from storepulse.session import build_session
from tests.hostile_tables import generate_edge_case_tables, write_tables
from tests.support import LARGE_INPUT_CONFIG, JobFolders, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", config)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def large_sample_dir(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture
def folders(spark, tmp_path):
    return JobFolders(spark, tmp_path)


@pytest.fixture(scope="session")
def hostile_dir(spark, tmp_path_factory):
    return write_tables(
        generate_edge_case_tables(stragglers=True), tmp_path_factory.mktemp("hostile")
    )


@pytest.fixture
def large_input_plans(spark):
    with session_settings(spark, LARGE_INPUT_CONFIG):
        yield
