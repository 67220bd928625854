"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from ledgerflow.queries.context import read_detail
from ledgerflow.session import build_session
from ledgerflow.sources.warehouse import Warehouse
from tests import example_bank
from tests.awkward_data import generate_edge_case_tables
from tests.helpers import LARGE_DATA_SETTINGS, write_source_folder


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_folder(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def larger_folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return write_source_folder(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_source_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def bank(spark, tmp_path_factory):
    """Return the detail layer of the example bank."""
    return read_detail(
        spark, write_source_folder(tmp_path_factory.mktemp("bank"), example_bank.TABLES)
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for one test."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    configure(LARGE_DATA_SETTINGS)
