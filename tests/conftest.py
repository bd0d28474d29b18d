"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from tests import builders
from tickerloom.runtime.session import build_session
from tickerloom.storage.store import Store

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir}",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_data() -> str:
    """Path to the smallest sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    """Path to a sample dataset large enough for model training."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def store(spark, tmp_path) -> Store:
    """A store with empty prices and news tables."""
    store = Store(spark, str(tmp_path / "store"))
    store.prices.create()
    store.news.create()
    return store


@pytest.fixture(scope="session")
def table(spark):
    """Build an input DataFrame from a table name and rows; omitted columns are null."""
    return lambda table_name, rows: spark.createDataFrame(
        *builders.make_arrow_table(table_name, rows)
    )
