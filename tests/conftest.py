from __future__ import annotations

import os

import pytest

from marketloom.operators.clustering import cells
from marketloom.session import build_session
from tests.builders import write_tables
from tests.odd_tables import EDGE_CASE_TABLES


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # Test queries are too short to benefit from the optimizing (C2) JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # Otherwise every sort and aggregation would zero out tens of megabytes for a few rows.
        "spark.buffer.pageSize": "1m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("marketloom tests", settings)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Create a dataset in which every table is empty except for the model weights."""
    tables = {
        name: rows if "vectors" in name else []
        for name, rows in EDGE_CASE_TABLES.items()
    }
    return write_tables(tmp_path_factory.mktemp("empty"), **tables)


@pytest.fixture
def few_regions(monkeypatch):
    """Limit the cell tree's top-level splits so that small tables also produce subtrees."""
    monkeypatch.setattr(cells, "REGIONS", 4)


@pytest.fixture
def session_settings(spark):
    """Yield a function that overrides Spark SQL settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)
