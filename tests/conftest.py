"""Fixtures for the shared Spark session and the datasets that queries run against."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from emberquake.plans.catalog import sql_for
from emberquake.session import create_session
from tests.awkward_tables import EDGE_CASE_TABLES
from tests.support import collect_sorted_rows, run_sql, write_tables


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--datasets",
        default="sf0.01,awkward",
        help="where to compare queries with their SQL: 'awkward', 'empty' or a recorded folder",
    )


def pytest_generate_tests(metafunc: pytest.Metafunc) -> None:
    if "dataset" in metafunc.fixturenames:
        metafunc.parametrize(
            "dataset", metafunc.config.getoption("datasets").split(",")
        )


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = create_session("local[*]", {"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_of(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[[str], str]:
    """Return a function resolving a dataset name to a generated folder or one in ``TEST_DATA_DIR``."""
    synthetic_datasets = {"awkward": EDGE_CASE_TABLES, "empty": {}}

    @cache
    def get_dataset_path(name: str) -> str:
        if name in synthetic_datasets:
            return write_tables(tmp_path_factory.mktemp(name), synthetic_datasets[name])
        return str(Path(os.environ["TEST_DATA_DIR"], name))

    return get_dataset_path


@pytest.fixture
def exact(
    tables_of: Callable[[str], str], dataset: str
) -> Callable[[str], list[tuple]]:
    """Return a function that runs a named SQL query on the dataset and collects its sorted rows."""
    return lambda name: collect_sorted_rows(run_sql(sql_for(name), tables_of(dataset)))


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark session configuration for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
