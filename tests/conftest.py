from __future__ import annotations

import os
import shutil
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.chains import SMALL_TABLES, SMALL_TABLES_UPDATED, generate_edge_case_tables
from tests.support import session_settings, write_extracts
from tillhouse.plans.build import build_warehouse
from tillhouse.session import open_session
from tillhouse.sources.extracts import Extracts
from tillhouse.star.warehouse import Warehouse

TEST_SETTINGS = {
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-Xms4g -XX:+UseParallelGC",
    "spark.sql.shuffle.partitions": "4",
    # A time zone far from UTC with daylight saving time exposes unintended conversions of local timestamps.
    "spark.sql.session.timeZone": "Pacific/Auckland",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = open_session(os.cpu_count(), TEST_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def cluster_like(spark: SparkSession) -> Iterator[SparkSession]:
    """The session with automatic broadcast joins and AQE partition coalescing disabled, to mimic plans for large tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield spark


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def generated_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def small_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_extracts(tmp_path_factory.mktemp("small"), SMALL_TABLES)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_extracts(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_extracts(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def small(spark: SparkSession, small_dir: str) -> Extracts:
    return Extracts(spark, small_dir)


@pytest.fixture(scope="session")
def small_later(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Extracts:
    return Extracts(
        spark, write_extracts(tmp_path_factory.mktemp("later"), SMALL_TABLES_UPDATED)
    )


@pytest.fixture(scope="session")
def small_warehouse(
    spark: SparkSession, small: Extracts, tmp_path_factory: pytest.TempPathFactory
) -> Warehouse:
    """A shared warehouse built from the small dataset. Tests must not modify it."""
    shared_warehouse = Warehouse(spark, tmp_path_factory.mktemp("warehouse"))
    build_warehouse(shared_warehouse, small)
    return shared_warehouse


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    """An empty warehouse with no tables."""
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def loaded(
    spark: SparkSession, small_warehouse: Warehouse, tmp_path: Path
) -> Warehouse:
    """A per-test copy of `small_warehouse` that is safe to modify."""
    return Warehouse(
        spark, shutil.copytree(small_warehouse.folder, tmp_path / "loaded")
    )
