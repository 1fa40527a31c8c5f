"""Shared fixtures for the Spark session and data stores."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from hireledger.session import build_session
from hireledger.sources.backups import BackupStore
from hireledger.sources.side_files import SideFiles
from hireledger.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session with task retries and a daylight saving time zone. Results must not depend on the zone."""
    session = build_session(
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the folder containing the ``sf0.001``, ``sf0.01`` and ``sf0.1`` test datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "tables"))


@pytest.fixture
def side_files(spark: SparkSession, tmp_path: Path) -> SideFiles:
    return SideFiles(spark, str(tmp_path))


@pytest.fixture
def backups(spark: SparkSession, tmp_path: Path) -> BackupStore:
    return BackupStore(spark, str(tmp_path / "backups"))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
