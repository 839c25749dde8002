from __future__ import annotations

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from pitledger import Store
from pitledger.session import build_session
from tests.support.odd_mine import generate_edge_case_rows
from tests.support.small_mine import SMALL_MINE
from tests.support.tables import read_tables, write_tables

# Disable timing checks, since load from the Spark JVM can occasionally slow down any example.
settings.register_profile(
    "patient", deadline=None, suppress_health_check=[HealthCheck.too_slow]
)
settings.load_profile("patient")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    return build_session(
        "pitledger tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Jobs on tiny inputs finish before the optimising JIT compiler would pay off.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
            "spark.sql.shuffle.partitions": "8",
            # Large memory pages, per-session class loaders and checksum files slow down tiny tasks.
            "spark.buffer.pageSize": "2m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            # Use a time zone with daylight saving to expose results that depend on the time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_mine(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("small_mine"), SMALL_MINE)


@pytest.fixture(scope="session")
def empty_mine(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty_mine"), {})


@pytest.fixture(scope="session")
def odd_mine(samples: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the smallest sample tables with synthetic corrupt rows appended to each."""
    sample = read_tables(str(samples / "sf0.001"))
    edge_cases = generate_edge_case_rows(seed=7)
    tables = {name: sample[name] + edge_cases[name] for name in sample}
    return write_tables(tmp_path_factory.mktemp("odd_mine"), tables)


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    return Store(spark, str(tmp_path / "store"))
