"""Shared fixtures for the Spark session and the test datasets."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from faultcast.session import build_session
from tests.awkward_fleet import write_edge_case_fleet


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Allow many stage retries, because one test repeatedly drops shuffle output on purpose.
        "spark.stage.maxConsecutiveAttempts": "100",
        # Results must not depend on the session time zone, so the tests run in an unusual one.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a Spark config value for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_fleet(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def medium_fleet(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward_fleet(tmp_path_factory, small_fleet) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_fleet(folder, Path(small_fleet))
    return str(folder)


@pytest.fixture(scope="session")
def empty_fleet(tmp_path_factory, awkward_fleet) -> str:
    """Return a data folder in which the model tables are populated and all other tables are empty."""
    folder = tmp_path_factory.mktemp("empty")
    for path in Path(awkward_fleet).iterdir():
        table = pq.read_table(path)
        pq.write_table(
            table if path.name.startswith("model_") else table[:0], folder / path.name
        )
    return str(folder)
