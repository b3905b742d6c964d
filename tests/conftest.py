from __future__ import annotations

import os
from pathlib import Path

import pytest
from firmscore.session import build_session
from tests.odd_rows import generate_edge_case_rows
from tests.support import read_rows, write_tables

JVM_OPTIONS = "-Xms3g -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"


def pytest_configure() -> None:
    if "TEST_DATA_DIR" not in os.environ:
        raise pytest.UsageError(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01"
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "firmscore tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            # Use a zone with daylight saving time to expose any time zone dependence.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # The suite runs thousands of tiny jobs, so per-job overhead dominates its runtime.
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.buffer.pageSize": "1m",
            "spark.broadcast.blockSize": "256k",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "5",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "FATAL",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small() -> str:
    """Path to the provided dataset with about 500 companies."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    """Path to the provided dataset with about 5,000 companies, enough to train a model."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def dirty(small, tmp_path_factory) -> str:
    """Path to a copy of the small dataset with edge-case rows added."""
    rows = {
        table: read_rows(small, table) + extra_rows
        for table, extra_rows in generate_edge_case_rows(seed=1).items()
    }
    return write_tables(tmp_path_factory.mktemp("dirty"), rows)


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Path to a dataset in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})
