"""Shared fixtures for the Spark session and source data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from offermart.session import build_session
from tests.messy import write_messy_sources
from tests.support import LARGE_INPUT_SETTINGS, write_sources


def sample(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample {name}.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a non-UTC zone with daylight saving time to expose any time zone dependence.
        "spark.sql.session.timeZone": "America/Santiago",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the sample warehouse at scale factor 0.01."""
    return sample("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Return the path to the scale factor 0.1 warehouse, large enough to measure model quality."""
    return sample("sf0.1")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_messy_sources(tmp_path_factory.mktemp("messy"), seed=1)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_sources(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def sources(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Provide a factory that writes per-table rows to a new source directory and returns its path."""
    return lambda **tables: write_sources(tmp_path_factory.mktemp("sources"), **tables)


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    # `scoped_settings` would hold its lock for the whole test and block streaming query threads.
    original_settings = {key: spark.conf.get(key, None) for key in LARGE_INPUT_SETTINGS}
    for key, value in LARGE_INPUT_SETTINGS.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
