"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from plantkpi.session import build_session
from tests.building import write_landing
from tests.messy_plant import generate_messy_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
    }
    yield build_session("local[*]", spark_conf)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the landing directory of the provided sample dataset (40 stations)."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def messy_dir(spark, tmp_path_factory) -> str:
    """Create a small landing directory in which nearly every row is an edge case."""
    return write_landing(
        tmp_path_factory.mktemp("messy"), generate_messy_tables(seed=1)
    )


@pytest.fixture
def land(spark, tmp_path_factory) -> Callable[..., str]:
    """Return a factory that writes rows per table to a new landing directory. Omitted tables are empty."""
    return lambda **tables: write_landing(tmp_path_factory.mktemp("landing"), tables)


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")
