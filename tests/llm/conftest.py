"""Fixtures for the corpus operator tests."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest

from tests.building import configured


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture
def like_a_cluster(spark) -> Iterator[None]:
    """Simulate a cluster: disable auto-broadcast and partition coalescing, and use small Arrow batches."""
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    }
    with configured(spark, spark_conf):
        yield
