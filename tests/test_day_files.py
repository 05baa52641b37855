"""Tests that large writes partitioned by day skip the shuffle when doing so does not create small files."""

import pytest
from pyspark.sql import DataFrame

from plantkpi.sources import warehouse as storage
from plantkpi.sources.open_files import MAX_OPEN_FILES, MAX_OPEN_FILES_CONF, open_files
from plantkpi.sources.warehouse import (
    DAY_COLUMN,
    MIN_ROWS_PER_FILE,
    Warehouse,
    can_write_without_shuffle,
)
from tests.building import configured
from tests.comparing import assert_same_rows


def create_interleaved_days_df(spark, n_rows: int, n_days: int) -> DataFrame:
    """Create a DataFrame with two partitions, each cycling through all days."""
    return spark.range(0, n_rows, 1, 2).selectExpr(
        "id", f"date_add(DATE'2025-01-06', int(id % {n_days})) AS {DAY_COLUMN}"
    )


def test_skips_shuffle_only_with_enough_rows_per_file_and_few_days(spark, monkeypatch):
    monkeypatch.setattr(storage, "SMALL_INPUT_BYTES", 0)
    assert can_write_without_shuffle(
        create_interleaved_days_df(spark, 6 * MIN_ROWS_PER_FILE, 3)
    )
    assert not can_write_without_shuffle(
        create_interleaved_days_df(spark, 6 * MIN_ROWS_PER_FILE, 4)
    )
    assert not can_write_without_shuffle(
        create_interleaved_days_df(
            spark, 2 * MAX_OPEN_FILES * MIN_ROWS_PER_FILE, MAX_OPEN_FILES
        )
    )


def test_write_without_shuffle_preserves_input_partitioning(spark, output_dir):
    warehouse = Warehouse(spark, output_dir)
    df = create_interleaved_days_df(spark, 600, 3)
    warehouse.replace("facts", df, by_day=True, as_they_lie=True)
    warehouse.append("facts", df, by_day=True, as_they_lie=True)
    assert len(warehouse.read("facts").inputFiles()) == 12
    assert_same_rows(warehouse.read("facts"), df.union(df))


def test_session_config_is_restored_after_last_write(spark):
    with pytest.raises(InterruptedError), open_files(spark):
        with open_files(spark):
            pass
        assert spark.conf.get(MAX_OPEN_FILES_CONF) == str(MAX_OPEN_FILES)
        raise InterruptedError
    assert spark.conf.get(MAX_OPEN_FILES_CONF, None) is None
    with configured(spark, {MAX_OPEN_FILES_CONF: "5"}), open_files(spark):
        assert spark.conf.get(MAX_OPEN_FILES_CONF) == "5"
