"""Pipeline steps shared by multiple jobs."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.util import inheritable_thread_target

from plantkpi.operators import audit
from plantkpi.operators.keys import enforce_constraints
from plantkpi.plant import Plant
from plantkpi.sources.schemas import REQUIRED_COLUMNS
from plantkpi.sources.warehouse import Warehouse

MAX_CONCURRENT_STEPS = 8

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent steps in a thread pool, so that small jobs can use the cores that large jobs leave idle.

    Returns the results in input order. If any step fails, the first error is raised after all steps have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def build_replace_steps(
    warehouse: Warehouse, tables: Mapping[str, DataFrame]
) -> list[Callable[[], None]]:
    """Return one overwrite step per table."""
    return [partial(warehouse.replace, name, df) for name, df in tables.items()]


def publish_table(
    df: DataFrame, output_dir: str | None, name: str, by_day: bool = False
) -> DataFrame:
    """Overwrite a single table and read it back."""
    with Warehouse(df.sparkSession, output_dir) as warehouse:
        warehouse.replace(name, df, by_day)
    return warehouse.read(name)


def read_or_compute(
    warehouse: Warehouse, name: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read the table if it exists, otherwise return the result of ``compute``."""
    return warehouse.read(name) if name in warehouse else compute()


def read_catalog(warehouse: Warehouse, plant: Plant, name: str) -> DataFrame:
    """Read a catalog from the warehouse, including any repairs, falling back to the landing zone."""
    return read_or_compute(warehouse, name, partial(plant.landed, name))


def enforce_table_constraints(
    df: DataFrame, table: str, may_have_duplicates: bool = True
) -> DataFrame:
    """Return ``df`` with checks that fail the job on a duplicate key or a missing required value of ``table``."""
    key_column, *required_columns = REQUIRED_COLUMNS[table]
    return enforce_constraints(
        df, table, [key_column], required_columns, may_have_duplicates
    )


def compute_control_totals(
    warehouse: Warehouse, control_columns: Mapping[str, str | None]
) -> DataFrame:
    """Compute the row count and control total of each table from the stored data."""
    tables = run_concurrently(
        warehouse.spark, [partial(warehouse.read, name) for name in control_columns]
    )
    return audit.control_totals(dict(zip(control_columns, tables)), control_columns)
