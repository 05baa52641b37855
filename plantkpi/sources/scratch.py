"""Scratch space on shared cluster storage, so that intermediate results survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from urllib.parse import urlparse
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

_SETUP_LOCK = threading.Lock()
_CLEANUP_CALLBACKS: WeakKeyDictionary[DataFrame, Callable[[], object]] = (
    WeakKeyDictionary()
)
_SCOPE: ContextVar[set[DataFrame]] = ContextVar("scratch_scope")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    with _SETUP_LOCK:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if checkpoint_dir is None:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="plantkpi-")
        if urlparse(checkpoint_dir).path.rstrip("/") not in (
            sc.getCheckpointDir() or ""
        ):
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/plantkpi-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a reliable checkpoint, to allow reuse and truncate lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and return a DataFrame that reads it.

    The table is deleted by ``release_scratch_tables``, when the enclosing ``scratch_scope`` exits, or otherwise
    when the application ends. Unlike a checkpoint, it is compressed, supports column pruning and gives Spark
    accurate size statistics. ``compression`` defaults to the session's codec.
    """
    spark = rows.sparkSession
    scratch_dir = new_scratch_path(spark)
    rows.write.parquet(scratch_dir, compression=compression)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.deleteOnExit(hadoop_path)
    table = spark.read.schema(rows.schema).parquet(scratch_dir)
    _CLEANUP_CALLBACKS[table] = partial(fs.delete, hadoop_path, True)
    _SCOPE.get(set()).add(table)
    return table


def release_scratch_tables(*tables: DataFrame) -> None:
    """Delete tables returned by ``stored``, ignoring other DataFrames. Call only after their last read."""
    for table in tables:
        if cleanup := _CLEANUP_CALLBACKS.pop(table, None):
            cleanup()


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Release the tables created by ``stored`` within the block on exit, even if it raises.

    Yields a function that retains one such table, transferring it to the enclosing scope if there is one. Any
    other DataFrame derived from these tables must be written before the block exits.
    """
    created_tables, retained_tables = set(), set()

    def retain(table: DataFrame) -> DataFrame:
        if table not in created_tables:
            raise ValueError(
                "Only a table that was stored within the scope can be kept"
            )
        retained_tables.add(table)
        return table

    token = _SCOPE.set(created_tables)
    try:
        yield retain
    finally:
        _SCOPE.reset(token)
        _SCOPE.get(set()).update(retained_tables)
        release_scratch_tables(*created_tables - retained_tables)
