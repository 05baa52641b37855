"""Enable concurrent output file writers so that tasks can skip the sort before a partitioned write."""

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# A task that reaches this many output partitions falls back to sorting its remaining rows.
MAX_OPEN_FILES = 64
MAX_OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"

_LOCK = threading.Lock()
_ACTIVE_WRITES: Counter[str] = Counter()


@contextmanager
def open_files(spark: SparkSession) -> Iterator[None]:
    """Allow ``MAX_OPEN_FILES`` writers per task within the block, unless the session already sets a limit.

    Spark reads the setting during both planning and execution, so it is reference-counted and only unset
    when the last thread exits.
    """
    session_id = spark._jsparkSession.sessionUUID()
    with _LOCK:
        if (
            manages_conf := session_id in _ACTIVE_WRITES
            or spark.conf.get(MAX_OPEN_FILES_CONF, None) is None
        ):
            spark.conf.set(MAX_OPEN_FILES_CONF, MAX_OPEN_FILES)
            _ACTIVE_WRITES[session_id] += 1
    try:
        yield
    finally:
        if manages_conf:
            with _LOCK:
                _ACTIVE_WRITES[session_id] -= 1
                if not _ACTIVE_WRITES[session_id]:
                    del _ACTIVE_WRITES[session_id]
                    spark.conf.unset(MAX_OPEN_FILES_CONF)
