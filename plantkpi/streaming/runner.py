"""Run streaming queries with exactly-once writes to the warehouse."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from plantkpi.sources.folder import Folder
from plantkpi.sources.warehouse import Warehouse, create_empty_df

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings for a file stream.

    ``files_per_batch`` limits the micro-batch size. If ``poll_seconds`` is set, the query polls for
    new files until it is stopped; otherwise it terminates after processing all available files.
    """

    files_per_batch: int = 1000
    poll_seconds: int | None = None

    def trigger(self) -> dict[str, bool | str]:
        """Return the keyword arguments for ``DataStreamWriter.trigger``."""
        if self.poll_seconds is None:
            return {"availableNow": True}
        return {"processingTime": f"{self.poll_seconds} seconds"}


AVAILABLE_NOW = TriggerConfig()


def run_stream(
    stream_df: DataFrame,
    name: str,
    process_batch: Callable[[DataFrame, Warehouse], None],
    output_dir: str | None,
    trigger_config: TriggerConfig = AVAILABLE_NOW,
) -> Warehouse:
    """Call ``process_batch`` on each micro-batch of ``stream_df`` and return the warehouse when the query ends.

    Table changes are committed atomically with the batch ID, which makes batches that Spark replays after
    a restart idempotent. The checkpoint is stored under the warehouse root, since the tables and the
    checkpoint are only usable together.
    """
    spark = stream_df.sparkSession
    warehouse = Warehouse(spark, output_dir)
    checkpoint_dir = f"{warehouse.root}/_streams/{name}"
    if name in warehouse.progress and not Folder(spark, checkpoint_dir).names(
        "offsets"
    ):
        # Batch IDs would restart at zero, so new batches would be skipped as already applied.
        raise FileNotFoundError(
            f"{checkpoint_dir} is missing. Restore it, or rebuild {name} in a new output folder."
        )

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > warehouse.progress.get(name, -1):
            with warehouse:
                process_batch(batch_df, warehouse)
                warehouse.progress[name] = batch_id
            log.info("Published batch %d of %s", batch_id, name)
        else:
            # Consume the replayed batch: the state store commits only after all of its rows have been read.
            batch_df.write.format("noop").mode("append").save()

    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_dir
    )
    query = (
        writer.trigger(**trigger_config.trigger())
        .foreachBatch(process_batch_once)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()

    warehouse = Warehouse(spark, warehouse.root)
    if name not in warehouse.progress:
        log.warning("No files have landed for %s, so its tables are empty", name)
        with warehouse:
            process_batch(create_empty_df(spark, stream_df.schema), warehouse)
    return warehouse
