"""Export bookings to text files for other systems, and load such files with record count reconciliation."""

import logging
import uuid
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plantkpi.operators.keys import union_all
from plantkpi.plans.steps import build_replace_steps, run_concurrently
from plantkpi.plant import Plant
from plantkpi.sources.schemas import LANDED_SCHEMAS
from plantkpi.sources.scratch import release_scratch_tables, stored
from plantkpi.sources.text_records import FORMATS, serialize_record, read_records
from plantkpi.sources.warehouse import COMPRESSION, Warehouse

log = logging.getLogger(__name__)

LOADED_TABLE = "reloaded_bookings"
REJECTED_TABLE = "rejected_booking_records"
# Gzip files are not splittable, so cap the file size to limit how much a single task has to read.
RECORDS_PER_FILE = 100_000


class Export(NamedTuple):
    """A directory of exported text files and the record count reported by the producer."""

    file_format: str
    folder: str
    n_records: int


def booking_files_reload(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Round-trip all landed bookings through CSV and JSON, and return each record's parsed row or reject reason."""
    raw_df = Plant(spark, input_dir).landed("bookings")
    warehouse_root = Warehouse(spark, output_dir).root
    records = {
        file_format: raw_df.select(serialize_record(raw_df.schema, file_format))
        for file_format in FORMATS
    }
    return load_exports(
        spark, write_exports(spark, records, warehouse_root), warehouse_root
    )


def write_exports(
    spark: SparkSession,
    records: Mapping[str, DataFrame],
    output_dir: str,
    compression: str = "gzip",
) -> list[Export]:
    """Write each format's records to a new directory under ``exports``, keeping each run's files separate.

    Uncompressed output (``compression="none"``) is about 30 times the size of the landed bookings.
    """
    run_id = uuid.uuid4().hex
    options = {
        "compression": compression,
        "zlib.compress.level": "THREE",
        "maxRecordsPerFile": RECORDS_PER_FILE,
    }

    def write_export(file_format: str) -> Export:
        export_dir = f"{output_dir}/exports/{run_id}/{file_format}"
        records[file_format].write.options(**options).text(export_dir)
        return Export(file_format, export_dir, records[file_format].count())

    return run_concurrently(
        spark, [partial(write_export, file_format) for file_format in records]
    )


def load_exports(
    spark: SparkSession, exports: list[Export], output_dir: str | None
) -> DataFrame:
    """Overwrite ``reloaded_bookings`` from one export per format, and return each record's parsed row or reject reason.

    Malformed records are written to ``rejected_booking_records`` with their raw text, source file and reject
    reason. Record counts are written to ``booking_exports``. Nothing is published unless the loaded and rejected
    counts sum to the exported count.
    """
    schema = StructType.fromDDL(LANDED_SCHEMAS["bookings"])
    records_df = union_all(
        read_records(spark, export_dir, schema, file_format).withColumn(
            "file_format", F.lit(file_format)
        )
        for file_format, export_dir, _ in exports
    )
    is_rejected = F.isnotnull("reject_reason")
    records_df = stored(
        records_df.withColumn("record", F.when(is_rejected, F.col("record"))),
        COMPRESSION,
    )
    tables = {
        LOADED_TABLE: records_df.filter(~is_rejected).select(
            "file_format", *schema.names
        ),
        REJECTED_TABLE: records_df.filter(is_rejected).select(
            "file_format", "reject_reason", "record", "file"
        ),
    }
    with Warehouse(spark, output_dir) as warehouse:
        run_concurrently(spark, build_replace_steps(warehouse, tables))
        release_scratch_tables(records_df)
        warehouse.replace(
            "booking_exports",
            union_all(_reconcile_export(warehouse, export) for export in exports),
        )
    combined_df = warehouse.read(LOADED_TABLE).unionByName(
        warehouse.read(REJECTED_TABLE), allowMissingColumns=True
    )
    return combined_df.select("file_format", "reject_reason", *schema.names)


def _reconcile_export(warehouse: Warehouse, export: Export) -> DataFrame:
    """Return an audit row with an export's loaded and rejected counts. Raise if they do not sum to the exported count."""
    matches_format = F.col("file_format") == export.file_format
    loaded_count, rejected_count = (
        warehouse.read(name).filter(matches_format).count()
        for name in (LOADED_TABLE, REJECTED_TABLE)
    )
    message = f"{export.folder}: {loaded_count} records loaded and {rejected_count} rejected, of {export.n_records} exported"
    if loaded_count + rejected_count != export.n_records:
        raise RuntimeError(message)
    log.info(message)
    audit_row = export._asdict() | {"loaded": loaded_count, "rejected": rejected_count}
    return warehouse.spark.createDataFrame(pa.Table.from_pylist([audit_row]))
