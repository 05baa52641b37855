"""Helpers for building small test inputs and collecting results as plain Python values."""

import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plantkpi.sources.folder import Folder
from plantkpi.sources.schemas import LANDED_SCHEMAS
from plantkpi.sources.scratch import get_checkpoint_dir

MONDAY = datetime(2025, 1, 6, tzinfo=UTC)


def at(hours: float = 0, days: int = 0, seconds: float = 0) -> datetime:
    """Return a timestamp at the given offset from midnight UTC on ``MONDAY``."""
    return MONDAY + timedelta(days=days, hours=hours, seconds=seconds)


def booking(id: int, state: str | None = "pass", **others) -> dict:
    return {
        "id": id,
        "station_id": 1,
        "date_of_booking": at(8),
        "state": state,
        "created_at": at(9),
    } | others


def state(
    id: int,
    start: datetime,
    seconds: float | None,
    label: str | None = "Running",
    **others,
) -> dict:
    """Build a raw machine state record. The interval is open-ended if ``seconds`` is None."""
    end = (
        "NULL" if seconds is None else (start + timedelta(seconds=seconds)).isoformat()
    )
    row = {
        "id": id,
        "station_id": 1,
        "condition_id": 17,
        "condition_type": label,
        "created_at": at(9),
    }
    return row | {"date_from": start.isoformat(), "date_to": end} | others


def reading(
    id: int,
    total: int | None,
    scrap: int | None = 0,
    rework: int | None = 0,
    day: int = 0,
    **others,
) -> dict:
    row = {
        "quality_id": id,
        "station_id": 1,
        "event_time": at(8, day).replace(tzinfo=None),
    }
    return row | {"total_qty": total, "scrap_qty": scrap, "rework_qty": rework} | others


def station(id: int, **others) -> dict:
    return {"id": id, "name": f"Press {id}", "description": ""} | others


def order(id: int, **others) -> dict:
    text_fields = dict.fromkeys(
        ("workorder_type", "workplan_type", "workorder_desc", "status"), "x"
    )
    row = {
        "id": id,
        "workorder_no": f"WO{id}",
        "part_number": "A",
        "client_id": 1,
        "company_id": 1,
    }
    return text_fields | row | {"created_at": at(9)} | others


def failure_type(
    id: int, code: str, description: str = "", group: int | None = None
) -> dict:
    text_fields = {"failure_type_code": code, "failure_type_desc": description}
    return {"failure_type_id": id, "failure_group_id": group} | text_fields


def condition_rows() -> list[dict]:
    return [
        {"id": id, "condition_name": str(id), "group_id": 1, "group_name": "All"}
        for id in range(5, 19)
    ]


def write_file(folder: Path | str, table: str, rows: Sequence[dict]) -> Path:
    """Atomically add a Parquet file to a landing table. Columns missing from a row are written as null."""
    table_dir = Path(folder, f"{table}.parquet")
    table_dir.mkdir(exist_ok=True)
    path = table_dir / f"part-{len(list(table_dir.iterdir())):04}.parquet"
    temp_path = table_dir / "_draft"
    pq.write_table(
        pa.Table.from_pylist(list(rows), _arrow_schema(LANDED_SCHEMAS[table])),
        temp_path,
    )
    return temp_path.rename(path)


def write_landing(folder: Path, tables: Mapping[str, Sequence[dict]]) -> str:
    for table in LANDED_SCHEMAS:
        write_file(folder, table, tables.get(table, []))
    return str(folder)


def corrupt_files(files: Iterable[Path]) -> None:
    """Corrupt files so that any read fails, preserving their size and timestamps."""
    assert (files := list(files))
    for file in files:
        original_stat = file.stat()
        file.write_bytes(b"x" * original_stat.st_size)
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def list_scratch_tables(spark: SparkSession) -> set[str]:
    return set(Folder(spark, get_checkpoint_dir(spark)).names("plantkpi-*"))


def create_df(spark: SparkSession, ddl: str, rows: Sequence[tuple]) -> DataFrame:
    schema = _arrow_schema(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema), ddl)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls last."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))
