"""Tests that bookings round-trip through text files and corrupt records are quarantined. All corruption is synthetic."""

import gzip
from datetime import UTC, datetime
from pathlib import Path
from random import Random

import pytest

from plantkpi.plans import exchange
from plantkpi.sources.landing import LandingZone
from plantkpi.sources.text_records import FORMATS, serialize_record
from plantkpi.sources.warehouse import Warehouse
from tests.building import at, booking, configured, values
from tests.comparing import assert_same_rows


def serialise_record(spark, land, row: dict, file_format: str) -> str:
    bookings_df = LandingZone(spark, land(bookings=[row])).read("bookings")
    return bookings_df.select(
        serialize_record(bookings_df.schema, file_format)
    ).first()[0]


def create_export(
    export_dir: Path, file_format: str, records: list[str]
) -> exchange.Export:
    export_dir.mkdir()
    (export_dir / "records.txt").write_text(
        "".join(f"{record}\n" for record in records), encoding="utf-8"
    )
    return exchange.Export(file_format, str(export_dir), len(records))


def test_round_trip_is_lossless_and_idempotent(spark, land, output_dir):
    rng = Random(1)
    tokens = [*"\",\\%# \t\r\n\0\x1f'é日😀\ufeff\uffff\u2028\x85"]
    tokens += ["NULL", "null", r"\N", "%0A", "%25", '""', '","', "{", "}"]
    texts = [None, "", *tokens, 'x,"' * 700_000]
    texts += ["".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(3000)]
    timestamps = [
        None,
        at(seconds=0.000001),
        datetime(1, 1, 1, tzinfo=UTC),
        datetime(1582, 10, 10, tzinfo=UTC),
    ]
    timestamps += [datetime.max.replace(tzinfo=UTC)]
    rows = [
        booking(
            id,
            text,
            booked_by=texts[-id],
            date_of_booking=timestamps[id % 5],
            mesure_id=[None, -(2**63)][id % 2],
        )
        for id, text in enumerate(texts)
    ]
    landing_dir = land(bookings=[*rows, rows[0]])
    with configured(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        exchange.booking_files_reload(spark, landing_dir, output_dir)
        reloaded_df = exchange.booking_files_reload(spark, landing_dir, output_dir)
    for file_format in FORMATS:
        actual_df = reloaded_df.filter(reloaded_df.file_format == file_format).drop(
            "file_format", "reject_reason"
        )
        assert_same_rows(actual_df, LandingZone(spark, landing_dir).read("bookings"))


@pytest.mark.parametrize("file_format", FORMATS)
def test_malformed_and_invalid_records_are_quarantined_with_raw_text(
    spark, land, tmp_path, output_dir, file_format
):
    valid = serialise_record(
        spark, land, booking(77, 'a,"b"\n', process_layer=55), file_format
    )
    malformed = [valid[:length] for length in range(len(valid))] + [
        f'{valid[:-1]},"extra":"1"{valid[-1]}'
    ]
    replacements = [
        ("77", "7.5"),
        ("55", "3000000000"),
        ("2025-01-06T08", "2025-02-30T08"),
        ("T09:00:00.000000Z", ""),
    ]
    invalid = [valid.replace(old, new) for old, new in replacements]
    export = create_export(
        tmp_path / "files",
        file_format,
        [line for corrupt in malformed + invalid for line in (corrupt, valid)],
    )

    actual = values(
        exchange.load_exports(spark, [export], output_dir).distinct(),
        "reject_reason",
        "id",
        "state",
    )
    assert actual == [
        ("bad_value", None, None),
        ("malformed", None, None),
        (None, 77, 'a,"b"\n'),
    ]
    warehouse = Warehouse(spark, output_dir)
    n = len(malformed + invalid)
    expected = [("bad_value", record) for record in invalid] + [
        ("malformed", record) for record in malformed
    ]
    assert values(
        warehouse.read(exchange.REJECTED_TABLE), "reject_reason", "record"
    ) == sorted(expected)
    assert values(
        warehouse.read("booking_exports"), "n_records", "loaded", "rejected"
    ) == [(2 * n, n, n)]


def test_record_count_mismatch_fails_load_and_publishes_nothing(
    spark, land, tmp_path, output_dir
):
    export = create_export(
        tmp_path / "files", "json", [serialise_record(spark, land, booking(1), "json")]
    )
    with pytest.raises(
        RuntimeError, match="1 records loaded and 0 rejected, of 2 exported"
    ):
        exchange.load_exports(spark, [export._replace(n_records=2)], output_dir)
    assert Warehouse(spark, output_dir).table_names() == []


def test_exports_are_gzipped_and_respect_max_records_per_file(
    spark, land, output_dir, monkeypatch
):
    monkeypatch.setattr(exchange, "RECORDS_PER_FILE", 400)
    landing_dir = land(bookings=[booking(id) for id in range(1000)])
    assert (
        exchange.booking_files_reload(spark, landing_dir, output_dir)
        .filter("reject_reason IS NULL")
        .count()
        == 2000
    )
    for file_format in FORMATS:
        compressed = [
            file.read_bytes()
            for file in Path(output_dir).glob(f"exports/*/{file_format}/part-*")
        ]
        decompressed = [gzip.decompress(data) for data in compressed]
        assert sorted(text.count(b"\n") for text in decompressed) == [200, 400, 400]
        assert 4 * sum(map(len, compressed)) < sum(map(len, decompressed))
    loaded_df = Warehouse(spark, output_dir).read(exchange.LOADED_TABLE)
    assert all(file.endswith(".zstd.parquet") for file in loaded_df.inputFiles())
