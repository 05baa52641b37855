"""Test the WARC file format, lossless round trips, and capture assembly."""

import gzip
import hashlib
import random
import zlib
from pathlib import Path

import pytest

from plantkpi.llm import queries, warc
from plantkpi.llm.warc import assemble_captures, read_warc, write_warc
from plantkpi.llm.warc_records import serialise_capture, parse_records
from tests.building import create_df, values
from tests.llm.corpus import sample_rows, with_clashing_columns

ARCHIVE = gzip.decompress(
    serialise_capture(
        7, "https://example.org/a b#top", b"<p>", None, "2025-01-01T00:00:00Z"
    )
)


def pages(spark, rows):
    return with_clashing_columns(
        create_df(spark, "page_id long, url string, html string", rows).coalesce(3)
    )


def digest_rows(rows: list[tuple]) -> list[tuple]:
    payloads = sorted((page_id, (html or "").encode()) for page_id, _, html in rows)
    canonical_ids = {body: page_id for page_id, body in payloads if len(body) >= 1000}
    dedup_fields = (
        (
            ("response", None)
            if canonical_ids.get(body, page_id) == page_id
            else ("revisit", canonical_ids[body])
        )
        for page_id, body in payloads
    )
    return [
        (page_id, len(body), hashlib.sha1(body).hexdigest(), *fields)
        for (page_id, body), fields in zip(payloads, dedup_fields)
    ]


def test_parsing_is_independent_of_chunk_boundaries():
    records = [
        record
        for batch in parse_records(bytes([byte]) for byte in ARCHIVE)
        for record in batch
    ]
    assert [records] == list(parse_records([ARCHIVE]))
    assert [(record["record_type"], record["payload"]) for record in records] == [
        ("request", b""),
        ("response", b"<p>"),
        ("metadata", b"page-id: 7\r\n"),
    ]
    assert records[0]["http_head"] == "GET /a%20b HTTP/1.1\r\nHost: example.org"


# These archives are intentionally corrupt.
@pytest.mark.parametrize(
    "damaged",
    [ARCHIVE[:-20], b"junk" + ARCHIVE, ARCHIVE.replace(b"WARC-Record-ID", b"X")],
)
def test_corrupt_archive_raises(damaged):
    with pytest.raises(ValueError):
        list(parse_records([damaged]))


def test_sample_pages_round_trip_with_one_gzip_member_per_record(
    spark, sample_dir, output_dir
):
    rows = sample_rows(sample_dir, "pages", "page_id", "url", "html")
    assert values(queries.archived_pages(spark, sample_dir, output_dir)) == digest_rows(
        rows
    )
    remaining = b"".join(
        file.read_bytes() for file in Path(output_dir).glob("*.warc.gz")
    )
    n_members = 0
    while remaining:
        decompressor = zlib.decompressobj(31)
        record = decompressor.decompress(remaining)
        assert (
            decompressor.eof
            and record.startswith(b"WARC/1.1\r\n")
            and record.endswith(b"\r\n\r\n")
        )
        remaining = decompressor.unused_data
        n_members = n_members + 1
    assert n_members == 3 * len(rows)


def test_edge_case_rows_and_revisit_records(
    spark, like_a_cluster, tmp_path, output_dir
):
    bodies = [
        None,
        "",
        "é" * 500,
        "é" * 500,
        "é" * 500,
        "x" * 999,
        "x" * 999,
        f"\r\n\r\n{ARCHIVE.decode()}\0\r",
        "\n",
    ]
    bodies += [random.Random(6).randbytes(600_000).hex(), *["hot " * 300] * 100]
    urls = [None, "", "https://example.org/é\r\nWARC-Type: forged"]
    rows = [
        (page_id, urls[page_id % 3], html) for page_id, html in enumerate(bodies, -2)
    ]
    pages(spark, [*rows, rows[4], (None, None, "no id")]).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    actual = values(queries.archived_pages(spark, str(tmp_path), output_dir))
    assert actual == digest_rows(rows)
    assert [row[3:] for row in actual[2:7]] == [("revisit", 2)] * 2 + [
        ("response", None)
    ] * 3

    captures = assemble_captures(read_warc(spark, output_dir)).collect()
    assert {(len(capture.requests), len(capture.metadata)) for capture in captures} == {
        (1, 1)
    }
    assert {bytes(capture.answer.payload).decode() for capture in captures} == {
        html or "" for html in bodies
    }


def test_assembles_captures_regardless_of_reference_direction(spark):
    records = [
        *[("a", "response", []), ("a1", "request", ["a"]), ("a2", "metadata", ["a"])]
        * 2,
        *[
            ("b", "revisit", ["b1", "gone"]),
            ("b1", "request", []),
            ("b2", "metadata", ["b1"]),
        ],
        *[
            ("c1", "request", ["c"]),
            ("c2", "metadata", ["c"]),
            ("d1", "request", None),
            ("e", "warcinfo", []),
        ],
        *[("f", "resource", []), *((f"f{n}", "metadata", ["f"]) for n in range(40))],
    ]
    records = create_df(
        spark,
        "record_id string, record_type string, concurrent_to array<string>",
        records,
    )
    captures_df = assemble_captures(with_clashing_columns(records), records_per_row=10)
    actual = values(
        captures_df,
        "capture_id",
        "part",
        "answer.record_id",
        "requests.record_id",
        "metadata.record_id",
    )
    assert actual[:4] == [
        ("a", 0, "a", ["a1"], ["a2"]),
        ("b", 0, "b", ["b1"], ["b2"]),
        ("c", 0, None, ["c1"], ["c2"]),
        ("d1", 0, None, ["d1"], []),
    ]
    assert [row[1:3] for row in actual[4:]] == [
        (0, "f"),
        (1, None),
        (2, None),
        (3, None),
    ]
    assert sum(len(row[4]) for row in actual[4:]) == 40


def test_large_capture_is_one_row_and_records_with_null_ids_are_dropped(spark):
    records = [
        ("a", "response", [None]),
        *((f"a{n}", "metadata", [None, "a"]) for n in range(1500)),
    ]
    records += [
        (None, "response", ["a1"]),
        (None, "request", ["a"]),
        ("b", None, ["a"]),
    ]
    records = create_df(
        spark,
        "record_id string, record_type string, concurrent_to array<string>",
        records,
    )
    captures_df = assemble_captures(records).selectExpr(
        "capture_id", "part", "size(requests)", "size(metadata)"
    )
    assert values(captures_df) == [("a", 0, 0, 1500)]


def test_success_marker_is_written_only_after_archives_are_renamed(
    spark, tmp_path, monkeypatch
):
    def write_and_get_suffixes(dir_name: str) -> set[str]:
        write_warc(
            pages(spark, [(page_id, None, "x") for page_id in range(9)]),
            str(tmp_path / dir_name),
        )
        return {
            file.suffix or file.name for file in (tmp_path / dir_name).glob("[!.]*")
        }

    assert write_and_get_suffixes("finished") == {".gz", "_SUCCESS"}
    monkeypatch.setattr(warc, "_name_as_archives", lambda *_: None)
    assert write_and_get_suffixes("stopped") == {".txt"}


def test_empty_input(spark, output_dir):
    write_warc(pages(spark, []), output_dir)
    assert values(assemble_captures(read_warc(spark, output_dir))) == []
