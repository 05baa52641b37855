"""Web archives: writing pages as WARC files, reading their records, and assembling records into captures."""

from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plantkpi.llm.batches import to_byte_buffer, slice_batches
from plantkpi.llm.frames import join_by_id, deduplicate_by_id, with_group_aggregates
from plantkpi.llm.warc_records import serialise_capture, parse_records
from plantkpi.operators.lookups import join_salted
from plantkpi.settings import RUN_TIME
from plantkpi.sources.scratch import stored

RECORD_SCHEMA = """
    record_id string, record_type string, concurrent_to array<string>, refers_to string,
    target_uri string, date string, http_head string, payload binary
"""
CONCURRENT_RENAMES = 64

_SUCCESS_MARKER_CONFIG_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime = RUN_TIME,
    min_revisit_bytes: int = 1000,
) -> None:
    """Write pages (``page_id``, ``url``, ``html``) as ``.warc.gz`` files into ``folder``, which must not exist.

    Each page produces a request, a response and a metadata record containing its ``page-id``. Identical payloads
    of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id gets the response, and the
    others get a revisit record referring to it. The ``_SUCCESS`` marker is written after all files are renamed.

    Null html is written as an empty payload, and html is never truncated. A null or empty url becomes
    ``urn:page:<id>``; invalid url characters are percent-encoded. Rows with a null id are dropped, and for
    duplicate ids the row whose url sorts first is kept. Empty input produces an empty archive.
    """
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = deduplicate_by_id(
        pages.selectExpr("page_id", "url", "binary(coalesce(html, '')) AS payload"),
        "page_id",
    )
    large_pages = pages.where(F.length("payload") >= min_revisit_bytes)
    digests = stored(
        large_pages.selectExpr("page_id", "unhex(sha2(payload, 256)) AS digest")
    )
    revisits = with_group_aggregates(
        digests,
        ["digest"],
        ["page_id"],
        "n > 1",
        n=F.count("*"),
        original=F.max("page_id"),
    )
    revisits = stored(
        revisits.where("page_id <> original").select("page_id", "original")
    )

    def serialise_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "payload"):
            yield pa.record_batch(
                {
                    "capture": [
                        serialise_capture(**page, date=date)[:-1]
                        for page in batch.to_pylist()
                    ]
                }
            )

    # Spark's text writer copies bytes unchanged and commits each task's file exactly once. The line separator
    # restores the trailing zero byte stripped from each capture.
    captures = join_by_id(pages, revisits, "page_id", "left").mapInArrow(
        serialise_partition, "capture binary"
    )
    writer = captures.selectExpr("string(capture)").write.option(
        _SUCCESS_MARKER_CONFIG_KEY, "false"
    )
    writer.text(folder, compression="none", lineSep="\0")
    _name_as_archives(pages.sparkSession, folder)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the gzipped WARC files in ``folder`` into a DataFrame with ``RECORD_SCHEMA``.

    Each archive is streamed by a single task, so it can be any size. ``payload`` is the record block, excluding
    the ``http_head`` for HTTP messages. A malformed or truncated archive fails the job.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def iter_file_chunks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, bytes]]:
        for batch in batches:
            (data, offsets), file_ids = (
                to_byte_buffer(batch["line"]),
                batch["file"].to_numpy(),
            )
            for start, stop in pairwise(
                [0, *(np.flatnonzero(np.diff(file_ids)) + 1), len(file_ids)]
            ):
                yield file_ids[start], data[offsets[start] : offsets[stop]].tobytes()

    def parse_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, file_chunks in groupby(
            iter_file_chunks(batches), key=lambda item: item[0]
        ):
            for records in parse_records(chunk for _, chunk in file_chunks):
                yield pa.RecordBatch.from_pylist(records, schema)

    lines = spark.read.text(folder, lineSep="\n")
    lines = lines.selectExpr(
        "xxhash64(_metadata.file_path) AS file", r"binary(value || '\n') AS line"
    )
    return lines.mapInArrow(parse_partition, RECORD_SCHEMA)


def assemble_captures(
    records: DataFrame, records_per_row: int | None = None
) -> DataFrame:
    """Join records on their concurrent-to ids into one nested row per capture.

    ``records`` must have ``record_id``, ``record_type`` and ``concurrent_to``; all its columns are nested. Returns
    ``capture_id``, ``part``, ``answer`` (a response, revisit or resource record), ``requests`` and ``metadata``.

    A request or metadata record is assigned to the answer that references it, or otherwise to the capture of the
    first record it references. Records whose answer is missing form a capture with a null ``answer``. Duplicate
    records are counted once. Other record types (such as warcinfo), records with a null id and nulls in
    ``concurrent_to`` are ignored. Empty input gives an empty result.

    ``part`` is 0 by default. Set ``records_per_row`` if captures may be heavily skewed: larger captures are then
    split into rows of about that many records, with ``part`` above 0 for the additional rows.
    """
    records = stored(records.where("record_id IS NOT NULL"))
    is_answer = F.col("record_type").isin("response", "revisit", "resource")
    answers = records.where(is_answer)
    auxiliary_records = records.where("record_type IN ('request', 'metadata')")

    inbound_refs = answers.selectExpr(
        "explode(array_compact(concurrent_to)) AS record_id", "record_id AS claimed_by"
    )
    outbound_refs = auxiliary_records.selectExpr(
        "record_id",
        "coalesce(get(array_compact(concurrent_to), 0), record_id) AS named",
    )
    links = outbound_refs.unionByName(inbound_refs, allowMissingColumns=True).groupBy(
        "record_id"
    )
    links = links.agg(
        F.expr("coalesce(min(claimed_by), min(named)) AS partner"),
        F.count("named").alias("n"),
    )
    links = stored(links.where("n > 0").drop("n"))
    assignments = join_salted(
        links, links.toDF("partner", "further"), "partner", ["record_id"], "left"
    )
    assignments = stored(
        assignments.selectExpr("record_id", "coalesce(further, partner) AS capture_id")
    )
    assignments = (
        _salt_large_captures(assignments, records_per_row)
        if records_per_row
        else assignments.selectExpr("*", "0L AS part")
    )

    capture_records = (
        auxiliary_records.selectExpr("record_id", "struct(*) AS record")
        .join(assignments, "record_id")
        .drop("record_id")
    )
    capture_records = capture_records.unionByName(
        answers.selectExpr(
            "record_id AS capture_id", "0L AS part", "struct(*) AS record"
        )
    )
    return capture_records.groupBy("capture_id", "part").agg(
        F.expr(
            "min(record) FILTER (WHERE record.record_type NOT IN ('request', 'metadata')) AS answer"
        ),
        F.expr(
            "sort_array(collect_set(record) FILTER (WHERE record.record_type = 'request')) AS requests"
        ),
        F.expr(
            "sort_array(collect_set(record) FILTER (WHERE record.record_type = 'metadata')) AS metadata"
        ),
    )


def _salt_large_captures(assignments: DataFrame, records_per_row: int) -> DataFrame:
    part_counts = assignments.groupBy("capture_id").agg(
        F.ceil(F.count("*") / records_per_row).alias("n_parts")
    )
    assignments = join_salted(
        assignments,
        stored(part_counts.where("n_parts > 1")),
        "capture_id",
        ["record_id"],
        "left",
    )
    return assignments.selectExpr(
        "record_id",
        "capture_id",
        "pmod(xxhash64(record_id), coalesce(n_parts, 1)) AS part",
    )


def _name_as_archives(spark: SparkSession, folder: str) -> None:
    """Rename the output files to the ``.warc.gz`` extension readers expect, then write the ``_SUCCESS`` marker.

    Spark's writers choose their own file extensions. Renames run concurrently because object stores implement
    them as copies.
    """
    make_path = spark._jvm.org.apache.hadoop.fs.Path
    fs = make_path(folder).getFileSystem(spark._jsc.hadoopConfiguration())

    def rename(name: str) -> None:
        if not fs.rename(
            make_path(folder, name),
            make_path(folder, f"{name.removesuffix('.txt')}.warc.gz"),
        ):
            raise OSError(f"Could not rename {folder}/{name}")

    names = (status.getPath().getName() for status in fs.listStatus(make_path(folder)))
    with ThreadPoolExecutor(CONCURRENT_RENAMES) as pool:
        list(pool.map(rename, [name for name in names if name.endswith(".txt")]))
    fs.createNewFile(make_path(folder, "_SUCCESS"))
