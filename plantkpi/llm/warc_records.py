"""Serialisation and parsing of WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
GZIP_LEVEL = 4

_BLANK_LINE = b"\r\n\r\n"


def serialise_capture(
    page_id: int, url: str | None, payload: bytes, original: int | None, date: str
) -> bytes:
    """Serialise a page's request, response and metadata records as separate gzip members.

    The result always ends in a zero byte. If ``original`` is set, the response is replaced by a revisit
    record that refers to that page id and omits the payload.
    """
    uri = quote(url, safe=string.punctuation) if url else f"urn:page:{page_id}"
    host, _, path = uri.partition("#")[0].partition("://")[2].partition("/")

    def serialise_record(
        role: str,
        record_type: str,
        content_type: str,
        block: bytes,
        fields: dict[str, str],
    ) -> bytes:
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": _record_id(page_id, role, date),
            "WARC-Date": date,
            "WARC-Target-URI": uri,
            **fields,
            "Content-Type": content_type,
            "Content-Length": len(block),
        }
        header = "\r\n".join(
            ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
        )
        return zlib.compress(
            b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE]),
            GZIP_LEVEL,
            wbits=31,
        )

    request = f"GET /{path} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    link_fields = {"WARC-Concurrent-To": _record_id(page_id, "answer", date)}
    response_fields = {
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"
    }
    if original is None:
        response_type, block = "response", http_header.encode() + payload
    else:
        response_type, block = "revisit", http_header.encode()
        response_fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, "answer", date),
        }
    capture = (
        serialise_record(
            "request",
            "request",
            "application/http; msgtype=request",
            request,
            link_fields,
        )
        + serialise_record(
            "answer",
            response_type,
            "application/http; msgtype=response",
            block,
            response_fields,
        )
        + serialise_record(
            "metadata",
            "metadata",
            "application/warc-fields",
            f"page-id: {page_id}\r\n".encode(),
            link_fields,
        )
    )
    # A gzip member ends with its uncompressed size, whose last byte is zero below 16 MB.
    return capture if capture[-1] == 0 else capture + zlib.compress(b"", wbits=31)


def parse_records(chunks: Iterable[bytes]) -> Iterator[list[dict]]:
    """Incrementally parse one decompressed archive, yielding the records completed by each chunk."""
    buffer = bytearray()
    for chunk in chunks:
        buffer += chunk
        records, start = [], 0
        while (header_end := buffer.find(_BLANK_LINE, start)) >= 0:
            header = buffer[start:header_end].decode(errors="replace").strip()
            version, *lines = header.split("\r\n")
            fields = [
                (name.lower(), value.strip())
                for name, _, value in (line.partition(":") for line in lines)
            ]
            content_length = dict(fields).get("content-length", "")
            if not version.startswith("WARC/") or not content_length.isdecimal():
                raise ValueError(f"Not the head of a WARC record: {header[:80]!r}")
            block_start = header_end + len(_BLANK_LINE)
            block_end = block_start + int(content_length)
            if block_end + len(_BLANK_LINE) > len(buffer):
                break
            records.append(_build_record(fields, bytes(buffer[block_start:block_end])))
            start = block_end + len(_BLANK_LINE)
        del buffer[:start]
        yield records
    if buffer.strip():
        raise ValueError(f"An archive ends inside a record: {bytes(buffer[:80])!r}")


def _record_id(page_id: int, role: str, date: str) -> str:
    """Return a deterministic record id, so that a retried task writes identical bytes."""
    return (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'urn:page:{page_id}:{role}:{date}').urn}>"
    )


def _build_record(fields: list[tuple[str, str]], block: bytes) -> dict:
    fields_by_name = dict(fields)
    if "warc-record-id" not in fields_by_name:
        raise ValueError(f"A WARC record has no id: {fields}")
    http_header = None
    if fields_by_name.get("content-type", "").startswith("application/http"):
        header_bytes, _, block = block.partition(_BLANK_LINE)
        http_header = header_bytes.decode(errors="replace")
    return {
        "record_id": fields_by_name["warc-record-id"],
        "record_type": fields_by_name.get("warc-type", ""),
        "concurrent_to": [
            value for name, value in fields if name == "warc-concurrent-to"
        ],
        "refers_to": fields_by_name.get("warc-refers-to"),
        "target_uri": fields_by_name.get("warc-target-uri"),
        "date": fields_by_name.get("warc-date"),
        "http_head": http_header,
        "payload": block,
    }
