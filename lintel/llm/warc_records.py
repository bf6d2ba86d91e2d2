"""Serialize and parse WARC 1.1 records (ISO 28500), each stored as a separate gzip member."""

import base64
import gzip
import hashlib
import string
import uuid
from collections.abc import Iterator
from typing import Any, BinaryIO
from urllib.parse import quote

from lintel.llm.shards import CorruptFileError

# The standard profile URI for a revisit whose payload is stored in another record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Extension fields that link records to their source rows.
_PAGE_ID = "Lintel-Page-ID"
_REFERS_TO_PAGE_ID = "Lintel-Refers-To-Page-ID"

_VERSION_LINE = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_COMPRESSION_LEVEL = 6


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record written at the start of each file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name, date),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        fields, b"software: lintel\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(page: dict[str, Any], date: str) -> bytes:
    """Build a ``response`` with the page's payload, or a ``revisit`` if ``original`` is set."""
    original = page["original"]
    block = _HTTP_HEAD % page["payload_bytes"] + _BLANK_LINE
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(
            page["page_id"], page["url"], page["sha1"], page["copy"], date
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": _format_digest(page["sha1"]),
        "Content-Type": "application/http; msgtype=response",
        _PAGE_ID: page["page_id"],
    }
    if not original:
        return _build_gzip_member(fields, block + page["payload"])
    fields |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(
            original["page_id"], original["url"], page["sha1"], 0, date
        ),
        "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        _REFERS_TO_PAGE_ID: original["page_id"],
    }
    return _build_gzip_member(fields, block)


def read_pages(stream: BinaryIO) -> Iterator[dict[str, Any]]:
    """Yield pages from a decompressed stream, validating each record's length and digests."""
    while version := stream.readline():
        if version != _VERSION_LINE:
            raise CorruptFileError(f"expected a WARC record but found {version[:40]!r}")
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        block = stream.read(int(fields["Content-Length"]))
        if stream.read(4) != _BLANK_LINE or fields["WARC-Block-Digest"] != _digest(
            block
        ):
            raise CorruptFileError(
                f"record {fields['WARC-Record-ID']} fails its block digest"
            )
        if fields["WARC-Type"] != "warcinfo":
            yield _parse_page(fields, block)


def _parse_page(fields: dict[str, str], block: bytes) -> dict[str, Any]:
    http_headers, _, payload = block.partition(_BLANK_LINE)
    is_response = fields["WARC-Type"] == "response"
    if is_response and fields["WARC-Payload-Digest"] != _digest(payload):
        raise CorruptFileError(
            f"record {fields['WARC-Record-ID']} fails its payload digest"
        )
    page_ids = {
        name: int(fields[name])
        for name in (_PAGE_ID, _REFERS_TO_PAGE_ID)
        if name in fields
    }
    return {
        "page_id": page_ids.get(_PAGE_ID),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "record_id": fields["WARC-Record-ID"],
        "refers_to": page_ids.get(_REFERS_TO_PAGE_ID),
        "refers_to_record": fields.get("WARC-Refers-To"),
        "payload_bytes": int(http_headers.rpartition(b"Content-Length: ")[2]),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload": payload if is_response else None,
    }


def _build_gzip_member(fields: dict[str, Any], block: bytes) -> bytes:
    fields = fields | {
        "WARC-Block-Digest": _digest(block),
        "Content-Length": len(block),
    }
    header_lines = "\r\n".join(
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    record = b"".join(
        [_VERSION_LINE, header_lines.encode(), _BLANK_LINE, block, _BLANK_LINE]
    )
    return gzip.compress(record, _COMPRESSION_LEVEL, mtime=0)


def _record_id(*key_parts: Any) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts)).urn}>"


def _encode_target_uri(url: str | None) -> str:
    """Percent-encode spaces, control and non-ASCII characters so the URL is safe in a header."""
    return quote(url, safe=string.punctuation) if url else "about:blank"


def _digest(content: bytes) -> str:
    return _format_digest(hashlib.sha1(content).digest())


def _format_digest(sha1: bytes) -> str:
    return "sha1:" + base64.b32encode(sha1).decode()
