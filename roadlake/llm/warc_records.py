"""Serialize and parse WARC 1.1 response and revisit records, one gzip member per record."""

import base64
import hashlib
import time
import uuid
import zlib
from collections.abc import Iterator, Mapping
from string import punctuation
from urllib.parse import quote

# Standard WARC profile for a record whose payload duplicates one already stored.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_GZIP_WBITS = 31
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 2**13


def format_record(page: Mapping, level: int) -> bytes:
    """Serialize a page's `id`, `url`, `time`, `payload` and `digest` as a gzipped WARC record.

    The record is a revisit if the page's `original` is set, and a response otherwise.
    """
    payload = page["payload"]
    original = page["original"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, page["digest"]),
        "WARC-Date": _format_date(page),
        "WARC-Target-URI": _escape_url(page["url"]),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(page["digest"])).decode(),
        "WARC-Page-ID": page["id"],
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, page["digest"]),
            "WARC-Refers-To-Target-URI": _escape_url(original["url"]),
            "WARC-Refers-To-Date": _format_date(original),
            "WARC-Refers-To-Page-ID": original["id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return zlib.compress(
        _format_header("WARC/1.1", fields) + block + _BLANK_LINE, level, _GZIP_WBITS
    )


def empty_gzip_member() -> bytes:
    """Return an empty gzip member, which always ends in a zero byte."""
    return zlib.compress(b"", 1, _GZIP_WBITS)


def parse_records(archive: memoryview) -> Iterator[dict]:
    """Yield each response and revisit record with the `offset` and `length` of its gzip member."""
    for offset, length, member in _iter_gzip_members(archive):
        position = 0
        while position < len(member):
            fields, start = _parse_header(member, position, b"WARC/")
            end = start + int(fields["content-length"])
            if not member.startswith(_BLANK_LINE, end):
                raise ValueError(
                    f"The record at byte {offset} is not as long as it says"
                )
            position = end + len(_BLANK_LINE)
            if fields["warc-type"] in ("response", "revisit"):
                yield {
                    "offset": offset,
                    "length": length,
                    **_parse_capture(fields, member[start:end]),
                }


def _format_header(first_line: str, fields: Mapping) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _format_date(page: Mapping) -> str:
    return time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime(page["time"]))


def _escape_url(url: bytes | None) -> str:
    return quote(url or b"", safe=punctuation)


def _record_id(page: Mapping, digest: str) -> str:
    name = f"{page['id']} {_escape_url(page['url'])} {page['time']} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _iter_gzip_members(archive: memoryview) -> Iterator[tuple[int, int, bytes]]:
    offset = 0
    while offset < len(archive):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        end = offset
        while not decompressor.eof:
            if not (chunk := archive[end : end + _READ_BYTES]):
                raise ValueError(f"The archive ends inside the record at byte {offset}")
            parts.append(decompressor.decompress(chunk))
            end += len(chunk) - len(decompressor.unused_data)
        yield offset, end - offset, b"".join(parts)
        offset = end


def _parse_header(
    data: bytes, start: int, protocol: bytes
) -> tuple[dict[str, str], int]:
    """Return the header fields, keyed by lowercase name, and the offset of the body."""
    if not data.startswith(protocol, start):
        raise ValueError(f"Expected {protocol!r}, found {data[start : start + 20]!r}")
    end = data.index(_BLANK_LINE, start)
    lines = (
        line.partition(":")
        for line in data[start:end].decode(errors="replace").split("\r\n")
    )
    return {name.lower(): value.strip() for name, _, value in lines}, end + len(
        _BLANK_LINE
    )


def _parse_capture(fields: Mapping[str, str], block: bytes) -> dict:
    def parse_int(text: str | None) -> int | None:
        return int(text) if text else None

    headers, start = (
        _parse_header(block, 0, b"HTTP/") if block.startswith(b"HTTP/") else ({}, 0)
    )
    algorithm, _, expected = fields.get("warc-payload-digest", "").partition(":")
    digest = (
        base64.b32decode(expected).hex()
        if algorithm == "sha1" and len(expected) == 32
        else None
    )
    payload = None
    size = parse_int(headers.get("content-length"))
    if fields["warc-type"] == "response":
        payload = block[start:]
        expected = digest
        digest = hashlib.sha1(payload).hexdigest()
        size = len(payload)
        if expected not in (None, digest):
            raise ValueError(
                f"The payload of {fields['warc-record-id']} does not match its digest"
            )
    return {
        "record_type": fields["warc-type"],
        "page_id": parse_int(fields.get("warc-page-id")),
        "url": fields.get("warc-target-uri"),
        "date": fields["warc-date"],
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
        "refers_to": parse_int(fields.get("warc-refers-to-page-id")),
    }
