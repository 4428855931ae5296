"""Serialisation and parsing of individual WARC 1.1 records (ISO 28500)."""

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping
from typing import Any, BinaryIO
from urllib.parse import quote

# The standard WARC profile for a revisit whose payload is identical to that of an earlier response.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
EMPTY_GZIP_MEMBER = gzip.compress(b"", mtime=0)
RECORD_START = b"WARC/"

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_LEVEL = 6
_HEADER_TERMINATOR = re.compile(rb"\r?\n\r?\n")
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7F<>]")


def base32_sha1(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest that follows ``sha1:`` in WARC headers."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _record_id(capture_key: bytes, duplicate_index: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{capture_key.hex()}.{duplicate_index}')}>"


def _escape_uri(url: str | None) -> str:
    return _UNSAFE_IN_URI.sub(lambda match: quote(match[0]), url or "about:blank")


def format_record(record: Mapping[str, Any]) -> bytes:
    """Serialise a record as a gzip member with new WARC headers: a revisit if it has an ``original``, else a response."""
    original = record["original"]
    block = record["http_head"] + (b"" if original else record["payload"])
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(record["capture"], record["repeat"]),
        "WARC-Date": record["date"],
        "WARC-Target-URI": _escape_uri(record["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(record['sha1']).decode()}",
        "WARC-Block-Digest": f"sha1:{base32_sha1(block)}",
        "Page-ID": record["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(original["capture"], 0),
            "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
            "WARC-Refers-To-Date": original["date"],
            "WARC-Truncated": "length",
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return gzip.compress(
        b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block), _GZIP_LEVEL, mtime=0
    )


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            fields[name] = f"{fields[name]} {line.strip()}".lstrip()
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip(" \t")
    return fields


def _parse_record(fields: Mapping[str, str], block: bytes) -> dict[str, Any]:
    terminator = (
        _HEADER_TERMINATOR.search(block) if block.startswith(b"HTTP/") else None
    )
    header_size = terminator.end() if terminator else 0
    payload = block[header_size:] if fields["warc-type"] == "response" else None
    declared_digest = (
        fields.get("warc-payload-digest", "").upper().removeprefix("SHA1:")
    )
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields["warc-type"],
        "page_id": int(fields["page-id"]) if "page-id" in fields else None,
        "url": fields.get("warc-target-uri", "").strip("<>") or None,
        "date": fields.get("warc-date"),
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_digest": (
            (declared_digest or None) if payload is None else base32_sha1(payload)
        ),
        "payload_bytes": None if payload is None else len(payload),
        "http_head": block[:header_size] or None,
        "payload": payload,
    }


class _JoinedPartsStream(io.RawIOBase):
    """A stream of parts joined by ``RECORD_START`` that buffers only one part at a time."""

    def __init__(self, parts: Iterable[bytes]) -> None:
        self.waiting = iter(parts)
        self.part = io.BytesIO(next(self.waiting, b""))

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while (
            not (size := self.part.readinto(buffer))
            and (part := next(self.waiting, None)) is not None
        ):
            self.part = io.BytesIO(RECORD_START + part)
        return size


def parse_records(parts: Iterable[bytes]) -> Iterator[dict[str, Any]]:
    """Yield the response and revisit records of an uncompressed or gzipped archive. Raises if it is corrupt.

    ``parts`` holds the whole archive, or the archive split on any ``RECORD_START``, even inside a payload.
    """
    stream = io.BufferedReader(_JoinedPartsStream(parts))
    if stream.peek().startswith(_GZIP_MAGIC):
        stream = gzip.open(stream)
    while line := stream.readline():
        if not line.strip():
            continue
        fields = _read_header_fields(stream)
        if (
            not line.startswith(RECORD_START)
            or not fields.get("content-length", "").isdigit()
        ):
            raise ValueError(f"Not a WARC record: {line[:40]!r}")
        block = stream.read(size := int(fields["content-length"]))
        if len(block) < size:
            raise ValueError(f"The record {fields.get('warc-record-id')} is cut short")
        if fields.get("warc-type") in ("response", "revisit"):
            yield _parse_record(fields, block)
