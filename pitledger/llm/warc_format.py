"""Serialization and streaming parsing of WARC 1.1 records (ISO 28500)."""

from __future__ import annotations

import base64
import hashlib
import re
import string
from collections.abc import Iterable, Iterator, Mapping
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n\r\n"
_HTTP_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n|\Z")


def format_digest_field(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def digest_field_to_hex(field: str) -> str:
    """Convert a SHA-1 digest field to unprefixed lowercase hex. Other digests are only lowercased."""
    if re.fullmatch(r"(?i)sha1:[a-z2-7]{32}", field):
        return base64.b32decode(field[5:].upper()).hex()
    return field.lower().removeprefix("sha1:")


def format_uri_field(url: str | None) -> str:
    """Percent-encode spaces, control and non-ASCII characters so a URL is safe in a header."""
    return quote(url, safe=string.punctuation) if url else "about:blank"


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding the block digest and length and omitting fields set to None."""
    fields = {
        **fields,
        "WARC-Block-Digest": format_digest_field(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return _BLANK_LINE.join(["\r\n".join(["WARC/1.1", *lines]).encode(), block, b""])


def _parse_headers(header: bytes) -> dict[str, str]:
    unfolded = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace").strip())
    version, *lines = unfolded.split("\r\n")
    pairs = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip() for name, _, value in pairs}
    if (
        not version.startswith("WARC/")
        or not fields.get("content-length", "").isdecimal()
    ):
        raise ValueError(f"not the head of a WARC record: {header[:60]!r}")
    return fields


def parse_warc_records(
    chunks: Iterable[bytes],
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields and content block from an arbitrarily chunked stream.

    Field names are lowercased. Blocks are read by Content-Length, so they can contain any bytes,
    including nested archives. Raises `ValueError` if a record is malformed or truncated.
    """
    buffer, fields = bytearray(), None
    for chunk in chunks:
        buffer += chunk
        while True:
            if fields is None:
                if (header_end := buffer.find(_BLANK_LINE)) < 0:
                    break
                header = bytes(buffer[:header_end])
                del buffer[: header_end + len(_BLANK_LINE)]
                fields = _parse_headers(header) if header.strip() else None
            elif len(buffer) >= (content_length := int(fields["content-length"])):
                yield fields, bytes(buffer[:content_length])
                del buffer[:content_length]
                fields = None
            else:
                break
    if fields is not None or buffer.strip():
        raise ValueError("the archive ends inside a record")


def split_http_block(fields: Mapping[str, str], block: bytes) -> tuple[bytes, bytes]:
    """Split a block into its HTTP headers (including the trailing blank line) and its payload."""
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    header_end = _HTTP_HEADER_END_PATTERN.search(block).end() if is_http else 0
    return block[:header_end], block[header_end:]
