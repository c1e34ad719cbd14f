"""Format and parse WARC 1.1 records (ISO 28500), one per gzip member, and CDXJ index lines."""

import base64
import hashlib
import json
import re
import uuid
import zlib
from typing import NamedTuple
from urllib.parse import quote

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f]")
_URL_PARTS = re.compile(r"[a-z][a-z0-9+.-]*://(?:www\.)?([^/?#]*)([^#]*)")
_STATUS = re.compile(r"HTTP/\S+ +([0-9]{3})")
_HEADER_CONTINUATION = re.compile(r"\r\n[ \t]+")
_CHUNK_SIZE = re.compile(rb"(?:\A|\r\n)([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")


class Capture(NamedTuple):
    """A captured page. ``content`` is the SHA-256 digest of its payload."""

    page_id: int | None
    url: str | None
    content: bytes

    @property
    def record_id(self) -> str:
        """A deterministic id, so a revisit can reference a record in any other archive."""
        name = f"{self.page_id} {self.content.hex()} {self.uri}"
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"

    @property
    def uri(self) -> str:
        """The URL, percent-encoding any characters that could terminate a header or index field."""
        return _UNSAFE_IN_URL.sub(
            lambda match: quote(match[0]), self.url or "about:blank"
        )


class Record(NamedTuple):
    """A parsed record, with its WARC ``headers`` and ``http`` headers keyed by lowercase name.

    The payload is the block without the HTTP status line, headers and chunk framing. Per the
    standard, a content encoding such as gzip is part of the payload.
    """

    headers: dict[str, str]
    status: int | None
    http: dict[str, str]
    payload: bytes


def format_record(
    page: Capture, payload: bytes, date: str, original: Capture | None
) -> bytes:
    """Serialize a response record with the payload, or a revisit of ``original`` if given."""
    block = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode() + (b"" if original else payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": page.uri,
        "WARC-Page-ID": page.page_id,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id,
            "WARC-Refers-To-Target-URI": original.uri,
            "WARC-Refers-To-Date": date,
        }
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header_bytes = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        header_bytes + _BLANK_LINE + block + _BLANK_LINE, 3, _GZIP_WBITS
    )


def parse_record(data: bytes) -> Record:
    """Parse a gzipped or uncompressed record produced by any WARC writer."""
    record = (
        zlib.decompress(data, _GZIP_WBITS) if data.startswith(b"\x1f\x8b") else data
    )
    version, headers, rest = _split_message(record)
    length = int(headers.get("content-length", -1))
    if not version.startswith("WARC/") or not 0 <= length <= len(rest):
        raise ValueError("the index does not point at a whole WARC record")
    if not headers.get("content-type", "").lower().startswith("application/http"):
        return Record(headers, None, {}, rest[:length])
    status_line, http_headers, body = _split_message(rest[:length])
    if "chunked" in http_headers.get("transfer-encoding", "").lower():
        body = _decode_chunked_body(body)
    status_match = _STATUS.match(status_line)
    return Record(headers, status_match and int(status_match[1]), http_headers, body)


def format_index_line(uri: str, date: str, **fields) -> str:
    """Format a CDXJ line: SURT key (so a site's lines sort together), timestamp and JSON fields."""
    key = uri.lower()
    if parts := _URL_PARTS.match(key):
        key = f"{','.join(reversed(parts[1].split('.')))}){parts[2] or '/'}"
    return f"{key} {re.sub('[^0-9]', '', date)} {json.dumps({'url': uri} | fields)}\n"


def parse_index_line(line: bytes) -> dict | None:
    """Return the JSON fields of a CDXJ line, or None for a blank or metadata line."""
    if not line.strip() or line.startswith(b"!meta 0 "):
        return None
    return json.loads(line.split(b" ", 2)[2])


def _split_message(message: bytes) -> tuple[str, dict[str, str], bytes]:
    """Split a WARC or HTTP message into its first line, headers and remaining bytes."""
    header_bytes, _, rest = message.partition(_BLANK_LINE)
    first_line, *lines = _HEADER_CONTINUATION.sub(
        " ", header_bytes.decode(errors="replace")
    ).split("\r\n")
    fields = (line.partition(":") for line in lines)
    return (
        first_line,
        {name.lower(): value.strip(" \t") for name, _, value in fields},
        rest,
    )


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked body, or return it unchanged if the framing is missing or incomplete.

    Some writers de-chunk the body but keep the Transfer-Encoding header.
    """
    chunks, offset = [], 0
    while size_line := _CHUNK_SIZE.match(body, offset):
        if not (size := int(size_line[1], 16)):
            return b"".join(chunks)
        offset = min(size_line.end() + size, len(body))
        chunks.append(body[size_line.end() : offset])
    return body
