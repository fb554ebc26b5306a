"""Parse and serialize individual WARC records (ISO 28500), and decode the HTTP responses they contain."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from dataclasses import dataclass
from functools import cached_property

BLANK_LINE = b"\r\n\r\n"

Headers = list[tuple[str, str]]

_END_OF_HEADERS = re.compile(rb"\r?\n\r?\n")
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_STATUS_LINE = re.compile(r"(HTTP/\S+) +(\d{3}) *(.*)", re.ASCII)
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]{1,15})[^\n]*\n")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE | re.ASCII)


class MalformedRecordError(ValueError):
    """Raised when a record cannot be parsed or its content does not match its headers."""


@dataclass(frozen=True)
class Message:
    """A start line, headers and a body: the structure shared by WARC records and HTTP messages."""

    first_line: str
    headers: Headers
    body: bytes

    @classmethod
    def parse(cls, data: bytes) -> Message:
        if not (delimiter := _END_OF_HEADERS.search(data)):
            raise MalformedRecordError("the headers do not end")
        try:
            header_text = data[: delimiter.start()].decode()
        except UnicodeDecodeError:
            header_text = data[: delimiter.start()].decode("latin-1")
        first_line, *lines = _HEADER_CONTINUATION.sub(" ", header_text).split("\n")
        fields = (line.partition(":") for line in lines)
        return cls(
            first_line.strip(),
            [(name.strip(), value.strip()) for name, _, value in fields],
            data[delimiter.end() :],
        )

    def get(self, name: str) -> str | None:
        """Return the first value of a header, matching its name case-insensitively."""
        return self._by_name.get(name.lower())

    @cached_property
    def _by_name(self) -> dict[str, str]:
        return {name.lower(): value for name, value in reversed(self.headers)}


def get_content_length(record: Message) -> int:
    length = record.get("Content-Length") or ""
    if not record.first_line.startswith("WARC/") or not re.fullmatch(
        r"[0-9]{1,18}", length
    ):
        raise MalformedRecordError("not a WARC record")
    return int(length)


def parse_record(data: bytes) -> Message:
    """Parse a WARC record, trimming its body to Content-Length."""
    record = Message.parse(data)
    length = get_content_length(record)
    if len(record.body) < length:
        raise MalformedRecordError("the block is cut short")
    return Message(record.first_line, record.headers, record.body[:length])


def format_record(headers: Headers, block: bytes) -> bytes:
    """Serialize a record, adding block digest and length headers. Concatenated records form a valid WARC file."""
    fields = [
        *headers,
        ("WARC-Block-Digest", compute_digest(block)),
        ("Content-Length", len(block)),
    ]
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields)]
    )
    return b"".join([header_text.encode(), BLANK_LINE, block, BLANK_LINE])


def compute_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def digest_matches(expected: str | None, content: bytes) -> bool | None:
    """Check a Base32 or hex digest against ``content``. Return None if it is missing or its algorithm is unknown."""
    algorithm, _, value = (expected or "").lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, content).digest()
    return value == actual.hex() or value.rstrip("=") == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def parse_status(response: Message) -> tuple[str, str, str]:
    """Return the HTTP version, status code and reason phrase."""
    if not (status := _STATUS_LINE.match(response.first_line)):
        raise MalformedRecordError("the block is no HTTP response")
    return status.groups()


def dechunk_body(response: Message) -> bytes:
    """Decode chunked transfer encoding. Tolerates crawlers that dechunk the body but leave the header in place."""
    body, chunks, offset = response.body, [], 0
    if "chunked" not in (response.get("Transfer-Encoding") or "").lower():
        return body
    while (size_line := _CHUNK_SIZE.match(body, offset)) and (
        size := int(size_line[1], 16)
    ):
        chunks.append(body[size_line.end() : size_line.end() + size])
        offset = size_line.end() + size
    return b"".join(chunks) if chunks or size_line else body


def decode_text(response: Message, body: bytes, max_bytes: int) -> str:
    """Decompress a body and decode it using the charset declared in the headers or page, falling back to UTF-8."""
    encoding = (response.get("Content-Encoding") or "identity").lower()
    if encoding != "identity":
        body = _decompress(body, encoding, max_bytes)
    charset_match = _CHARSET.search(
        response.get("Content-Type") or ""
    ) or _CHARSET.search(body[:1024].decode("latin-1"))
    try:
        return body.decode(charset_match[1] if charset_match else "utf-8", "replace")
    except (LookupError, ValueError):
        return body.decode("utf-8", "replace")


def _decompress(body: bytes, encoding: str, max_bytes: int) -> bytes:
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise MalformedRecordError(f"unknown content encoding {encoding}")
    # Try auto-detecting a gzip or zlib header first, then fall back to raw deflate.
    for wbits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
        decompressor = zlib.decompressobj(wbits)
        try:
            content = decompressor.decompress(body, max_bytes + 1)
        except zlib.error:
            continue
        if len(content) > max_bytes:
            raise MalformedRecordError(
                f"the payload inflates to more than {max_bytes} bytes"
            )
        if decompressor.eof:
            return content
    raise MalformedRecordError("the payload cannot be inflated")
