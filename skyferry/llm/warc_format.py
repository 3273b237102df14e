"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_CRLF = b"\r\n"
_MAX_LINE_BYTES = 2**24
_READ_BYTES = 2**24
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")


class WarcFormatError(ValueError):
    """Raised for a malformed record or file. The message is the fault code."""


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is ``None``."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join(
        [
            f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode(),
            block,
            _CRLF,
            _CRLF,
        ]
    )


def read_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and content block. Buffers one record at a time."""
    while line := file.readline(_MAX_LINE_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise WarcFormatError("bad_record")
        lines = []
        while (line := file.readline(_MAX_LINE_BYTES)).strip():
            lines.append(line)
        fields = parse_fields(b"".join(lines))
        length = number(fields, "content-length")
        if length is None or length < 0:
            raise WarcFormatError("bad_record")
        yield fields, b"".join(_pieces(file, length))


def _pieces(file: BinaryIO, length: int) -> Iterator[bytes]:
    """Yield the next ``length`` bytes in bounded chunks, to avoid a huge allocation if the length is corrupt."""
    while length:
        chunk = file.read(min(length, _READ_BYTES))
        if not chunk:
            raise WarcFormatError("truncated_file")
        length -= len(chunk)
        yield chunk


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse WARC or HTTP header fields, unfolding continuation lines that start with whitespace."""
    text = header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    parts = (line.partition(":") for line in text.split("\n"))
    return {
        name.strip().lower(): value.strip() for name, colon, value in parts if colon
    }


def number(fields: Mapping[str, str], name: str) -> int | None:
    """Parse a field as a signed 64-bit integer. Return ``None`` if it is missing, invalid or out of range."""
    try:
        value = int(fields[name])
    except (KeyError, ValueError):
        return None
    return value if -(2**63) <= value < 2**63 else None


def format_response_header(framing_header: str) -> bytes:
    return f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n{framing_header}\r\n\r\n".encode()


def format_chunked_response(payload: bytes, chunk_bytes: int) -> bytes:
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    encoded_chunks = (b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
    return b"".join(
        [
            format_response_header("Transfer-Encoding: chunked"),
            *encoded_chunks,
            b"0\r\n\r\n",
        ]
    )


def parse_response(block: bytes) -> tuple[dict[str, str], bytes]:
    """Return an HTTP message's header fields and payload, decoding any chunked transfer encoding."""
    header, _, body = block.partition(_CRLF + _CRLF)
    fields = parse_fields(header)
    is_chunked = body and fields.get("transfer-encoding", "").lower().endswith(
        "chunked"
    )
    return fields, decode_chunks(body) if is_chunked else body


def decode_chunks(body: bytes) -> bytes:
    """Decode a chunked HTTP body, ignoring chunk extensions and trailers."""
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE_PATTERN.match(body, offset):
        size = int(size_match[1], 16)
        if size == 0:
            return b"".join(chunks)
        stop = size_match.end() + size
        if body[stop : stop + 2] != _CRLF:
            break
        chunks.append(body[size_match.end() : stop])
        offset = stop + 2
    raise WarcFormatError("bad_chunk")
