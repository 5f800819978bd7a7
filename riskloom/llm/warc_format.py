"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain (RFC 9112)."""

import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_CRLF = b"\r\n"
_CHUNK_START = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_IS_CHUNKED = re.compile(rb"(?im)^transfer-encoding:[^\r\n]*\bchunked[ \t]*\r?$")


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers whose value is None."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return (
        "\r\n".join(
            ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + 2 * _CRLF
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers (keyed by lowercase name) and block. Raise ValueError on malformed framing."""
    while version := stream.readline(64):
        if not version.startswith(b"WARC/"):
            raise ValueError("a record does not start with a version line")
        headers, name = {}, ""
        while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if line[0] in " \t":
                headers[name] = f"{headers.get(name, '')} {line.strip()}".lstrip()
            else:
                name, _, value = line.partition(":")
                headers[name := name.lower()] = value.strip()
        length = int(headers.get("content-length", ""))
        block = stream.read(max(length, 0))
        if len(block) != length or stream.read(4) != 2 * _CRLF:
            raise ValueError("a record is not as long as it says")
        yield headers, block


def format_response(payload: bytes | None, chunk_bytes: int) -> bytes:
    """Build a chunked HTTP response. If `payload` is None, return only the status line and headers."""
    headers = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    if payload is None:
        return headers
    chunks = [
        payload[offset : offset + chunk_bytes]
        for offset in range(0, len(payload), chunk_bytes)
    ]
    return headers + b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


def response_payload(message: bytes) -> bytes:
    """Return the HTTP response body without chunk framing or trailers. Raise ValueError on malformed framing."""
    headers, separator, body = message.partition(2 * _CRLF)
    if not separator:
        raise ValueError("the HTTP head does not end")
    if not _IS_CHUNKED.search(headers):
        return body
    chunks, offset = [], 0
    while chunk_header := _CHUNK_START.match(body, offset):
        offset = chunk_header.end() + int(chunk_header[1], 16)
        if offset == chunk_header.end():
            return b"".join(chunks)
        if body[offset : offset + 2] != _CRLF:
            break
        chunks.append(body[chunk_header.end() : offset])
        offset += 2
    raise ValueError("the chunked framing is broken")
