"""Parse and serialise WARC records (ISO 28500), and decode the HTTP responses they contain."""

from __future__ import annotations

import base64
import codecs
import hashlib
import re
import zlib
from collections.abc import Callable, Iterator, Mapping
from itertools import chain, pairwise
from typing import BinaryIO, NamedTuple

RECORD_END = b"\r\n\r\n"
SEGMENT_BYTES = 64 << 20

# Deflate expands data by at most about 1000x, so each step yields no more than a few megabytes.
_STEP_BYTES = 4096
_GZIP_OR_ZLIB = zlib.MAX_WBITS | 32

_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\ncontent-length:\s*([0-9]{1,9})\s", re.IGNORECASE
)
_HEADER_FOLD_PATTERN = re.compile(r"\r?\n[ \t]+")
_LINE_BREAK_PATTERN = re.compile(r"[\r\n]+")
_CHUNK_HEADER_PATTERN = re.compile(
    rb"(?:\r?\n)?([0-9a-fA-F]{1,15})(?:[; \t][^\n]*)?\r?\n"
)
_CHARSET_PATTERN = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_BYTE_ORDER_MARKS = {
    "utf-16": (codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE),
    "utf-32": (codecs.BOM_UTF32_LE, codecs.BOM_UTF32_BE),
}


class MalformedRecordError(ValueError):
    """Raised when a record or response cannot be parsed. The message gives the reason."""


class Message(NamedTuple):
    """A WARC or HTTP message: start line, headers in their original order and case, and body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    def get(self, name: str) -> str | None:
        """Return the first value of a header, matching its name case-insensitively."""
        name = name.lower()
        return next(
            (value for field, value in self.fields if field.lower() == name), None
        )


def split_records(stream: BinaryIO) -> Iterator[bytes]:
    """Split a stream into records by ``Content-Length``, skipping any bytes between records."""
    for line in stream:
        if line.startswith(b"WARC/"):
            header = bytearray(line)
            while line.strip():
                line = stream.readline()
                header += line
            length_match = _CONTENT_LENGTH_PATTERN.search(header)
            yield bytes(header) + stream.read(
                int(length_match[1]) if length_match else 0
            )


def parse_record(record: bytes | None) -> Message:
    """Parse a WARC record into a message whose body is the content block."""
    message = _parse_message(record or b"", "WARC")
    length = message.get("Content-Length") or ""
    if not re.fullmatch("[0-9]{1,18}", length):
        raise MalformedRecordError("no valid Content-Length")
    if int(length) > len(message.body):
        raise MalformedRecordError("the block is cut off")
    return message._replace(body=message.body[: int(length)])


def format_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialise a WARC record, omitting empty headers and adding ``Content-Length``."""
    lines = [
        f"{name}: {_LINE_BREAK_PATTERN.sub(' ', value)}"
        for name, value in headers.items()
        if value
    ]
    header_text = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return header_text.encode() + RECORD_END + block + RECORD_END


def compute_digest(content: bytes) -> str:
    """Return the conventional WARC digest: Base32-encoded SHA-1 with a ``sha1:`` prefix."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def digest_matches(labelled_digest: str | None, content: bytes) -> bool | None:
    """Verify ``content`` against a Base32 or hex digest; return None if it is missing or unsupported."""
    algorithm, _, value = (labelled_digest or "").lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return None
    digest = hashlib.new(algorithm, content).digest()
    encoded_digests = digest.hex(), base64.b32encode(digest).decode().lower().rstrip(
        "="
    )
    return value.rstrip("=") in encoded_digests


def parse_response(block: bytes) -> Message:
    """Parse an HTTP response, decoding any chunked transfer encoding in its body."""
    response = _parse_message(block, "HTTP")
    body = response.body
    # Some crawlers dechunk the body but keep the Transfer-Encoding header.
    if "chunked" not in (
        response.get("Transfer-Encoding") or ""
    ).lower() or not _CHUNK_HEADER_PATTERN.match(body):
        return response
    chunks, position = [], 0
    while (chunk_header := _CHUNK_HEADER_PATTERN.match(body, position)) and (
        size := int(chunk_header[1], 16)
    ):
        position = min(chunk_header.end() + size, len(body))
        chunks.append(body[chunk_header.end() : position])
    return response._replace(body=b"".join(chunks))


def iter_decoded_payload(
    response: Message, on_error: Callable[[str], None]
) -> Iterator[str]:
    """Yield the payload as text, using the header charset, then a meta tag charset, then UTF-8.

    Compressed payloads are yielded in segments of roughly ``SEGMENT_BYTES``. If one is corrupt or
    truncated, output stops at that point and ``on_error`` is called with the reason.
    """
    content_encoding = (response.get("Content-Encoding") or "identity").lower()
    decoder = None
    for segment, next_segment in pairwise(
        chain(_iter_segments(response.body, content_encoding, on_error), [None])
    ):
        decoder = decoder or _make_decoder(response, segment[:1024])
        yield decoder(segment, next_segment is None)


def _make_decoder(response: Message, prefix: bytes) -> Callable[[bytes, bool], str]:
    charset = _detect_charset(response, prefix)
    if charset in ("utf-16", "utf-32") and not prefix.startswith(
        _BYTE_ORDER_MARKS[charset]
    ):
        charset += "-le"
    charset_decoder = codecs.getincrementaldecoder(charset)("replace")
    bom_stripper = codecs.getincrementaldecoder("utf-8-sig")()

    def decode(segment: bytes, is_last: bool) -> str:
        try:
            text = charset_decoder.decode(segment, is_last)
        except UnicodeError:
            text = segment.decode(errors="replace")
        # Round-trip through UTF-8 to replace the lone surrogates that a few codecs can produce.
        return bom_stripper.decode(text.encode(errors="replace"), is_last)

    return decode


def _detect_charset(response: Message, prefix: bytes) -> str:
    for source in ((response.get("Content-Type") or "").encode(), prefix):
        if charset_match := _CHARSET_PATTERN.search(source):
            try:
                prefix.decode(charset_match[1].decode(), "replace")
                return (
                    codecs.lookup(charset_match[1].decode()).name if prefix else "utf-8"
                )
            except (LookupError, UnicodeError):
                continue
    return "utf-8"


def _iter_segments(
    content: bytes, content_encoding: str, on_error: Callable[[str], None]
) -> Iterator[bytes]:
    if content_encoding == "identity":
        yield content
        return
    segment = bytearray()
    try:
        for chunk in filter(None, _decompress(content, content_encoding)):
            if len(segment) >= SEGMENT_BYTES:
                yield bytes(segment)
                segment.clear()
            segment += chunk
    except MalformedRecordError as error:
        on_error(str(error))
        if not segment:
            return
    yield bytes(segment)


def _decompress(content: bytes, content_encoding: str) -> Iterator[bytes]:
    """Yield decompressed chunks from all members of the stream, skipping padding after each."""
    decode_error = MalformedRecordError(
        f"the payload cannot be read as {content_encoding}"
    )
    if content_encoding not in ("gzip", "x-gzip", "deflate"):
        raise decode_error
    decompressor = zlib.decompressobj(_GZIP_OR_ZLIB)
    try:
        decompressor.copy().decompress(content[:2])
    except zlib.error:
        decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    for start in range(0, len(content), _STEP_BYTES):
        chunk = content[start : start + _STEP_BYTES]
        while chunk := chunk.lstrip(b"\0\t\r\n ") if decompressor.eof else chunk:
            if decompressor.eof:
                decompressor = zlib.decompressobj(_GZIP_OR_ZLIB)
            try:
                yield decompressor.decompress(chunk)
            except zlib.error as error:
                raise decode_error from error
            chunk = decompressor.unused_data
    if content and not decompressor.eof:
        raise MalformedRecordError(f"the {content_encoding} payload is cut off")


def _parse_message(content: bytes, protocol: str) -> Message:
    header_end = _HEADER_END_PATTERN.search(content)
    if not header_end or not content.startswith(f"{protocol}/".encode()):
        raise MalformedRecordError(f"no {protocol} header")
    header_text = _HEADER_FOLD_PATTERN.sub(
        " ", content[: header_end.start()].decode(errors="replace")
    )
    first_line, *lines = header_text.split("\n")
    pairs = (line.partition(":") for line in lines)
    headers = [(name.strip(), value.strip()) for name, colon, value in pairs if colon]
    return Message(first_line.strip(), headers, content[header_end.end() :])
