"""Parse and serialize records in the Web ARChive (WARC) format, version 1.1 (ISO 28500)."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import BinaryIO

# Standard profile URI for a revisit whose payload is identical to an earlier record's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"

# Extension header fields specific to this library.
PAGE_ID = "Page-ID"
REFERS_TO_PAGE_ID = "Refers-To-Page-ID"
PAYLOAD_LENGTH = "Payload-Length"

_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 2**24


class CorruptArchiveError(ValueError):
    """Raised when a stream contains a malformed or truncated WARC record."""


@dataclass(frozen=True)
class Record:
    """A WARC record's raw header, including the trailing blank line, and raw content block."""

    header: bytes
    block: bytes

    @classmethod
    def of(cls, fields: Mapping[str, object], block: bytes) -> Record:
        """Build a record, omitting fields that are None and setting ``Content-Length``."""
        header_fields = {**fields, "Content-Length": len(block)}.items()
        lines = [
            "WARC/1.1",
            *(f"{name}: {value}" for name, value in header_fields if value is not None),
        ]
        return cls("\r\n".join(lines).encode() + _BLANK_LINE, block)

    def __bytes__(self) -> bytes:
        return self.header + self.block + _BLANK_LINE

    def field(self, name: str) -> str | None:
        """Return the value of a header field; names are case-insensitive."""
        return self._fields.get(name.lower())

    @cached_property
    def payload(self) -> bytes:
        """The HTTP message body, or the whole block for non-HTTP records."""
        is_http = (self.field("Content-Type") or "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block

    def full_payload(self) -> tuple[int | None, str | None]:
        """Return the payload length and SHA-256; for a revisit, the original's, from the header."""
        if self.field("WARC-Type") != "revisit":
            return len(self.payload), hashlib.sha256(self.payload).hexdigest()
        length = self.field(PAYLOAD_LENGTH) or ""
        algorithm, _, digest = (self.field("WARC-Payload-Digest") or "").partition(":")
        n_bytes = int(length) if length.isdecimal() else None
        return n_bytes, digest if algorithm == "sha256" else None

    def as_revisit(
        self, original_id: str | None, original_page_id: int | None
    ) -> Record:
        """Convert this response to a revisit that omits the payload and references the original."""
        length, digest = self.full_payload()
        copied_fields = (
            "WARC-Record-ID",
            "WARC-Date",
            "WARC-Target-URI",
            "Content-Type",
            PAGE_ID,
        )
        fields = {
            "WARC-Type": "revisit",
            **{name: self.field(name) for name in copied_fields},
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": original_id,
            "WARC-Payload-Digest": f"sha256:{digest}",
            REFERS_TO_PAGE_ID: original_page_id,
            PAYLOAD_LENGTH: length,
        }
        return Record.of(fields, self.block[: len(self.block) - length])

    @cached_property
    def _fields(self) -> dict[str, str]:
        unfolded = self.header.replace(b"\r\n ", b" ").replace(b"\r\n\t", b" ")
        lines = (
            line.partition(":")
            for line in unfolded.decode(errors="replace").split("\n")[1:]
        )
        return {name.lower(): value.strip(" \t\r") for name, _, value in lines}


def build_html_response(fields: Mapping[str, object], html: bytes) -> Record:
    """Build a response record with a UTF-8 HTML payload."""
    http_header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    digest = f"sha256:{hashlib.sha256(html).hexdigest()}"
    content_fields = {
        "WARC-Payload-Digest": digest,
        "Content-Type": HTTP_RESPONSE_CONTENT_TYPE,
    }
    block = http_header % len(html) + _BLANK_LINE + html
    return Record.of({"WARC-Type": "response", **fields, **content_fields}, block)


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from an uncompressed stream. Blocks are framed by ``Content-Length``."""
    while line := stream.readline(_READ_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError(f"a record cannot start with {line[:20]!r}")
        lines = [line]
        while lines[-1].strip(b"\r\n"):
            lines.append(stream.readline(_READ_BYTES))
        header = b"".join(lines)
        length = Record(header, b"").field("Content-Length") or ""
        if not lines[-1] or not length.isdecimal():
            raise CorruptArchiveError("a record's header is incomplete")
        yield Record(header, _read_exactly(stream, int(length)))


def _read_exactly(stream: BinaryIO, length: int) -> bytes:
    """Read ``length`` bytes in chunks, so a corrupt length cannot cause an oversized allocation."""
    chunks = []
    while length:
        chunks.append(stream.read(min(length, _READ_BYTES)))
        if not chunks[-1]:
            raise CorruptArchiveError("a record's block is cut short")
        length -= len(chunks[-1])
    return b"".join(chunks)
