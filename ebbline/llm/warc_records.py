"""Parse and serialize individual WARC records (ISO 28500)."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

_HTTP_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_GZIP_WINDOW_BITS = 31


@dataclass(frozen=True)
class Record:
    """A WARC record: header fields (an ordered list, as names may repeat) and a content block."""

    fields: list[tuple[str, str]]
    block: bytes

    def header(self) -> dict[str, str]:
        """Return the header fields keyed by lowercase name."""
        return {name.lower(): value for name, value in self.fields}

    def head_and_payload(self) -> tuple[bytes, bytes]:
        """Split the block into HTTP headers (empty for non-HTTP content) and payload."""
        if (
            not self.header()
            .get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return b"", self.block
        match = _HTTP_HEADER_END_PATTERN.search(self.block)
        return (
            (self.block[: match.end()], self.block[match.end() :])
            if match
            else (self.block, b"")
        )

    def with_fields(self, updates: dict[str, str | None]) -> Record:
        """Return a copy with the given fields set. A None or empty value removes the field."""
        updated_names = {name.lower() for name in updates}
        fields = [
            field for field in self.fields if field[0].lower() not in updated_names
        ]
        return Record(
            fields + [field for field in updates.items() if field[1]], self.block
        )

    def to_gzip_member(self, level: int) -> bytes:
        """Serialize to a standalone gzip member, recomputing the length and block digest."""
        length = str(len(self.block))
        digest = f"sha1:{sha1_base32(self.block)}"
        fields = self.with_fields(
            {"WARC-Block-Digest": digest, "Content-Length": length}
        ).fields
        header = "".join(f"{name}: {value}\r\n" for name, value in fields)
        content = f"WARC/1.1\r\n{header}\r\n".encode() + self.block + b"\r\n\r\n"
        compressor = zlib.compressobj(level, wbits=_GZIP_WINDOW_BITS)
        return compressor.compress(content) + compressor.flush()


def sha1_base32(content: bytes) -> str:
    """Return the Base32 SHA-1 digest used in WARC headers, without the ``sha1:`` prefix."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def parse_records(stream: BinaryIO, archive_name: str) -> Iterator[Record]:
    """Yield records from a decompressed archive, raising ``ValueError`` if it is corrupt."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(
                f"{archive_name}: a record cannot begin with {line[:40]!r}"
            )
        lines: list[str] = []
        while line := stream.readline().rstrip().decode(errors="replace"):
            lines.append(
                f"{lines.pop()} {line.lstrip()}" if lines and line[0] in " \t" else line
            )
        parts = (line.partition(":") for line in lines)
        fields = [(field, value.strip(" \t")) for field, _, value in parts]

        length = Record(fields, b"").header().get("content-length", "")
        block = stream.read(int(length)) if length.isdecimal() else None
        if block is None or len(block) < int(length):
            raise ValueError(f"{archive_name}: a record has no length or is cut off")
        yield Record(fields, block)
