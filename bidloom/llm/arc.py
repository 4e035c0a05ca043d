"""Parser for ARC files, the web archive format that preceded WARC (Burner and Kahle, 1996).

Each record has a header line whose last field is the payload length in bytes. The first record has a
`filedesc:` URL and declares the format version, which determines the fields of all header lines.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import suppress
from datetime import UTC, datetime
from typing import NamedTuple

from bidloom.llm.archive_stream import open_archive, read_up_to

# Patterns for the fields after the media type, by format version. In version 2, the result code,
# checksum, location, offset and file name come before the length.
_WORD = re.compile(rb"\S+")
_NUMBER = re.compile(rb"\d+")
_LENGTH_PATTERN = re.compile(rb"\d{1,18}\r?\n")
_TRAILING_FIELD_PATTERNS = {
    b"1": (_LENGTH_PATTERN,),
    b"2": (_WORD, _WORD, _WORD, _NUMBER, _WORD, _LENGTH_PATTERN),
}
# URLs and media types in real crawls can contain spaces, so locate the IP and date between them by regex.
_IP_AND_DATE_PATTERN = re.compile(rb" (\S+) (\d{12,14}) ")


class ArcRecord(NamedTuple):
    """An ARC record at `offset` in the uncompressed file. Corrupt records have a null `url`."""

    offset: int
    block: bytes
    url: str | None = None
    ip: str | None = None
    captured_at: datetime | None = None
    media_type: str | None = None
    truncated: bool = False


def parse_arc_records(content: bytes) -> Iterator[ArcRecord]:
    """Yield records from a plain or gzipped ARC v1 or v2 file, or a concatenation of such files.

    Header lines may be any length. If an expected header is missing or malformed, all lines up to the
    next valid header become one corrupt record. A record cut off by EOF is marked `truncated`.
    """
    stream = open_archive(content)
    trailing_patterns = _TRAILING_FIELD_PATTERNS[b"1"]
    offset, unparsed = 0, bytearray()
    while line := stream.readline():
        block = b""
        if line.startswith(b"filedesc:"):
            block = stream.read(1)
            trailing_patterns = _TRAILING_FIELD_PATTERNS.get(block, trailing_patterns)
        if header := _parse_header_fields(line, trailing_patterns):
            yield from _emit_corrupt_record(unparsed, offset)
            unparsed.clear()
            url, ip, date, media_type, length = (
                field.decode(errors="replace") for field in header
            )
            block += read_up_to(stream, int(length) - len(block))
            yield ArcRecord(
                offset,
                block,
                url,
                ip,
                _parse_timestamp(date),
                media_type,
                len(block) < int(length),
            )
        else:
            unparsed += line + block
        offset += len(line) + len(block)
    yield from _emit_corrupt_record(unparsed, offset)


def _parse_header_fields(
    line: bytes, patterns: tuple[re.Pattern, ...]
) -> tuple[bytes, ...] | None:
    """Return (url, ip, date, media type, length), or None for a non-header line. Runs in linear time."""
    prefix, *fields = line.rsplit(b" ", len(patterns))
    if len(fields) < len(patterns) or not all(
        pattern.fullmatch(field) for pattern, field in zip(patterns, fields)
    ):
        return None
    if prefix[:1].isspace() or not (match := _IP_AND_DATE_PATTERN.search(prefix)):
        return None
    return prefix[: match.start()], *match.groups(), prefix[match.end() :], fields[-1]


def _emit_corrupt_record(unparsed: bytearray, end_offset: int) -> Iterator[ArcRecord]:
    if unparsed.strip():
        yield ArcRecord(end_offset - len(unparsed), bytes(unparsed))


def _parse_timestamp(digits: str) -> datetime | None:
    with suppress(ValueError):
        return datetime.fromisoformat(f"{digits[:8]}T{digits[8:]:0<6}").replace(
            tzinfo=UTC
        )
    return None
