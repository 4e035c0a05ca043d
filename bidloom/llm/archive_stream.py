"""Streaming reader for plain or gzipped archives that avoids decompressing a whole file into memory."""

from __future__ import annotations

import io
import zlib
from collections.abc import Iterator

_GZIP_MAGIC = b"\x1f\x8b\x08"
_INPUT_CHUNK_BYTES = 2**14
_READ_CHUNK_BYTES = 2**20


def open_archive(content: bytes) -> io.BufferedReader:
    """Open a stream over all decompressed gzip members, or over the raw content if it isn't gzipped.

    Bytes that fail to decompress are passed through unchanged, delimited by newlines, and reading
    resumes at the next member.
    """
    is_gzip = content.startswith(_GZIP_MAGIC)
    return io.BufferedReader(
        _ChunkReader(_decompress_members(content)) if is_gzip else io.BytesIO(content)
    )


def read_up_to(stream: io.BufferedReader, length: int) -> bytes:
    """Read up to `length` bytes in chunks, so that a corrupt length can't trigger a huge allocation."""
    chunks = []
    while length > 0 and (chunk := stream.read(min(length, _READ_CHUNK_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _decompress_members(content: bytes) -> Iterator[bytes]:
    offset = 0
    while offset < len(content):
        decompressor = zlib.decompressobj(wbits=zlib.MAX_WBITS | 16)
        try:
            while not decompressor.eof and (
                chunk := content[offset : offset + _INPUT_CHUNK_BYTES]
            ):
                yield decompressor.decompress(chunk)
                offset += len(chunk) - len(decompressor.unused_data)
        except zlib.error:
            magic_offset = content.find(_GZIP_MAGIC, offset + 1)
            resume_offset = magic_offset if magic_offset > 0 else len(content)
            yield b"\n" + content[offset:resume_offset] + b"\n"
            offset = resume_offset


class _ChunkReader(io.RawIOBase):
    def __init__(self, chunks: Iterator[bytes]) -> None:
        self._chunks = filter(None, chunks)
        self._current = io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        if bytes_read := self._current.readinto(buffer):
            return bytes_read
        self._current = io.BytesIO(next(self._chunks, b""))
        return self._current.readinto(buffer)
