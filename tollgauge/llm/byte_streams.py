"""Chunked, offset-based readers for raw files and decompressed gzip members."""

import copy
import io
import re
import sys
import zlib
from functools import cached_property
from typing import BinaryIO, Self

GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_FORMAT = 16 + zlib.MAX_WBITS

_CORRUPT_GZIP_MESSAGE = "damaged gzip member"
_INFLATE_CHUNK_BYTES = 1 << 13
_SEARCH_CHUNK_BYTES = 1 << 14
_MAX_MATCH_BYTES = 32
_MAX_READ_AHEAD_BYTES = 1 << 24


class FileByteReader:
    """Random-access byte reader for a seekable file."""

    may_be_garbled = False

    def __init__(self, file: BinaryIO):
        self._file = file
        self.end = file.seek(0, io.SEEK_END)

    def read(self, offset: int, size: int) -> bytes:
        """Read up to `size` bytes starting at `offset`."""
        self._file.seek(min(offset, self.end))
        return self._file.read(max(min(size, self.end - offset), 0))

    def release(self, offset: int) -> None:
        """Do nothing, since this reader has no buffer to release."""


class GzipMemberReader:
    """Reader that lazily decompresses the gzip member at a given file offset.

    `position` is the file offset consumed so far. If the member is truncated or corrupt, its
    content ends at the last byte that could be decompressed, and `fault` holds the reason.
    """

    def __init__(self, file: FileByteReader, start: int):
        self.position, self.fault = start, None
        self._file = file
        self._inflater = zlib.decompressobj(GZIP_FORMAT)
        self._begin, self._held = 0, bytearray()

    @property
    def end(self) -> int:
        """The number of decompressed bytes produced so far."""
        return self._begin + len(self._held)

    @cached_property
    def may_be_garbled(self) -> bool:
        """Whether a full scan finds the member corrupt. Truncation alone does not count."""
        return self._scout(sys.maxsize).fault == _CORRUPT_GZIP_MESSAGE

    def read(self, offset: int, size: int) -> bytes:
        """Read up to `size` bytes starting at `offset`, which must not have been released."""
        if offset > self.end + _MAX_READ_AHEAD_BYTES:
            # An invalid length can point anywhere, so seek with a copy that discards skipped bytes.
            lookahead = self._scout(offset)
            return lookahead.read(offset, size) if lookahead.end >= offset else b""
        while self.end < offset + size and self._inflate():
            pass
        return bytes(self._held[offset - self._begin : offset - self._begin + size])

    def release(self, offset: int) -> None:
        """Discard all content before `offset`."""
        while True:
            num_bytes = min(offset, self.end) - self._begin
            del self._held[:num_bytes]
            self._begin += num_bytes
            if self._begin == offset or not self._inflate():
                return

    def _scout(self, offset: int) -> Self:
        lookahead = copy.copy(self)
        lookahead._inflater, lookahead._begin, lookahead._held = (
            self._inflater.copy(),
            self.end,
            bytearray(),
        )
        lookahead.release(offset)
        return lookahead

    def _inflate(self) -> bool:
        if self._inflater.eof or self.fault:
            return False
        chunk = self._file.read(self.position, _INFLATE_CHUNK_BYTES)
        snapshot = self._inflater.copy()
        try:
            self._held += self._inflater.decompress(chunk)
            self.position += len(chunk) - len(self._inflater.unused_data)
            self.fault = None if chunk else "truncated gzip member"
        except zlib.error:
            self._inflater, self.fault = snapshot, _CORRUPT_GZIP_MESSAGE
            self._inflate_up_to_error(chunk)
        return True

    def _inflate_up_to_error(self, chunk: bytes) -> None:
        """Retry the chunk byte by byte, since a failed `decompress` returns no partial output."""
        for byte in chunk:
            try:
                self._held += self._inflater.decompress(bytes([byte]))
            except zlib.error:
                return
            self.position += 1


def search(
    reader: FileByteReader | GzipMemberReader, pattern: re.Pattern, start: int
) -> int:
    """Return the offset of the next match of a short pattern, or the end offset if there is none.

    Earlier content is released as the search advances.
    """
    while True:
        reader.release(start)
        window = reader.read(start, _SEARCH_CHUNK_BYTES + _MAX_MATCH_BYTES)
        match = pattern.search(window)
        if match or len(window) <= _SEARCH_CHUNK_BYTES:
            return start + (match.start() if match else len(window))
        start += _SEARCH_CHUNK_BYTES
