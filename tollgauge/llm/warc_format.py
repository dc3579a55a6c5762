"""Serialize WARC 1.1 records and recover valid records from corrupted files."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from itertools import chain, islice
from typing import BinaryIO, NamedTuple

from tollgauge.llm.byte_streams import (
    GZIP_FORMAT,
    GZIP_MAGIC,
    FileByteReader,
    GzipMemberReader,
    search,
)

_BLANK_LINE = b"\r\n\r\n"
_VERSION_LINE = re.compile(rb"WARC/\d\.\d{1,9}\r\n")
_MEMBER_START = re.compile(GZIP_MAGIC)
_POSSIBLE_START = re.compile(GZIP_MAGIC + b"|" + _VERSION_LINE.pattern)
_FIELD = re.compile(r"([\w-]+):(.*)", re.DOTALL)
_LINE_FOLD = re.compile(r"\r\n[ \t]+")
_MANDATORY_FIELDS = ("warc-record-id", "warc-type", "warc-date", "content-length")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_NO_VERSION_LINE_ERROR = "no version line"
_TYPICAL_HEADER_BYTES = 1 << 10
# Maximum bytes the decompressor may read past the last record, possibly into the next member.
_READ_AHEAD = 1 << 15


class Record(NamedTuple):
    """A parsed WARC record: fields keyed by lowercase name, optional HTTP header and payload."""

    fields: dict[str, str]
    http_header: bytes
    payload: bytes


class Segment(NamedTuple):
    """A byte range with either its parsed record or the validation error at its start.

    Offsets are relative to the file or, if `member` is set, to the decompressed content of the
    gzip member at that file offset. A member split into nested segments has no record of its own.
    """

    offset: int
    length: int
    record: Record | None = None
    fault: str | None = None
    member: int | None = None


class _ValidationError(Exception):
    pass


def sha1_base32(data: bytes) -> str:
    """Return the base32 SHA-1 digest used in WARC headers, without the algorithm prefix."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def gzip_member(fields: Mapping[str, str], block: bytes, level: int) -> bytes:
    """Serialize a record, with block length and digest, as a gzip member ending in a zero byte."""
    integrity_fields = {
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *[f"{name}: {value}" for name, value in {**fields, **integrity_fields}.items()],
    ]
    record = _BLANK_LINE.join(["\r\n".join(lines).encode(), block, b""])
    member = zlib.compress(record, level, GZIP_FORMAT)
    # The last byte is the size's high byte, nonzero from 16 MiB; an empty member restores the zero.
    return member + zlib.compress(b"", level, GZIP_FORMAT) if member[-1] else member


def salvage(file: BinaryIO) -> Iterator[Segment]:
    """Split a plain or gzipped file into valid segments and gaps that together cover every byte.

    After a validation error, parsing resumes at the next gzip magic or version line that passes
    all checks: member CRC, header syntax, mandatory fields, content length and digests.
    A multi-record member is split the same way while it is decompressed. Its records are validated
    independently, and an error in the member itself is reported as a gap after it.
    If the member is corrupted rather than just truncated, only records with a digest are accepted.
    Only a few records are held in memory at a time.
    """
    source = FileByteReader(file)
    position = 0
    gap = None
    while position < source.end:
        segments = _read_segments_at(source, position)
        try:
            first = next(segments)
        except _ValidationError as error:
            gap = gap or Segment(position, 0, fault=str(error))
            position = search(source, _POSSIBLE_START, position + 1)
            continue
        if gap:
            yield gap._replace(length=position - gap.offset)
        for segment in chain([first], segments):
            gap = segment if segment.fault and segment.member is None else None
            if not gap:
                yield segment
        position = segment.offset + segment.length
    if gap:
        yield gap._replace(length=source.end - gap.offset)


def _read_segments_at(file: FileByteReader, start: int) -> Iterator[Segment]:
    """Yield the segments of the record or member at `start`, then the start of any trailing gap.

    Raises `_ValidationError` before the first segment if nothing can be recovered.
    """
    if file.read(start, len(GZIP_MAGIC)) != GZIP_MAGIC:
        record, end = _parse_record(file, start)
        yield Segment(start, end - start, record)
        return
    reader = GzipMemberReader(file, start)
    segments = _read_plain_segments(reader)
    head = list(islice(segments, 3))
    # Decompressing past a truncation produces garbage, which must not count as a second record.
    ends_in_garbage = reader.fault and [segment.fault for segment in head[1:]] == [
        _NO_VERSION_LINE_ERROR
    ]
    if len(head) < 2 or ends_in_garbage:
        first = next(iter(head), Segment(0, 0))
        if fault := reader.fault or first.fault:
            raise _ValidationError(fault)
        yield Segment(start, reader.position - start, first.record)
        return
    last_valid_position = start
    yield from (segment._replace(member=start) for segment in head)
    for segment in segments:
        last_valid_position = reader.position if segment.record else last_valid_position
        yield segment._replace(member=start)
    end = reader.position
    if reader.fault:
        end = _find_next_member(
            file, max(last_valid_position - _READ_AHEAD, start + 1), end
        )
    yield Segment(start, end - start)
    if reader.fault:
        yield Segment(end, 0, fault=reader.fault)


def _find_next_member(file: FileByteReader, start: int, stop: int) -> int:
    """Return the offset of the first WARC member in the bytes read past a truncation, or `stop`."""
    while (start := search(file, _MEMBER_START, start)) < stop:
        if _VERSION_LINE.match(
            GzipMemberReader(file, start).read(0, _TYPICAL_HEADER_BYTES)
        ):
            return start
        start += 1
    return stop


def _read_plain_segments(reader: GzipMemberReader) -> Iterator[Segment]:
    position, gap = 0, None
    while reader.read(position, 1):
        try:
            record, end = _parse_record(reader, position)
        except _ValidationError as error:
            gap = gap or Segment(position, 0, fault=str(error))
            position = search(reader, _VERSION_LINE, position + 1)
            continue
        if gap:
            yield gap._replace(length=position - gap.offset)
        yield Segment(position, end - position, record)
        reader.release(end)
        position, gap = end, None
    if gap:
        yield gap._replace(length=position - gap.offset)


def _read_header(
    source: FileByteReader | GzipMemberReader, start: int
) -> tuple[dict[str, str], int]:
    """Return the fields at `start` and the block offset, reading more while the header is valid."""
    read_size = _TYPICAL_HEADER_BYTES
    while True:
        header, blank_line, _ = source.read(start, read_size).partition(_BLANK_LINE)
        version = _VERSION_LINE.match(header)
        if not version:
            raise _ValidationError(_NO_VERSION_LINE_ERROR)
        if blank_line:
            return _parse_header_fields(header[version.end() :]), start + len(
                header
            ) + len(blank_line)
        if len(header) < read_size:
            raise _ValidationError("truncated header")
        if complete_lines := header[version.end() :].rpartition(b"\r\n")[0]:
            _parse_header_fields(complete_lines)
        read_size *= 2


def _parse_record(
    source: FileByteReader | GzipMemberReader, start: int
) -> tuple[Record, int]:
    fields, block_start = _read_header(source, start)
    if not all(map(fields.get, _MANDATORY_FIELDS)):
        raise _ValidationError("missing mandatory field")
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise _ValidationError("wrong content length")
    block_end = block_start + int(fields["content-length"])
    if source.read(block_end, len(_BLANK_LINE)) != _BLANK_LINE:
        raise _ValidationError("wrong content length")
    block = source.read(block_start, block_end - block_start)
    is_verified = _check_digest(block, "block", fields)
    http_header, payload = b"", block
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(_BLANK_LINE)
    # A revisit holds another record's payload digest, and writers disagree on chunked payloads.
    if fields["warc-type"] != "revisit" and b"chunked" not in http_header.lower():
        is_verified |= _check_digest(payload, "payload", fields)
    if not is_verified and source.may_be_garbled:
        raise _ValidationError("no digest in a damaged gzip member")
    return Record(fields, http_header, payload), block_end + len(_BLANK_LINE)


def _parse_header_fields(header: bytes) -> dict[str, str]:
    lines = _LINE_FOLD.sub(" ", header.decode(errors="replace")).split("\r\n")
    matches = list(map(_FIELD.fullmatch, lines))
    # A version line inside a header means the record was truncated and the next one follows.
    if not all(matches) or _VERSION_LINE.search(header):
        raise _ValidationError("malformed header")
    return {match[1].lower(): match[2].strip(" \t") for match in matches}


def _check_digest(data: bytes, part: str, fields: Mapping[str, str]) -> bool:
    """Return whether a supported digest (base32 or hex) is present, raising on a mismatch."""
    algorithm, _, expected = (
        fields.get(f"warc-{part}-digest", "").lower().partition(":")
    )
    if algorithm not in _DIGEST_ALGORITHMS:
        return False
    digest = hashlib.new(algorithm, data).digest()
    base32 = base64.b32encode(digest).decode().lower()
    if expected.rstrip("=") not in (base32.rstrip("="), digest.hex()):
        raise _ValidationError(f"wrong {part} digest")
    return True
