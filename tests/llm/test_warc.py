"""WARC archives round-trip, and recovery drops only corrupt data. All corruption is synthetic."""

import base64
import gzip
import hashlib
import io
import tracemalloc
import zlib
from bisect import bisect
from itertools import accumulate

import pyarrow as pa
import pytest
from pyarrow.fs import FileSystem
from pyspark.errors import AnalysisException

from tests.llm.corpus import generate_text, run_corpus_sql, table
from tests.support import assert_same_rows, collect_dicts
from tollgauge.llm import archive_files, jobs
from tollgauge.llm.warc import salvage_archives, scan_archives, write_archives
from tollgauge.llm.warc_format import gzip_member, salvage

PAYLOADS = [
    generate_text(seed, 20).encode() + b"WARC/1.0\r\n\x1f\x8b\x08" for seed in range(3)
]


def make_record_bytes(payload, uncompressed, **extra_headers):
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:test>",
        "WARC-Date": "2020-01-01",
    }
    member = gzip_member(headers | extra_headers, payload, level=6)
    return gzip.decompress(member) if uncompressed else member


def recover_payloads_and_gaps(data):
    """Return the recovered payloads and gaps, asserting that file-level spans cover every byte."""
    spans = list(salvage(io.BytesIO(data)))
    file_spans = [span for span in spans if span.member is None]
    bounds = list(accumulate((span.length for span in file_spans), initial=0))
    assert bounds == [*[span.offset for span in file_spans], len(data)]
    payloads = [span.record.payload for span in spans if span.record]
    return payloads, [(gap.offset, gap.length) for gap in spans if gap.fault]


def make_pages_df(spark, rows):
    column_types = {
        "page_id": pa.int64(),
        "url": pa.string(),
        "html": pa.string(),
        "text": pa.int8(),
    }
    return table(spark, [(*row, None) for row in rows], **column_types)


@pytest.mark.parametrize("plain", [False, True])
def test_truncation_or_corrupt_byte_loses_at_most_the_affected_record(plain):
    first, middle, last = (make_record_bytes(payload, plain) for payload in PAYLOADS)
    assert recover_payloads_and_gaps(first + middle + last) == (PAYLOADS, [])
    for offset in range(1, len(middle)):
        assert recover_payloads_and_gaps(first + middle[:offset] + last) == (
            PAYLOADS[::2],
            [(len(first), offset)],
        )
        assert recover_payloads_and_gaps(first + middle[:offset]) == (
            PAYLOADS[:1],
            [(len(first), offset)],
        )
        corrupted = bytearray(middle)
        corrupted[offset] ^= 0x55
        expected_if_dropped = PAYLOADS[::2], [(len(first), len(middle))]
        assert recover_payloads_and_gaps(first + corrupted + last) in [
            expected_if_dropped,
            (PAYLOADS, []),
        ]


def test_handles_leading_garbage_mixed_compression_and_multi_record_member():
    member = gzip.compress(
        make_record_bytes(PAYLOADS[0], True) + make_record_bytes(PAYLOADS[1], True)
    )
    assert recover_payloads_and_gaps(
        b"noise" + member + make_record_bytes(PAYLOADS[2], True)
    ) == (PAYLOADS, [(0, 5)])
    assert recover_payloads_and_gaps(b"") == ([], [])


def test_multi_record_member_loses_only_corrupt_record():
    payloads = [generate_text(seed, 200).encode() for seed in range(100)]
    records = [make_record_bytes(payload, True) for payload in payloads]
    record_offsets = list(accumulate(map(len, records), initial=0))
    uncompressed = b"".join(records)
    for corrupt_index in (0, 50, 99):
        corrupted = bytearray(uncompressed)
        corrupted[record_offsets[corrupt_index] + 300] ^= 1
        intact_payloads = payloads[:corrupt_index] + payloads[corrupt_index + 1 :]
        gap = record_offsets[corrupt_index], len(records[corrupt_index])
        assert recover_payloads_and_gaps(gzip.compress(corrupted)) == (
            intact_payloads,
            [gap],
        )

    member = gzip.compress(uncompressed)
    next_member = make_record_bytes(PAYLOADS[0], False)
    assert recover_payloads_and_gaps(member[:-8]) == (payloads, [(len(member) - 8, 0)])
    assert recover_payloads_and_gaps(member[:-8] + bytes(8) + next_member)[0] == [
        *payloads,
        PAYLOADS[0],
    ]
    for offset in range(2_000, len(member), 499):
        readable_bytes = len(zlib.decompressobj(31).decompress(member[:offset]))
        intact_payloads = payloads[: bisect(record_offsets, readable_bytes) - 1]
        assert recover_payloads_and_gaps(member[:offset])[0] == intact_payloads
        assert recover_payloads_and_gaps(member[:offset] + next_member + member)[0] == [
            *intact_payloads,
            PAYLOADS[0],
            *payloads,
        ]
        recovered, gaps = recover_payloads_and_gaps(
            member[:offset] + bytes([member[offset] ^ 0x55]) + member[offset + 1 :]
        )
        assert gaps and set(intact_payloads) <= set(recovered) <= set(payloads)


def test_records_without_digests_fall_back_to_gzip_checksum():
    uncompressed = b"".join(make_record_bytes(payload, True) for payload in PAYLOADS)
    member = gzip.compress(uncompressed.replace(b"WARC-Block-Digest", b"Note"))
    assert (
        recover_payloads_and_gaps(member)[0]
        == recover_payloads_and_gaps(member[:-8])[0]
        == PAYLOADS
    )
    assert recover_payloads_and_gaps(member[:-8] + bytes(8)) == ([], [(0, len(member))])


def test_large_member_with_invalid_content_length_uses_bounded_memory():
    record = make_record_bytes(generate_text("large", 20_000).encode(), True)
    corrupt_record = record.replace(b"Content-Length: ", b"Content-Length: 99999")
    member = gzip.compress(record + corrupt_record + record * 600, compresslevel=1)
    tracemalloc.start()
    record_count = sum(bool(span.record) for span in salvage(io.BytesIO(member)))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert record_count == 601 and peak_bytes < 20 * len(record)


def test_supports_arbitrarily_long_headers():
    long_header_record = make_record_bytes(b"payload", False, Note="x" * (17 << 20))
    assert recover_payloads_and_gaps(long_header_record) == ([b"payload"], [])


def test_sample_pages_round_trip_with_digests(spark, medium_dir):
    rows = run_corpus_sql(medium_dir, "FROM pages")
    payloads = {row["page_id"]: row["html"].encode() for row in rows}
    response_ids = {payload: page_id for page_id, payload in sorted(payloads.items())}
    expected = [
        {
            "page_id": page_id,
            "payload_bytes": len(payload),
            "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            "record_type": (
                "response" if response_ids[payload] == page_id else "revisit"
            ),
            "refers_to": (
                None if response_ids[payload] == page_id else response_ids[payload]
            ),
        }
        for page_id, payload in payloads.items()
    ]
    assert_same_rows(collect_dicts(jobs.archived_pages(spark, medium_dir)), expected)


def test_duplicate_payloads_refer_to_largest_page_id(spark, as_if_huge, tmp_path):
    malformed_url = "http://a.example/\r\nWARC-Type: é WARC/1.0"
    rows = [
        (1, None, None),
        (2, malformed_url, ""),
        (3, "", "é\r\n\r\n\0"),
        (None, "u", "é\r\n\r\n\0"),
    ]
    rows += [
        (4, "u", "same"),
        (5, "u", "same"),
        (5, "u", "same"),
        (6, "u", "x" * 2**24),
    ]
    make_pages_df(spark, rows).write.parquet(str(tmp_path / "pages.parquet"))
    archived_rows = collect_dicts(jobs.archived_pages(spark, str(tmp_path)))
    actual = [
        (row["page_id"] or 0, row["payload_bytes"], row["refers_to"])
        for row in archived_rows
    ]
    assert sorted(actual) == [
        (0, 7, 3),
        (1, 0, 2),
        (2, 0, None),
        (3, 7, None),
        (4, 4, 5),
        (5, 4, None),
        (5, 4, None),
        (6, 2**24, None),
    ]


@pytest.mark.parametrize("by_tasks", [True, False])
def test_written_files_are_standard_gzip_and_corruption_is_reported(
    spark, tmp_path, monkeypatch, by_tasks
):
    if not by_tasks:
        monkeypatch.setattr(
            archive_files, "locate", lambda _: FileSystem.from_uri("unknown:/")
        )
    archive_dir = tmp_path / "archives 5%"
    rows = [(n, "http://a.example/", "tiny") for n in range(20)]
    write_archives(
        make_pages_df(spark, rows),
        str(archive_dir),
        min_revisit_bytes=5,
        file_bytes=1_900,
    )
    files = sorted(archive_dir.glob("*.warc.gz"))
    assert max(file.stat().st_size for file in files) <= 1_900
    assert (
        sum(gzip.decompress(file.read_bytes()).count(b"\r\ntiny\r\n") for file in files)
        == 20
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_archives(make_pages_df(spark, rows), str(archive_dir))

    (archive_dir / "headless.warc.gz").write_bytes(files[0].read_bytes()[9:])
    recovered_df, gaps_df = salvage_archives(
        spark, str(archive_dir), str(tmp_path / "salvaged")
    )
    assert [row["payload"] for row in collect_dicts(recovered_df)] == [b"tiny"] * 24
    (gap,) = collect_dicts(gaps_df)
    assert gap["file"].endswith("headless.warc.gz")
    assert (gap["offset"], gap["fault"]) == (0, "no version line")
    range_scan_df = scan_archives(spark, str(archive_dir), whole_bytes=0).where(
        "fault IS NULL"
    )
    assert_same_rows(
        collect_dicts(range_scan_df.drop("fault")), collect_dicts(recovered_df)
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    write_archives(make_pages_df(spark, []), str(tmp_path / "archives"))
    assert collect_dicts(scan_archives(spark, str(tmp_path / "archives"))) == []
