"""Write web pages as WARC archives and read them back, recovering records from corrupt files."""

import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tollgauge.llm.archive_files import locate, rename_part_files, can_open_with_pyarrow
from tollgauge.llm.batches import (
    SLICE_BYTES,
    Columns,
    map_batches,
    map_partitions,
    whole_text,
)
from tollgauge.llm.warc_format import Record, gzip_member, salvage, sha1_base32
from tollgauge.operators.joins import CheckpointedTable
from tollgauge.sources.storage import write_table

RESPONSE = "response"
REVISIT = "revisit"
PAGE_ID_FIELD = "Page-ID"
REFERS_TO_FIELD = "Refers-To-Page-ID"

_FILE_BYTES = 32 << 20
_RANGE_BYTES = 4 << 20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]|(?<=WARC)/")
_SCAN_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "member": pa.int64(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "fault": pa.string(),
        "record_type": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_header": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    out_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = _FILE_BYTES,
    compression_level: int = 3,
) -> None:
    """Write one record per row of `page_id`, `url` and `html` to `*.warc.gz` in a new directory.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    id is written as a response record and the rest as revisit records. Null html becomes an empty
    payload and a null URL becomes `about:blank`. Rows tied for the largest id are all responses, and
    a row with a null id is a response only if no row with an id shares its payload. Extra columns
    are ignored, and empty input writes no records.

    Each record is a gzip member. Files roll over before exceeding `file_bytes`, and a larger page
    is written to its own file. Output goes through Spark's writer, so any file system that Spark
    supports will work, and task retries do not create duplicate files.
    """
    url = whole_text("url").alias("url")
    payload = whole_text("html").alias("text")
    keyed_df = pages.select("page_id", url, payload).withColumn(
        "payload_key", F.unhex(F.sha2("text", 256))
    )
    duplicate_payloads = CheckpointedTable.of(
        keyed_df.where(F.octet_length("text") >= min_revisit_bytes)
        .groupBy("payload_key")
        .agg(F.max("page_id").alias("response_id"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    records_df = keyed_df.join(duplicate_payloads.join_side, "payload_key", "left")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (page for batch in batches for page in batch.to_pylist())
        members = (
            gzip_member(*_build_record(date, **page), compression_level)
            for page in rows
        )
        return (
            {"file": [content[:-1]]}
            for content in _pack_into_files(members, file_bytes)
        )

    # The text writer copies bytes verbatim, and its NUL separator restores the byte stripped above.
    files = map_partitions(
        records_df.drop("payload_key"), encode_partition, "file binary"
    )
    writer = files.select(F.col("file").cast("string")).write
    writer.option("maxRecordsPerFile", 1).text(out_dir, "none", lineSep="\0")
    rename_part_files(pages.sparkSession, out_dir, ".txt", ".warc.gz")


def scan_archives(
    spark: SparkSession, path: str, whole_bytes: int = _FILE_BYTES
) -> DataFrame:
    """Return one row per valid record or gap (quarantined byte range) in the files under `path`.

    All rows have `file`, `offset` and `length`. Within a multi-record gzip member, positions are in
    decompressed bytes and `member` is that member's offset. A gap has the `fault` found at its start.
    A record has `record_type`, header `fields` keyed by lowercase name, `http_header` and `payload`.
    Files may be plain or gzipped. An empty file gives no rows, and a non-WARC file gives one gap.

    No shuffle is required. Spark loads files of up to `whole_bytes` in full, and tasks use range
    reads for larger ones. On a file system that only Spark can open, all files are loaded in full
    and Spark rejects any larger than 2 GB.
    """

    def scan_batch(files: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for uri, content in zip(files["path"].to_pylist(), files["content"]):
            with _open_archive(uri, content) as file:
                for segment in salvage(file):
                    if segment.record or segment.fault:
                        rows.append(
                            {
                                "file": uri,
                                **segment._asdict(),
                                **_record_to_row(segment.record),
                            }
                        )
                        buffered_bytes += segment.length + len(
                            rows[-1].get("payload", b"")
                        )
                    if buffered_bytes >= 4 * SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _SCAN_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _SCAN_SCHEMA)

    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    contents = files.select("path", "content")
    large_files = files.where(F.col("length") > whole_bytes)
    if can_open_with_pyarrow(large_files.select("path")):
        small_files = files.where(F.col("length") <= whole_bytes).select(
            "path", "content"
        )
        contents = small_files.unionByName(
            large_files.select("path"), allowMissingColumns=True
        )
    return map_batches(contents, scan_batch, from_arrow_schema(_SCAN_SCHEMA).toDDL())


def salvage_archives(
    spark: SparkSession, path: str, out_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Scan the archives once, write the results to `out_dir`, and return the records and gaps."""
    kind = F.when(F.col("fault").isNull(), "records").otherwise("gaps")
    stored_df = write_table(
        scan_archives(spark, path).withColumn("kind", kind), out_dir, ["kind"]
    )
    gaps = stored_df.where("kind = 'gaps'").select(
        "file", "member", "offset", "length", "fault"
    )
    return stored_df.where("kind = 'records'").drop("kind", "fault"), gaps


def _pack_into_files(members: Iterator[bytes], file_bytes: int) -> Iterator[bytes]:
    content = bytearray()
    for member in members:
        if content and len(content) + len(member) > file_bytes:
            yield bytes(content)
            content.clear()
        content += member
    if content:
        yield bytes(content)


def _open_archive(uri: str, content: pa.BinaryScalar) -> BinaryIO:
    if content.is_valid:
        return io.BytesIO(content.as_py())
    file_system, path = locate(uri)
    return io.BufferedReader(file_system.open_input_file(path), _RANGE_BYTES)


def _build_record(
    date: str, page_id: int | None, url: str, text: str, response_id: int | None
) -> tuple[dict[str, str], bytes]:
    """Build the WARC header fields and content block for a page."""
    payload = text.encode()
    digest = sha1_base32(payload)
    is_revisit = response_id not in (None, page_id)

    def build_record_id(target_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{target_page_id}/{digest}').urn}>"

    fields = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        "WARC-Record-ID": build_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_IN_URI.sub(lambda match: quote(match[0], ""), url)
        or "about:blank",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        fields[PAGE_ID_FIELD] = str(page_id)
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = build_record_id(response_id)
        fields[REFERS_TO_FIELD] = str(response_id)
    return fields, _HTTP_HEADER % len(payload) + (b"" if is_revisit else payload)


def _record_to_row(record: Record | None) -> dict:
    if record is None:
        return {}
    return {
        "record_type": record.fields["warc-type"],
        "fields": record.fields,
        "http_header": record.http_header.decode("latin-1"),
        "payload": record.payload,
    }
