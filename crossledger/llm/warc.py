"""Read and write WARC 1.1 web archives, with each record compressed as a separate gzip member."""

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossledger.llm.batches import BATCH_BYTES, Columns, map_batches
from crossledger.llm.tables import store
from crossledger.operators.skew import GROUP_SIZE_COLUMN, Lookup
from crossledger.storage.folders import Folder

RECORDS_SCHEMA = (
    "archive string, offset long, length long, record_type string, record_id string, url string, "
    "captured_at timestamp, page_id long, refers_to long, payload_bytes long, payload_digest string, payload binary"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 14


def write_archives(pages: DataFrame, folder: str, crawled_at: datetime) -> DataFrame:
    """Write one record per page (``page_id``, ``url``, ``html``) to a new folder. Return record counts per archive.

    Payloads are deduplicated: among pages with the same payload, the one with the highest ID is written as a
    response and the others as revisits, which refer to it and carry no payload. The record date is the page's
    ``captured_at``, falling back to ``crawled_at``.

    Null HTML becomes an empty payload. A null URL or ID is omitted from the record, and null IDs sort lowest.
    Duplicate rows produce duplicate records. Characters that are invalid in URLs are percent-encoded. Other
    columns are ignored. Empty input produces no archives.

    Each task writes one archive to a hidden temporary file and then renames it, so a retry replaces the whole file.
    """
    target = Folder(pages.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    target.mark("_STARTED")
    captured_at = (
        F.col("captured_at").try_cast("timestamp")
        if "captured_at" in pages.columns
        else F.lit(None)
    )
    payload = F.coalesce("html", F.lit("")).cast("binary")
    captures_df = pages.select(
        F.col("page_id").cast("long"),
        "url",
        F.coalesce(
            F.unix_seconds(captured_at), F.lit(int(crawled_at.timestamp()))
        ).alias("second"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    originals_df = captures_df.groupBy("content").agg(
        F.count("*").alias(GROUP_SIZE_COLUMN), F.max("page_id").alias("original")
    )
    records_df = (
        Lookup(originals_df.where(F.col(GROUP_SIZE_COLUMN) > 1), ["content"], width=6)
        .join(captures_df)
        .drop("content")
    )
    manifest_df = store(
        map_batches(
            records_df, partial(_write, target.address), "archive string, records long"
        ),
        "archives",
    )
    target.mark("_SUCCESS")
    return manifest_df


def read_archives(
    spark: SparkSession, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Read the response and revisit records of all ``*.warc.gz`` files in a folder, using ``RECORDS_SCHEMA``.

    ``offset`` and ``length`` locate a record's gzip member. For a response, the size and SHA-1 digest (base32) are
    computed from the payload; for a revisit, they come from its headers and describe the original. Files are
    streamed, so they can be any size. A truncated or corrupt file raises an error.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(folder)
        .select("path")
    )
    records_df = map_batches(
        files_df, partial(_read_archive_batches, with_payloads), RECORDS_SCHEMA
    )
    return records_df if with_payloads else records_df.drop("payload")


def format_record(
    page_id: int | None,
    url: str | None,
    second: int,
    payload: bytes,
    original: int | None,
) -> bytes:
    """Serialise a page as a response record, or as a revisit record if ``original`` is another page's ID."""
    digest = _compute_digest(payload)
    is_revisit = original not in (None, page_id)
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    block = http_header.encode() + _BLANK_LINE + (b"" if is_revisit else payload)
    warc_headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page_id, digest),
        "WARC-Date": datetime.fromtimestamp(second, UTC)
        .isoformat()
        .replace("+00:00", "Z"),
        "WARC-Target-URI": url and quote(url, _URL_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{_compute_digest(block)}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        warc_headers["WARC-Profile"] = _REVISIT_PROFILE
        warc_headers["WARC-Refers-To"] = _make_record_id(original, digest)
        warc_headers["Refers-To-Page-ID"] = original
    lines = [
        "WARC/1.1",
        *(
            f"{name}: {value}"
            for name, value in warc_headers.items()
            if value is not None
        ),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def parse_record(record: bytes) -> dict[str, Any] | None:
    """Parse a response or revisit record into column values. Return None for other record types."""
    warc_headers, body = _parse_headers(record)
    content_length = int(warc_headers.get("content-length", -1))
    if not record.startswith(b"WARC/") or body[content_length:] != _BLANK_LINE:
        raise ValueError("a gzip member doesn't hold exactly one WARC record")
    if warc_headers["warc-type"] not in ("response", "revisit"):
        return None
    http_headers, payload = _parse_headers(body[:content_length])
    declared_digest = warc_headers.get("warc-payload-digest", "").removeprefix("sha1:")
    is_response = warc_headers["warc-type"] == "response"
    return {
        "record_type": warc_headers["warc-type"],
        "record_id": warc_headers["warc-record-id"],
        "url": warc_headers.get("warc-target-uri"),
        "captured_at": datetime.fromisoformat(warc_headers["warc-date"]),
        "page_id": _parse_int(warc_headers.get("page-id")),
        "refers_to": _parse_int(warc_headers.get("refers-to-page-id")),
        "payload_bytes": (
            len(payload)
            if is_response
            else _parse_int(http_headers.get("content-length"))
        ),
        "payload_digest": _compute_digest(payload) if is_response else declared_digest,
        "payload": payload if is_response else None,
    }


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a message into its headers and body, skipping the start line."""
    header_block, _, body = message.partition(_BLANK_LINE)
    pairs = (
        line.partition(":")
        for line in header_block.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in pairs}, body


def _parse_int(value: str | None) -> int | None:
    return int(value) if value and value.removeprefix("-").isdecimal() else None


def _compute_digest(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _make_record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest}').urn}>"


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    if uri.startswith("file:"):
        return LocalFileSystem(), uri.removeprefix("file:")
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), ":/@"))


def _write(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    if (first_batch := next(batches, None)) is None:
        return
    fs, path = _resolve_file_system(folder)
    file_name = f"part-{TaskContext.get().partitionId():05}.warc.gz"
    temp_path = f"{path}/.{file_name}.{uuid.uuid4().hex}"
    record_count = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as archive:
        for batch in chain([first_batch], batches):
            record_count += len(batch)
            for page in batch.to_pylist():
                archive.write(
                    gzip.compress(format_record(**page), compresslevel=6, mtime=0)
                )
    fs.move(temp_path, f"{path}/{file_name}")
    yield {"archive": [file_name], "records": [record_count]}


def _members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, pending = 0, b""
    while pending := pending or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(wbits=31)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (pending := pending or stream.read(_READ_BYTES)):
                raise ValueError(f"the archive ends inside the record at byte {offset}")
            chunks.append(decompressor.decompress(pending))
            length += len(pending) - len(decompressor.unused_data)
            pending = decompressor.unused_data
        yield offset, length, b"".join(chunks)
        offset += length


def _read_archive_batches(
    with_payloads: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    buffer, buffered_bytes = [], 0
    for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
        fs, path = _resolve_file_system(uri)
        with fs.open_input_stream(
            path, compression=None, buffer_size=1 << 20
        ) as stream:
            for offset, length, content in _members(stream):
                if record := parse_record(content):
                    record |= {
                        "archive": path.rpartition("/")[2],
                        "offset": offset,
                        "length": length,
                    }
                    buffer.append(
                        record if with_payloads else record | {"payload": None}
                    )
                    buffered_bytes += len(content)
                if buffered_bytes >= BATCH_BYTES:
                    yield {
                        name: [record[name] for record in buffer] for name in buffer[0]
                    }
                    buffer, buffered_bytes = [], 0
    if buffer:
        yield {name: [record[name] for record in buffer] for name in buffer[0]}
