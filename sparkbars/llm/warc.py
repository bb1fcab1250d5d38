"""Write and read web archives in the WARC 1.1 format (ISO 28500), and assemble their records into captures.

A capture is a response, or a revisit of an earlier response, together with the request and metadata records linked to
it by WARC-Concurrent-To. Linked records can be anywhere in any file, so captures are assembled with joins.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from fnmatch import fnmatchcase
from itertools import batched, chain, groupby
from operator import itemgetter
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbars.llm.batches import CHUNK_BYTES, iter_chunks
from sparkbars.llm.corpus import null_as_empty
from sparkbars.operators.joins import salted_join
from sparkbars.sources.filesystem import HadoopPath
from sparkbars.sources.scratch import write_scratch_table

MIN_REVISIT_BYTES = 1000
TARGET_FILE_BYTES = 16 << 20

_MAX_BROADCAST_BYTES = 16 << 20
_RECORD_OVERHEAD_BYTES = 100
_MAX_CONCURRENT_RENAMES = 32
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_GZIP, _GZIP_MAGIC = 31, b"\x1f\x8b"
_URL_PATTERN = re.compile(r"(?:[^:/?#]+://(?:[^/?#]*@)?([^/?#]*))?/?([^#]*)")
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n|\Z")

# Prefix of every record. Payloads can also contain it, so it is used only to chunk files, not as a record boundary.
_RECORD_START = "WARC/"

_RECORD_FIELD_TYPES = {
    "record_type": ("string", pa.string()),
    "record_id": ("string", pa.string()),
    "concurrent_to": ("array<string>", pa.list_(pa.string())),
    "refers_to": ("string", pa.string()),
    "target_uri": ("string", pa.string()),
    "date": ("string", pa.string()),
    "head": ("string", pa.string()),
    "payload_bytes": ("long", pa.int64()),
    "payload_digest": ("string", pa.string()),
    "payload": ("binary", pa.binary()),
}
_PAYLOAD_COLUMNS = ("payload_bytes", "payload_digest", "payload")


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
    file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Write each row of (page_id, url, html) as a capture, in gzipped WARC files of about `file_bytes` of payload.

    The payload is the UTF-8 encoded html (empty for null), and the page id is stored in the metadata record. Identical
    payloads of at least `min_revisit_bytes` are deduplicated: the page with the greatest (page_id, url) stores the
    payload and the others become revisits, with nulls sorting lowest. Fully duplicate rows produce duplicate records.
    `folder` must not already exist.

    Output files keep Spark's part-file names. Use `rename_archive_files` to rename them for other tools.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads = pages.select(
        "page_id", "url", null_as_empty("html").cast("binary").alias("payload")
    )
    payloads = payloads.withColumn("digest", F.sha1("payload"))

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "payload"):
            records = [
                record
                for page in chunk.to_pylist()
                for record in _build_capture_records(date, **page)
            ]
            yield pa.record_batch(
                {"records": [_gzip_members(records).removesuffix(b"\0")]}
            )

    # Use Spark's text writer for its commit protocol and the session's credentials. It appends a separator to every
    # row, which here restores the zero byte stripped from the row's last gzip member.
    serialized = _with_originals(payloads, min_revisit_bytes).mapInArrow(
        serialize_batches, "records binary"
    )
    writer = serialized.select(F.col("records").cast("string")).write
    writer.option("maxRecordsPerFile", max(1, file_bytes // CHUNK_BYTES)).text(
        folder, "none", lineSep="\0"
    )


def read_records(
    spark: SparkSession, path: str, with_payloads: bool = True
) -> DataFrame:
    """Read one row per record from the `.warc`, `.warc.gz` and `write_archives` output files under `path`.

    `head` is the start line and headers of an HTTP message, or the text of a warc-fields block. The rest is the
    payload, whose length and hex SHA-1 are computed here rather than read from headers. A `.warc.gz` file of any size
    is streamed through its task in record batches; other files are loaded into memory as stored. A corrupt file fails
    the job with an error that names the file.
    """
    # Spark's text reader decompresses gzip files incrementally and never splits them, so chunks arrive in order.
    streamed_files = spark.read.text(
        path, lineSep=_RECORD_START, pathGlobFilter="*.warc.gz"
    )
    binary_files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "{*.warc,part-*.txt}")
        .load(path)
    )
    files = binary_files.select("path", "content").union(
        streamed_files.select("_metadata.file_path", F.col("value").cast("binary"))
    )
    schema = pa.schema(
        {name: arrow_type for name, (_, arrow_type) in _RECORD_FIELD_TYPES.items()}
    )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_rows, buffered_bytes = [], 0
        chunks = (
            row
            for batch in batches
            for row in zip(batch["path"].to_pylist(), batch["content"])
        )
        for file_path, file_chunks in groupby(chunks, itemgetter(0)):
            for fields, block in _split_records(
                file_path,
                _open_decompressed(content.as_buffer() for _, content in file_chunks),
            ):
                buffered_rows.append(_parse_record(fields, block, with_payloads))
                buffered_bytes += len(block) + 100 * len(fields)
                if buffered_bytes >= CHUNK_BYTES:
                    yield pa.record_batch(list(zip(*buffered_rows)), schema=schema)
                    buffered_rows, buffered_bytes = [], 0
        if buffered_rows:
            yield pa.record_batch(list(zip(*buffered_rows)), schema=schema)

    ddl_schema = ", ".join(
        f"{name} {sql_type}" for name, (sql_type, _) in _RECORD_FIELD_TYPES.items()
    )
    return files.mapInArrow(parse_batches, ddl_schema)


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per response or revisit record, with nested `requests`, `metadata` and `original` columns.

    `requests` and `metadata` hold the distinct records linked to the capture by WARC-Concurrent-To in either direction;
    orphan records are dropped. A revisit takes its payload columns from the response it refers to, which is described
    in `original`. The payload columns and `original` are null if that response is missing from `records`.
    """
    records = write_scratch_table(records, "warc-records")
    record_type = F.col("record_type")
    responses = records.where(record_type == "response")
    revisits = records.where(record_type == "revisit")
    related_struct = F.struct("record_id", "date", "head").alias("companion")
    related_records = records.where(record_type.isin("request", "metadata"))

    inbound_links = related_records.select(
        F.explode("concurrent_to").alias("capture_id"), record_type, related_struct
    )
    outbound_ids = (
        responses.union(revisits)
        .select("record_id", F.explode("concurrent_to"))
        .toDF("capture_id", "record_id")
    )
    outbound_links = outbound_ids.join(
        related_records.select("record_id", record_type, related_struct), "record_id"
    ).drop("record_id")
    grouped_links = inbound_links.unionByName(outbound_links).groupBy(
        F.col("capture_id").alias("record_id")
    )
    type_by_column = {"requests": "request", "metadata": "metadata"}
    aggregates = (
        F.collect_set(F.when(record_type == value, F.col("companion"))).alias(name)
        for name, value in type_by_column.items()
    )
    related_by_capture = write_scratch_table(
        grouped_links.agg(*aggregates), "warc-companions"
    )

    def with_related_records(captures: DataFrame) -> DataFrame:
        sorted_arrays = {
            name: F.coalesce(F.sort_array(name), F.array()) for name in type_by_column
        }
        return captures.join(related_by_capture, "record_id", "left").withColumns(
            sorted_arrays
        )

    revisited = responses.join(
        revisits.select(F.col("refers_to").alias("record_id")).distinct(), "record_id"
    )
    original_struct = F.struct("record_id", "target_uri", "date", "metadata").alias(
        "original"
    )
    originals = with_related_records(revisited.dropDuplicates(["record_id"]))
    originals = originals.select(
        F.col("record_id").alias("refers_to"), *_PAYLOAD_COLUMNS, original_struct
    )
    resolved_revisits = salted_join(
        revisits.drop(*_PAYLOAD_COLUMNS),
        originals,
        ["refers_to"],
        ["record_id"],
        how="left",
    )
    return with_related_records(
        responses.unionByName(resolved_revisits, allowMissingColumns=True)
    ).drop("concurrent_to")


def header_value(head: Column, name: str) -> Column:
    """Extract the value of the first `name` header (case-insensitive) from a record's `head`, or null if absent."""
    return F.nullif(
        F.regexp_extract(head, rf"(?im)^{re.escape(name)}:[ \t]*([^\r\n]*)", 1),
        F.lit(""),
    )


def _with_originals(payloads: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add `original`, the (page_id, url) of the page that stores the payload, for large duplicated payloads."""
    large_payloads = payloads.where(
        F.octet_length("payload") >= min_revisit_bytes
    ).groupBy("digest")
    originals = large_payloads.agg(
        F.max(F.struct("page_id", "url")).alias("original"),
        F.count("*").alias("copies"),
    )
    originals = write_scratch_table(
        originals.where("copies > 1").drop("copies"), "shared-payloads"
    )
    estimated_bytes = originals.agg(
        F.sum(F.octet_length(null_as_empty("original.url")) + _RECORD_OVERHEAD_BYTES)
    ).first()[0]
    if (estimated_bytes or 0) <= _MAX_BROADCAST_BYTES:
        return payloads.join(F.broadcast(originals), "digest", "left")
    return salted_join(payloads, originals, ["digest"], ["page_id", "url"], how="left")


def rename_archive_files(spark: SparkSession, folder: str) -> None:
    """Give `write_archives` output files the `.warc.gz` extension. They are readable before, during and after.

    This requires one rename per file, which is a copy on object stores.
    """

    def rename_file(name: str) -> None:
        target_path = HadoopPath(spark, f"{folder}/{name.removesuffix('.txt')}.warc.gz")
        HadoopPath(spark, f"{folder}/{name}").rename_to(target_path)

    part_files = (
        name
        for name in HadoopPath(spark, folder).each_name()
        if fnmatchcase(name, "part-*.txt")
    )
    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        for names in batched(part_files, _MAX_CONCURRENT_RENAMES):
            list(pool.map(rename_file, names))


def _build_capture_records(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original: dict | None,
) -> list[bytes]:
    """Build the request, response (or revisit) and metadata records for one page."""
    target_uri = _target_uri(url)
    capture_id = _record_id("capture", page_id, url, digest)

    def build_record(
        kind: str, record_id: str, content_type: str, block: bytes, extra_headers: str
    ) -> bytes:
        head = (
            f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: {record_id}\r\nWARC-Date: {date}\r\n"
            f"WARC-Target-URI: {target_uri}\r\n{extra_headers}Content-Type: {content_type}\r\nContent-Length: {len(block)}\r\n\r\n"
        )
        return b"%b%b\r\n\r\n" % (head.encode(), block)

    def build_related_record(kind: str, content_type: str, text: str) -> bytes:
        concurrent_to_header = f"WARC-Concurrent-To: {capture_id}\r\n"
        return build_record(
            kind,
            _record_id(kind, page_id, url, digest),
            content_type,
            text.encode(),
            concurrent_to_header,
        )

    response_head = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    extra_headers = f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}\r\n"
    if original in (None, {"page_id": page_id, "url": url}):
        capture = build_record(
            "response",
            capture_id,
            "application/http; msgtype=response",
            response_head + payload,
            extra_headers,
        )
    else:
        extra_headers += (
            f"WARC-Profile: {_IDENTICAL_PAYLOAD_PROFILE}\r\n"
            f"WARC-Refers-To: {_record_id('capture', digest=digest, **original)}\r\n"
            f"WARC-Refers-To-Target-URI: {_target_uri(original['url'])}\r\nWARC-Refers-To-Date: {date}\r\n"
        )
        capture = build_record(
            "revisit",
            capture_id,
            "application/http; msgtype=response",
            response_head,
            extra_headers,
        )
    host, resource = _URL_PATTERN.match(target_uri).groups("")
    return [
        build_related_record(
            "request",
            "application/http; msgtype=request",
            f"GET /{resource} HTTP/1.1\r\nHost: {host}\r\n\r\n",
        ),
        capture,
        build_related_record(
            "metadata",
            "application/warc-fields",
            "" if page_id is None else f"page-id: {page_id}\r\n",
        ),
    ]


def _record_id(kind: str, page_id: int | None, url: str | None, digest: str) -> str:
    """Return a deterministic record id, so that a revisit can reference a response written by another task."""
    key_hash = hashlib.sha1(repr((kind, page_id, url, digest)).encode()).digest()
    return f"<urn:uuid:{uuid.UUID(bytes=key_hash[:16], version=5)}>"


def _target_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=punctuation)


def _gzip_members(records: list[bytes]) -> bytes:
    """Compress each record as its own gzip member, as archive tools expect. The result always ends in a zero byte."""
    members = b"".join(zlib.compress(record, 1, _GZIP) for record in records)
    # A gzip member ends with its uncompressed size, whose last byte is zero below 16 MiB.
    return (
        members if members.endswith(b"\0") else members + zlib.compress(b"", 1, _GZIP)
    )


class _ChunkedRecordReader:
    """File-like reader over chunks split on `_RECORD_START`. Restores the delimiter and buffers one chunk at a time."""

    def __init__(self, chunks: Iterator[pa.Buffer]) -> None:
        self._piece = io.BytesIO(next(chunks))
        self._later = chunks

    def readline(self) -> bytes:
        parts = [self._piece.readline()]
        while not parts[-1].endswith(b"\n") and self._advance():
            parts.append(self._piece.readline())
        return b"".join(parts)

    def read(self, size: int) -> bytes:
        parts = [self._piece.read(size)]
        while (size := size - len(parts[-1])) > 0 and self._advance():
            parts.append(self._piece.read(size))
        return b"".join(parts)

    def _advance(self) -> bool:
        if (chunk := next(self._later, None)) is not None:
            self._piece = io.BytesIO(b"".join([_RECORD_START.encode(), chunk]))
        return chunk is not None


def _open_decompressed(
    chunks: Iterator[pa.Buffer],
) -> io.BufferedReader | _ChunkedRecordReader:
    """Open an uncompressed stream over a file, given either its whole raw content or its decompressed chunks."""
    first_chunk = next(chunks)
    if first_chunk[:2].to_pybytes() == _GZIP_MAGIC:
        return io.BufferedReader(pa.input_stream(first_chunk, "gzip"), 1 << 16)
    return _ChunkedRecordReader(chain([first_chunk], chunks))


def _split_records(
    name: str, stream: io.BufferedReader | _ChunkedRecordReader
) -> Iterator[tuple[list[tuple[str, str]], bytes]]:
    """Yield each record's header fields, with lowercase names, and its content block."""
    try:
        for version in filter(bytes.strip, iter(stream.readline, b"")):
            if not version.startswith(b"WARC/"):
                raise ValueError("a record does not start with its version")
            fields = []
            while line := stream.readline().decode(errors="replace").rstrip():
                field, _, value = line.partition(":")
                if line[0] in " \t":
                    field, value = fields[-1][0], f"{fields.pop()[1]} {line.lstrip()}"
                fields.append((field.lower(), value.lstrip()))
            block = stream.read(length := int(dict(fields)["content-length"]))
            if len(block) != length:
                raise ValueError("a record is cut off")
            yield fields, block
    except (LookupError, OSError, ValueError) as error:
        raise ValueError(f"{name} is not a sound WARC file: {error}") from error


def _parse_record(
    fields: list[tuple[str, str]], block: bytes, with_payload: bool
) -> tuple:
    """Parse a record into a tuple of values in `_RECORD_FIELD_TYPES` order."""
    get_field = dict(fields).get
    content_type = get_field("content-type", "").lower()
    head, payload = b"", block
    if content_type.startswith("application/http"):
        header_end = _HEADER_END_PATTERN.search(block)
        head = block[: header_end.start()]
        payload = block[header_end.end() :]
    elif content_type.startswith("application/warc-fields"):
        head, payload = block, b""
    return (
        get_field("warc-type", "").lower(),
        get_field("warc-record-id"),
        [value for name, value in fields if name == "warc-concurrent-to"],
        get_field("warc-refers-to"),
        get_field("warc-target-uri"),
        get_field("warc-date"),
        head.decode(errors="replace"),
        len(payload),
        hashlib.sha1(payload).hexdigest(),
        payload if with_payload else None,
    )
