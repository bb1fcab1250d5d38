"""The pages and archives here are made up for the tests, and some are damaged on purpose."""

from __future__ import annotations

import gzip
import hashlib
import zlib

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from sparkbars.llm import queries, warc
from tests.llm.samples import sort_rows, read_table_rows, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"
EDGE_CASE_PAGES = [
    (1, "http://example.org/a?b=1#c", "é" * 500),
    (3, "http://example.org/é x\r\nWARC-Type: revisit", "é" * 500),
    (2, None, "é" * 500),
    (2, None, "é" * 500),
    (None, "", "é" * 500),
    (4, "http://example.org/", "s" * 999),
    (5, "http://[broken", "s" * 999),
    (6, "mailto:nobody@example.org", None),
    (6, "http://example.org/6", ""),
    (7, "http://example.org/7", "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\0"),
    (8, "http://example.org/8", "long " * 3_500_000),
]


def reference_captures(pages) -> list[tuple]:
    rows = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        max_id = max(
            other_id
            for other_id, _, other_html in pages
            if other_html == html and other_id is not None
        )
        record_type, refers_to = (
            ("revisit", max_id)
            if len(payload) >= 1000 and page_id != max_id
            else ("response", None)
        )
        rows.append(
            (
                page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                record_type,
                refers_to,
            )
        )
    return sort_rows(rows)


def make_warc_record(
    record_type: str, record_id: str, block: str, *headers: str
) -> bytes:
    content_type = (
        "application/warc-fields" if record_type == "metadata" else "application/http"
    )
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID: <{record_id}>",
        f"Content-Type: {content_type}",
        *headers,
    ]
    return "\r\n".join(
        [*lines, f"Content-Length: {len(block)}", "", block, "", ""]
    ).encode()


def test_query_matches_reference(spark, data_dir):
    expected = reference_captures(
        read_table_rows(data_dir, "pages", "page_id", "url", "html")
    )
    assert sort_rows(queries.archived_captures(spark, data_dir).collect()) == expected


def test_query_handles_edge_cases_and_duplicate_payloads(spark, tmp_path):
    with_conflicting_columns(
        spark.createDataFrame(EDGE_CASE_PAGES, PAGE_SCHEMA)
    ).write.parquet(str(tmp_path / "pages.parquet"))
    assert sort_rows(
        queries.archived_captures(spark, str(tmp_path)).collect()
    ) == reference_captures(EDGE_CASE_PAGES)


def test_skewed_payload_is_spread_across_partitions_without_broadcast(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(warc, "_MAX_BROADCAST_BYTES", 0)
    pages = [
        (page_id, None, "hot " * 300 if page_id % 2 else f"page {page_id}")
        for page_id in range(800)
    ]
    archive_dir = tmp_path / "archives"
    warc.write_archives(
        spark.createDataFrame(pages, PAGE_SCHEMA).coalesce(1), str(archive_dir)
    )
    revisit_counts = [
        gzip.decompress(path.read_bytes()).count(b"WARC-Type: revisit")
        for path in archive_dir.glob("part-*")
    ]
    assert sum(revisit_counts) == 399 and max(revisit_counts) < 200
    records = warc.read_records(spark, str(archive_dir)).collect()
    (original_id,) = (
        record.record_id for record in records if record.payload_bytes == 1200
    )
    assert {
        record.refers_to for record in records if record.record_type == "revisit"
    } == {original_id}


def test_payloads_round_trip_with_one_gzip_member_per_record(spark, tmp_path):
    archive_dir = tmp_path / "archives"
    warc.write_archives(
        spark.createDataFrame(EDGE_CASE_PAGES, PAGE_SCHEMA), str(archive_dir)
    )
    warc.rename_archive_files(spark, str(archive_dir))
    members = []
    for path in archive_dir.glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            members.append(
                (decompressor := zlib.decompressobj(31)).decompress(remaining)
            )
            assert decompressor.eof
            remaining = decompressor.unused_data
    assert len(members) == 3 * len(EDGE_CASE_PAGES)
    assert all(
        member.startswith(b"WARC/1.1\r\n") and member.endswith(b"\r\n\r\n")
        for member in members
    )
    assert sum(("é" * 500).encode() in member for member in members) == 1

    captures = warc.assemble_captures(
        warc.read_records(spark, str(archive_dir))
    ).collect()
    assert sorted(row.payload for row in captures) == sorted(
        (html or "").encode() for _, _, html in EDGE_CASE_PAGES
    )
    assert all(len(row.requests) == len(row.metadata) == 1 for row in captures)
    assert "GET /a?b=1 HTTP/1.1\r\nHost: example.org" in {
        row.requests[0].head for row in captures
    }


def test_records_are_joined_in_either_direction_across_files(spark, tmp_path):
    (tmp_path / "one.warc").write_bytes(
        make_warc_record("request", "q1", "GET /1 HTTP/1.1\r\n\r\n")
        + make_warc_record(
            "metadata",
            "m1",
            "via: here\r\n",
            "WARC-Concurrent-To: <r1>",
            "WARC-Concurrent-To: <r2>",
        )
        + make_warc_record(
            "request", "stray", "GET /0 HTTP/1.1\r\n\r\n", "WARC-Concurrent-To: <gone>"
        )
    )
    (tmp_path / "two.warc.gz").write_bytes(
        gzip.compress(
            make_warc_record(
                "response",
                "r1",
                "HTTP/1.1 200 OK\r\n\r\nbody",
                "WARC-Concurrent-To: <q1>",
                "Note: a",
                "  b",
            )
            + make_warc_record(
                "revisit",
                "r2",
                "HTTP/1.1 200 OK\r\n\r\n",
                "WARC-Refers-To: <r1>",
                "WARC-Concurrent-To: <m1>",
            )
            + make_warc_record("revisit", "r3", "", "WARC-Refers-To: <gone>")
        )
    )
    captures_df = warc.assemble_captures(warc.read_records(spark, str(tmp_path)))
    via = warc.header_value(F.get("metadata", 0)["head"], "Via")
    id_columns = ("record_id", "requests.record_id", "metadata.record_id")
    result_df = captures_df.select(*id_columns, via, "original.record_id", "payload")
    assert sort_rows(result_df.collect()) == [
        ("<r1>", ["<q1>"], ["<m1>"], "here", None, b"body"),
        ("<r2>", [], ["<m1>"], "here", "<r1>", b"body"),
        ("<r3>", [], [], None, None, None),
    ]


def test_corrupt_file_error_includes_file_name(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        make_warc_record("response", "r1", "HTTP/1.1 200 OK\r\n\r\nbody")[:-6]
    )
    with pytest.raises(PythonException, match="cut.warc is not a sound WARC file"):
        warc.read_records(spark, str(tmp_path)).collect()


def test_compressed_archives_stream_in_chunks_regardless_of_payload(
    spark, set_conf, tmp_path
):
    # This limit prevents any archive from being read as a single row.
    set_conf("spark.sql.sources.binaryFile.maxLength", 10)
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    nested = make_warc_record(
        "response", "inner", "HTTP/1.1 200 OK\r\n\r\nbody"
    ).decode()
    payloads = [
        "",
        "WARC/",
        "WARC/WARC/",
        "WARWARC",
        nested * 3,
        "\0\n" * 70_000,
        "WARC" * 70_000,
        "ends in WARC/",
    ]
    expected = {}
    for file_index in range(20):
        payload_by_id = {
            f"r{file_index}-{i}": payload for i, payload in enumerate(payloads)
        }
        records = [
            make_warc_record(
                "response",
                record_id,
                f"HTTP/1.1 200 OK\r\n\r\n{payload_by_id[record_id]}",
                "Note: WARC/1.0",
            )
            for record_id in payload_by_id
        ]
        (tmp_path / f"{file_index}.warc.gz").write_bytes(
            b"".join(map(gzip.compress, records))
        )
        expected |= {
            f"<{record_id}>": payload.encode()
            for record_id, payload in payload_by_id.items()
        }
    (tmp_path / "empty.warc.gz").write_bytes(gzip.compress(b""))
    actual = (
        warc.read_records(spark, str(tmp_path)).select("record_id", "payload").collect()
    )
    assert len(actual) == len(expected) and dict(actual) == expected


def test_streaming_preserves_binary_payloads(spark, tmp_path):
    payload = bytes(range(256)) * 4
    header = b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n" % len(
        payload
    )
    (tmp_path / "image.warc.gz").write_bytes(
        gzip.compress(header + payload + b"\r\n\r\n")
    )
    assert [
        row.payload for row in warc.read_records(spark, str(tmp_path)).collect()
    ] == [payload]


@pytest.mark.parametrize("cut_first", [True, False])
def test_corrupt_compressed_file_error_includes_file_name(spark, tmp_path, cut_first):
    record = make_warc_record("response", "r1", "HTTP/1.1 200 OK\r\n\r\nbody")
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(record[:-6]) if cut_first else gzip.compress(record)[:-20]
    )
    with pytest.raises((PythonException, Py4JJavaError), match="cut.warc.gz"):
        warc.read_records(spark, str(tmp_path)).collect()
