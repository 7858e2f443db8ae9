"""Round-trip tests for writing and reading WARC archives. The pages and corrupt archives are synthetic."""

import base64
import gzip
import hashlib
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from sensorloom.llm import queries, warc
from tests.llm.corpus import generate_text, read_stored_rows, with_conflicting_columns
from tests.support import assert_rows, data_folder, collect_sorted_rows, table

LARGE_TEXT = generate_text(1, 20_000)
PAGES = [
    (5, "http://a.example/ü b\r\nPage-ID: 0", LARGE_TEXT),
    (2, "http://b.example/", LARGE_TEXT),
    (None, None, LARGE_TEXT),
    (3, "http://c.example/", None),
    (4, "http://c.example/", ""),
    (6, "http://d.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n東京"),
    (7, "http://e.example/", "x" * 1000),
    (7, "http://e.example/", "x" * 1000),
]
EXTERNAL_WARC = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Payload-Digest: sha1:WRONG\r\ncontent-length: 5\r\n\r\nhello\r\n\r\n"


def pages(rows):
    return with_conflicting_columns(
        table("page_id bigint, url string, html string", rows)
    )


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def reference_records(rows, min_dedup_bytes=0):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    for page_id, payload in payloads:
        original_id = min(
            other_id
            for other_id, other_payload in payloads
            if other_payload == payload and other_id is not None
        )
        type_and_ref = (
            ("revisit", original_id)
            if original_id != page_id and len(payload) >= min_dedup_bytes
            else ("response", None)
        )
        yield page_id, len(payload), digest(payload), *type_and_ref, True


@pytest.mark.parametrize("least_bytes", [0, 1])
def test_records_round_trip(tmp_path, least_bytes):
    chunks_df = warc.chunk_records(pages(PAGES), least_bytes, chunk_bytes=500)
    archives_df = warc.write_archives(
        chunks_df, str(tmp_path / "two words"), archive_bytes=600
    )
    read_df = warc.read_archives(archives_df, chunk_bytes=777)
    assert_rows(warc.summarize_records(read_df), reference_records(PAGES, least_bytes))

    payload = b""
    large_page_chunks = collect_sorted_rows(
        read_df.filter("page_id = 2"),
        "chunk_number",
        "data",
        "bytes_so_far",
        "digest_so_far",
    )
    for _, data, n_bytes, running_digest in large_page_chunks:
        payload += data
        assert len(data) <= 777 and (n_bytes, running_digest) == (
            len(payload),
            digest(payload),
        )
    assert payload == LARGE_TEXT.encode()
    contents = [
        gzip.decompress(path.read_bytes()) for path in Path(tmp_path).rglob("*.warc.gz")
    ]
    assert len(contents) == archives_df.count() > 3
    assert all(content.startswith(b"WARC/1.1\r\n") for content in contents)
    assert b"".join(contents).count(LARGE_TEXT.encode()) == 1


def test_reads_uncompressed_external_archives_and_detects_corruption(tmp_path):
    def write_and_read(name, content):
        (tmp_path / name).write_bytes(content)
        return warc.read_archives(table("path string", [(str(tmp_path / name),)]))

    assert_rows(
        warc.summarize_records(write_and_read("a.warc", EXTERNAL_WARC)),
        [(None, 5, digest(b"hello"), "resource", None, False)],
    )
    with pytest.raises(PythonException, match="cut off"):
        write_and_read("b.warc", EXTERNAL_WARC[:-6]).collect()


def test_rejects_out_of_order_chunks(tmp_path):
    chunks_df = warc.chunk_records(
        pages(PAGES[:1]), chunk_bytes=500
    ).sortWithinPartitions(F.desc("chunk_number"))
    with pytest.raises(PythonException, match="out of order"):
        warc.write_archives(chunks_df, str(tmp_path))


def test_empty_input_returns_no_records(tmp_path):
    archives_df = warc.write_archives(warc.chunk_records(pages([])), str(tmp_path))
    assert warc.summarize_records(warc.read_archives(archives_df)).isEmpty()


def test_warc_query(spark):
    rows = read_stored_rows("page_id", "url", "html", name="pages")
    assert_rows(
        queries.warc_round_trip(spark, data_folder("sf0.001")), reference_records(rows)
    )
