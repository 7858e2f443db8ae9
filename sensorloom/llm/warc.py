"""Read and write WARC archives as DataFrames of chunks, so that a record never has to fit in memory.

A record is a sequence of rows with the same ``record_id`` and increasing ``chunk_number``. The writer streams these
rows into compressed archives, with one gzip member per record. The reader streams archives back into rows and
maintains a running SHA-1 of the payload across chunks.

Tasks open archives through pyarrow, so they can be stored on a shared filesystem, HDFS, S3 or Google Cloud Storage.
"""

import base64
import datetime as dt
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sensorloom.llm.batches import SLICE_SIZE, Batches, slice_batches
from sensorloom.operators.partitioning import lookup_join
from sensorloom.storage import Files, materialize, snapshot

CHUNK_BYTES = 65_536
ARCHIVE_BYTES = 256 << 20

CHUNK_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to_record": pa.string(),
        "stated_digest": pa.string(),
        "chunk_number": pa.int64(),
        "is_last": pa.bool_(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
    }
)

# WARC 1.1 profile for revisit records with an identical payload digest.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_COMPRESSION_LEVEL = 3
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_ROW_BYTES = 512

Chunk = dict[str, Any]


def chunk_records(
    pages: DataFrame, min_revisit_bytes: int = 0, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Convert each row of ``page_id``, ``url`` and ``html`` into a chunked record for ``write_archives``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes the response
    and the rest become revisits with no payload. Null ids sort last, and a hash breaks ties between URLs with the
    same id. Null html becomes an empty payload and a null URL is written as about:blank. Duplicate rows produce
    duplicate records. Other columns are ignored.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    records = pages.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        payload.alias("payload"),
    )
    records = records.withColumn("sha1", F.sha1("payload")).withColumn(
        "record_id", _record_id()
    )
    sort_key = F.struct(F.col("page_id").isNull(), "page_id", "record_id")
    payloads = records.where(F.length("payload") >= min_revisit_bytes).select(
        "sha1", sort_key.alias("rank")
    )
    payloads = payloads.groupBy("sha1").agg(
        F.min("rank")["record_id"].alias("response"), F.count("*").alias("n")
    )
    records = lookup_join(
        records, materialize(payloads.where("n > 1").drop("n")), ["sha1"]
    )
    records = records.withColumn("refers_to_record", F.nullif("response", "record_id"))
    records = records.withColumn(
        "stored_bytes", F.expr("if(refers_to_record IS NULL, length(payload), 0)")
    )
    chunk_numbers = F.expr(
        f"explode(sequence(0, greatest(stored_bytes - 1, 0) DIV {chunk_bytes}))"
    )
    data = F.expr(
        f"substr(payload, int(chunk_number * {chunk_bytes} + 1), least({chunk_bytes}, stored_bytes))"
    )
    return (
        records.withColumn("chunk_number", chunk_numbers)
        .withColumn("data", data)
        .drop("payload", "response")
    )


def write_archives(
    chunks: DataFrame,
    folder: str,
    captured_at: dt.datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write ``chunks`` to new archives in ``folder``, and return the ``path`` and ``n_records`` of each.

    A record's chunks must be contiguous and ordered within one partition, as produced by ``chunk_records``. A digest
    mismatch raises an error. Empty input produces no archives. Use only the returned paths, since failed tasks may
    leave orphaned files behind.
    """
    date = (
        (captured_at or dt.datetime.now(dt.UTC))
        .astimezone(dt.UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write = partial(
        _write_partition,
        Files(chunks.sparkSession).address(folder),
        date,
        archive_bytes,
    )
    return snapshot(
        chunks.mapInArrow(write, "path string, n_records bigint"), "archive-list"
    )


def read_archives(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the plain or gzipped archives listed in column ``path`` into rows matching ``CHUNK_SCHEMA``.

    Payloads exclude HTTP headers. A record with no payload produces one empty chunk. A corrupt or truncated archive
    raises an error.
    """
    paths = archives.select("path").dropna()
    partitioned_paths = paths.repartition(max(paths.count(), 1))
    return partitioned_paths.mapInArrow(
        partial(_read_partition, chunk_bytes), from_arrow_schema(CHUNK_SCHEMA)
    )


def summarize_records(chunks: DataFrame) -> DataFrame:
    """Return the page id, record type, payload size and payload digest of each record from ``read_archives``.

    A revisit takes its size and digest from the response it ``refers_to``; both are null if that response was not
    read. ``is_intact`` indicates whether the digest matches the one in the record header.
    """
    records = snapshot(chunks.where("is_last").drop("url", "data"), "archive-records")
    referenced_ids = (
        records.select(F.col("refers_to_record").alias("record_id")).dropna().distinct()
    )
    response = F.struct("page_id", "bytes_so_far", "digest_so_far")
    responses = (
        records.join(referenced_ids, "record_id", "left_semi")
        .select("record_id", response)
        .distinct()
    )
    responses = materialize(responses.toDF("refers_to_record", "response"))
    revisits = lookup_join(
        records.where("record_type <=> 'revisit'"), responses, ["refers_to_record"]
    )
    revisits = revisits.withColumns(
        {name: F.col("response")[name] for name in ("bytes_so_far", "digest_so_far")}
    )
    return revisits.unionByName(
        records.where("NOT record_type <=> 'revisit'"), allowMissingColumns=True
    ).selectExpr(
        "page_id",
        "bytes_so_far AS payload_bytes",
        "digest_so_far AS payload_digest",
        "record_type",
        "response.page_id AS refers_to",
        "stated_digest <=> concat('sha1:', digest_so_far) AS is_intact",
    )


def _record_id() -> Column:
    """Build a name-based UUID, so that record ids are stable across task retries."""
    hex_digest = F.md5(F.to_json(F.struct("page_id", "url", "sha1")))
    return F.regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _write_partition(
    folder: str, date: str, archive_bytes: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    fs, fs_path = FileSystem.from_uri(folder)
    chunks = chain.from_iterable(
        batch.to_pylist() for batch in slice_batches(batches, "data")
    )
    for first_chunk in chunks:
        filename = f"{uuid.uuid4().hex}.warc.gz"
        n_records = 0
        fs.create_dir(fs_path)
        with fs.open_output_stream(
            f"{fs_path}/{filename}", compression=None, buffer_size=SLICE_SIZE
        ) as archive:
            for head in chain([first_chunk], chunks):
                _write_record(archive, head, chunks, date)
                n_records += 1
                if archive.tell() >= archive_bytes:
                    break
        yield pa.record_batch(
            {"path": [f"{folder}/{filename}"], "n_records": [n_records]}
        )


def _write_record(
    archive: BinaryIO, head: Chunk, remaining_chunks: Iterator[Chunk], date: str
) -> None:
    http_header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    fields = {
        "WARC-Type": "revisit" if head["refers_to_record"] else "response",
        "WARC-Record-ID": head["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": quote(head["url"] or "about:blank", _URL_PUNCTUATION),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(head['sha1'])).decode()}",
        "WARC-Refers-To": head["refers_to_record"],
        "WARC-Profile": head["refers_to_record"] and _REVISIT_PROFILE,
        "Page-ID": head["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_header) + head["stored_bytes"],
    }
    warc_header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    compressor = zlib.compressobj(_COMPRESSION_LEVEL, wbits=_GZIP_WBITS)
    digest = hashlib.sha1()
    remaining_bytes = head["stored_bytes"]
    archive.write(
        compressor.compress(f"WARC/1.1\r\n{warc_header}\r\n".encode() + http_header)
    )
    for chunk in chain([head], remaining_chunks):
        archive.write(compressor.compress(chunk["data"]))
        digest.update(chunk["data"])
        if (remaining_bytes := remaining_bytes - len(chunk["data"])) <= 0:
            break
    if head["stored_bytes"] and digest.hexdigest() != head["sha1"]:
        raise ValueError(
            f"The chunks of record {head['record_id']} are incomplete or out of order"
        )
    archive.write(compressor.compress(b"\r\n\r\n") + compressor.flush())


def _read_partition(chunk_bytes: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        fs, fs_path = FileSystem.from_uri(path)
        with fs.open_input_stream(fs_path, compression=None) as file:
            archive = (
                gzip.GzipFile(fileobj=file)
                if path.endswith(".gz")
                else io.BufferedReader(file)
            )
            buffer, buffered_bytes = [], 0
            while line := archive.readline():
                if line.isspace():
                    continue
                if not line.startswith(b"WARC/"):
                    raise ValueError(
                        f"{path} has {line[:40]!r} where a record should begin"
                    )
                for chunk in _read_record(archive, chunk_bytes):
                    buffer.append(chunk)
                    buffered_bytes += len(chunk["data"]) + _ROW_BYTES
                    if buffered_bytes >= SLICE_SIZE:
                        yield pa.RecordBatch.from_pylist(buffer, CHUNK_SCHEMA)
                        buffer, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(buffer, CHUNK_SCHEMA)


def _read_record(archive: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    fields = {}
    while line := archive.readline().decode(errors="replace").strip():
        name, _, value = line.partition(":")
        fields[name.lower()] = value.strip()
    if "content-length" not in fields:
        raise EOFError("A record's header is incomplete")
    record = {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "page_id": int(fields["page-id"]) if "page-id" in fields else None,
        "url": fields.get("warc-target-uri"),
        "refers_to_record": fields.get("warc-refers-to"),
        "stated_digest": fields.get("warc-payload-digest"),
    }
    size = int(fields["content-length"])
    in_http_header = fields.get("content-type", "").startswith("application/http")
    while in_http_header:
        line = archive.readline(size)
        size = size - len(line)
        in_http_header = bool(line.strip())
    digest = hashlib.sha1()
    for chunk_number, start in enumerate(range(0, max(size, 1), chunk_bytes)):
        end = min(start + chunk_bytes, size)
        data = archive.read(end - start)
        if len(data) < end - start:
            raise EOFError(f"Record {record['record_id']} is cut off")
        digest.update(data)
        progress = {
            "bytes_so_far": end,
            "digest_so_far": base64.b32encode(digest.digest()).decode(),
        }
        yield {
            **record,
            "chunk_number": chunk_number,
            "is_last": end == size,
            "data": data,
            **progress,
        }
