"""Read and write web pages as WARC 1.1 archives (ISO 28500).

Each record is a separate gzip member, so it can be fetched by offset. Payloads are deduplicated: a payload shared by
several pages is stored once in a response record, and the other pages get revisit records that refer to it. Tasks
stream files through Arrow filesystems and never load a whole file into memory.
"""

import base64
import gzip
import hashlib
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfstats.llm.tasks import CHUNK_BYTES, ship_library
from shelfstats.operators.skew import RangeSlicer, skew_join
from shelfstats.sources import files
from shelfstats.sources.scratch import materialize

UNKNOWN_URL = "about:invalid"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_COMPRESSION_LEVEL = 3
_READ_BYTES = 2**15
_BUFFER_BYTES = 2**20
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: str | None = None,
    min_revisit_bytes: int = 0,
) -> int:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new folder and return the record count.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the largest id is written as the
    response and the others as revisits. Null ids sort lowest. Null html becomes an empty payload, a null URL becomes
    ``about:invalid``, and invalid URL characters are percent-encoded. ``captured_at`` names a timestamp column; if it
    is omitted, the date is 1970-01-01. Duplicate rows produce duplicate records. Other columns are ignored.

    Each task writes one hidden temporary file and renames it on completion, so failed tasks are safe to retry.
    """
    spark = pages.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(f"{folder} already exists")
    ship_library(spark)
    folder = files.qualify_path(spark, folder)

    payload = F.coalesce("html", F.lit("")).cast("binary")
    capture = F.struct(
        "page_id",
        F.coalesce("url", F.lit(UNKNOWN_URL)).alias("url"),
        _format_warc_date(captured_at).alias("date"),
    )
    # Deduplicate on SHA-256, because the SHA-1 digest used by the format has known collisions.
    content_hash = F.unhex(F.sha2(payload, 256))
    captures = pages.select(
        capture.alias("capture"),
        content_hash.alias("content"),
        payload.alias("payload"),
    )
    keys = materialize(
        captures.where(F.length("payload") >= min_revisit_bytes).drop("payload")
    )
    content_groups = keys.groupBy("content").agg(
        F.max("capture").alias("original"), F.count("*").alias("captures")
    )
    originals = materialize(content_groups.where("captures > 1").drop("captures"))
    records = (
        RangeSlicer(keys, ["content"], ["capture"])
        .join(captures, originals)
        .drop("content")
    )

    record_counts = records.mapInArrow(
        lambda batches: _write_file(batches, folder), "records long"
    )
    n_records = record_counts.agg(F.sum("records")).first()[0] or 0
    files.create_text(spark, posixpath.join(folder, "_SUCCESS"), "")
    return n_records


def read_archives(
    spark: SparkSession, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Read a folder's ``.warc.gz`` files as one row per record, with ``file``, ``offset`` and compressed ``length``.

    ``payload_digest`` (base32 SHA-1) and ``payload_bytes`` are computed from the stored payload. Revisit records have a
    null payload and size and report their declared digest; see :func:`resolve_revisits`. The read fails if a file is
    truncated or a payload does not match its declared SHA-1.
    """
    ship_library(spark)
    schema = (
        _RECORD_SCHEMA
        if with_payloads
        else _RECORD_SCHEMA.remove(_RECORD_SCHEMA.get_field_index("payload"))
    )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            for record in _read_file(path):
                buffer.append(record)
                buffered_bytes += record["length"] + (record["payload_bytes"] or 0)
                if buffered_bytes > 4 * CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    paths = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(folder)
        .select("path")
    )
    return paths.mapInArrow(read_files, from_arrow_schema(schema))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit to its response to fill in ``payload_bytes`` and add the response's page id as ``refers_to``.

    Both are null if the response is not in ``records``.
    """
    records = materialize(records)
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    responses = records.where(~is_revisit).groupBy(
        F.col("record_id").alias("refers_to_record")
    )
    responses = responses.agg(
        F.max("payload_bytes").alias("payload_bytes"),
        F.max("page_id").alias("refers_to"),
    )
    revisits = skew_join(
        records.where(is_revisit).drop("payload_bytes"),
        responses,
        "refers_to_record",
        "offset",
    )
    return records.where(~is_revisit).unionByName(revisits, allowMissingColumns=True)


def _format_warc_date(captured_at: str | None) -> Column:
    if captured_at is None:
        return F.lit(UNKNOWN_DATE)
    utc_timestamp = F.convert_timezone(
        None, F.lit("UTC"), F.col(captured_at).cast("timestamp_ntz")
    )
    return F.coalesce(
        F.date_format(utc_timestamp, "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.lit(UNKNOWN_DATE)
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri, safe=":/@"))


def _write_file(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    gzip_members = (
        _serialize_record(capture.as_py(), payload.as_py(), original.as_py())
        for batch in batches
        for capture, payload, original in zip(
            batch["capture"], batch["payload"], batch["original"]
        )
    )
    if (first_member := next(gzip_members, None)) is None:
        return
    task_context, (file_system, path) = TaskContext.get(), _resolve_filesystem(folder)
    temp_path = f"{path}/_draft-{task_context.taskAttemptId()}"
    n_records = 1
    file_system.create_dir(path)
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        stream.write(first_member)
        for member in gzip_members:
            stream.write(member)
            n_records += 1
    file_system.move(temp_path, f"{path}/part-{task_context.partitionId():05d}.warc.gz")
    yield pa.record_batch({"records": [n_records]})


def _serialize_record(capture: dict, payload: bytes, original: dict | None) -> bytes:
    digest = _compute_digest(payload)
    is_revisit = original is not None and original != capture
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode()
    block += _BLANK_LINE + (b"" if is_revisit else payload)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(capture, digest),
        "WARC-Date": capture["date"],
        "WARC-Target-URI": quote(capture["url"], safe=punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": capture["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _make_record_id(original, digest)
        fields["WARC-Refers-To-Target-URI"] = quote(original["url"], safe=punctuation)
        fields["WARC-Refers-To-Date"] = original["date"]
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return gzip.compress(
        header.encode() + _BLANK_LINE + block + _BLANK_LINE, _COMPRESSION_LEVEL, mtime=0
    )


def _make_record_id(capture: dict, digest: str) -> str:
    """Build a deterministic record id, so a revisit can reference its response before that is written."""
    name = f"{capture['url']} {capture['date']} {capture['page_id']} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _compute_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _read_file(uri: str) -> Iterator[dict]:
    file_system, path = _resolve_filesystem(uri)
    with file_system.open_input_stream(
        path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        offset = 0
        for content, length in _iter_gzip_members(stream, uri):
            yield _parse_record(content, f"{uri} at {offset}") | {
                "file": uri,
                "offset": offset,
                "length": length,
            }
            offset += length


def _iter_gzip_members(stream: BinaryIO, uri: str) -> Iterator[tuple[bytes, int]]:
    """Yield the decompressed content and compressed length of each gzip member."""
    pending = b""
    while pending := pending or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        parts = []
        length = 0
        while not decompressor.eof:
            if not (pending := pending or stream.read(_READ_BYTES)):
                raise ValueError(f"{uri} ends within a record")
            parts.append(decompressor.decompress(pending))
            length += len(pending) - len(decompressor.unused_data)
            pending = decompressor.unused_data
        yield b"".join(parts), length


def _parse_record(content: bytes, location: str) -> dict:
    header, _, block = content.partition(_BLANK_LINE)
    version, *lines = header.decode(errors="replace").split("\r\n")
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    content_length = int(fields.get("content-length", -1))
    if not version.startswith("WARC/") or block[content_length:] != _BLANK_LINE:
        raise ValueError(f"{location} is not exactly one WARC record")
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = (
        block[:content_length].partition(_BLANK_LINE)[2]
        if is_http
        else block[:content_length]
    )
    algorithm, _, declared_digest = fields.get("warc-payload-digest", "").partition(":")
    is_revisit = fields.get("warc-type") == "revisit"
    digest = declared_digest if is_revisit else _compute_digest(payload)
    if (
        algorithm == "sha1"
        and len(declared_digest) == len(digest)
        and declared_digest != digest
    ):
        raise ValueError(f"The payload in {location} does not match its digest")
    return {
        "page_id": int(fields["page-id"]) if "page-id" in fields else None,
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_digest": digest,
        "payload_bytes": None if is_revisit else len(payload),
        "payload": None if is_revisit else payload,
    }
