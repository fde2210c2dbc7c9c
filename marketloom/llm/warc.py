"""Convert WARC archives to a seekable format and read their records by offset.

An archive compressed as a single gzip stream is not splittable: one task must read it from the
start. Normalization decompresses it once, writes each record as a separate gzip member, and lists
the members in a sidecar index. Any task can then fetch any record.

Tasks stream the files through PyArrow, so they must be on a file system that PyArrow supports and
all executors share: a mounted directory, HDFS, S3, Google Cloud Storage or Azure.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from marketloom.llm.arrays import batches_by_size, values
from marketloom.sources.files import qualify_path

ARCHIVE_SUFFIX = ".warc.gz"
INDEX_SUFFIX = ".index.jsonl"
INDEX_SCHEMA = "archive string, offset long, length long, record_type string, record_id string, uri string"

_CHUNK_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_RECORD_END = b"\r\n\r\n"


def normalize_archives(
    spark: SparkSession, source: str, out_dir: str, *, level: int = 6
) -> DataFrame:
    """Rewrite every ``*.gz`` archive under ``source`` into ``out_dir`` and return the index.

    Record bytes and order are preserved. Records are copied in chunks, so they can be any size.
    Multi-member gzip input is also supported. An empty archive produces an empty output, and a
    corrupt one fails the job with an error naming the file. Each file is renamed to its final name
    only once complete, the index last, so tasks and the whole job are safe to retry. ``out_dir``
    may be inside ``source``; its files are excluded from the input.
    """
    out_dir = qualify_path(spark, out_dir)
    if out_dir == qualify_path(spark, source):
        raise ValueError(
            f"The archives in {source} must be rewritten into another folder"
        )
    filesystem, folder = _open_location(out_dir)
    filesystem.create_dir(folder)

    def normalize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for location in values(batch["path"]):
                if posixpath.dirname(location) != out_dir:
                    _normalize_archive(location, out_dir, level)
            yield batch

    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    paths = reader.load(source, pathGlobFilter="*.gz").select("path")
    paths.mapInArrow(normalize_partition, paths.schema).write.format("noop").mode(
        "append"
    ).save()
    return read_index(spark, out_dir)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sidecar indexes in ``folder`` using ``INDEX_SCHEMA``, one row per WARC record."""
    index = spark.read.schema(INDEX_SCHEMA).json(
        folder, mode="FAILFAST", pathGlobFilter=f"*{INDEX_SUFFIX}"
    )
    return index.withColumn(
        "archive", concat(lit(f"{qualify_path(spark, folder)}/"), "archive")
    )


def read_records(index: DataFrame) -> DataFrame:
    """Fetch the WARC records referenced by the rows of ``index``.

    Returns ``headers`` and ``http_headers``, both with lowercase keys, and the raw ``payload``.
    If a record contains no HTTP message, its entire content block is the payload.

    A task buffers a few megabytes of decompressed records at a time, or a single larger record,
    which must fit in a row. Index rows with a null archive, offset or length are dropped, and
    duplicate index rows produce duplicate records.
    """
    headers_type = pa.map_(pa.string(), pa.string())
    schema = pa.schema(
        {"headers": headers_type, "http_headers": headers_type, "payload": pa.binary()}
    )

    def fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = _read_gzip_members(
            entry for batch in batches for entry in batch.to_pylist()
        )
        records = (zlib.decompress(member, _GZIP_FORMAT) for member in members)
        for record_batch in batches_by_size(records, len, _BATCH_BYTES):
            yield pa.RecordBatch.from_pylist(
                list(map(_parse_record, record_batch)), schema
            )

    entries = index.select("archive", "offset", "length").dropna()
    return entries.mapInArrow(
        fetch_records,
        "headers map<string,string>, http_headers map<string,string>, payload binary",
    )


def _normalize_archive(location: str, out_dir: str, level: int) -> None:
    stem = posixpath.basename(location).split(".")[0]
    name = f"{stem}-{hashlib.sha256(location.encode()).hexdigest()[:16]}"
    filesystem, path = _open_location(location)
    with (
        filesystem.open_input_stream(path, compression=None) as compressed,
        gzip.open(compressed) as stream,
        _atomic_write(out_dir, name + INDEX_SUFFIX) as index,
        _atomic_write(out_dir, name + ARCHIVE_SUFFIX) as archive,
    ):
        offset = 0
        try:
            while raw_header := _read_header(stream):
                headers = _parse_header_fields(raw_header)
                length = _copy_record(
                    raw_header, int(headers["content-length"]), stream, archive, level
                )
                entry = {
                    "archive": name + ARCHIVE_SUFFIX,
                    "offset": offset,
                    "length": length,
                    "record_type": headers.get("warc-type"),
                    "record_id": headers.get("warc-record-id"),
                    "uri": headers.get("warc-target-uri"),
                }
                index.write(json.dumps(entry).encode() + b"\n")
                offset += length
        except (EOFError, KeyError, ValueError, gzip.BadGzipFile, zlib.error) as error:
            raise ValueError(
                f"{location} is not an intact WARC archive: {error!r}"
            ) from error


def _read_header(stream: BinaryIO) -> bytes:
    """Read the next record header, including its trailing blank line, or empty bytes at EOF."""
    while (line := stream.readline(_CHUNK_BYTES)).isspace():
        pass
    if line and not line.startswith(b"WARC/"):
        raise ValueError(f"A record starts with {line[:20]!r}")
    lines = [line]
    while line and lines[-1] not in (b"\r\n", b"\n"):
        lines.append(stream.readline())
        if not lines[-1]:
            raise EOFError("The archive ends inside a record's head")
    return b"".join(lines)


def _copy_record(
    raw_header: bytes, size: int, stream: BinaryIO, archive: BinaryIO, level: int
) -> int:
    """Write ``raw_header`` and the next ``size`` bytes as one gzip member and return its length."""
    compressor = zlib.compressobj(level, wbits=_GZIP_FORMAT)
    bytes_written = archive.write(compressor.compress(raw_header))
    while size > 0 and (chunk := stream.read(min(size, _CHUNK_BYTES))):
        bytes_written += archive.write(compressor.compress(chunk))
        size -= len(chunk)
    if size or stream.read(len(_RECORD_END)) != _RECORD_END:
        raise ValueError("A record does not end where its Content-Length says")
    return bytes_written + archive.write(
        compressor.compress(_RECORD_END) + compressor.flush()
    )


def _read_gzip_members(entries: Iterator[dict]) -> Iterator[bytes]:
    for location, archive_entries in groupby(
        entries, key=lambda entry: entry["archive"]
    ):
        filesystem, path = _open_location(location)
        with filesystem.open_input_file(path) as archive:
            for entry in archive_entries:
                yield archive.read_at(entry["length"], entry["offset"])


def _parse_record(record: bytes) -> dict:
    raw_header = _read_header(io.BytesIO(record))
    headers = _parse_header_fields(raw_header)
    raw_http_header = b""
    payload = record[len(raw_header) : -len(_RECORD_END)]
    if headers.get("content-type", "").startswith("application/http"):
        raw_http_header, _, payload = payload.partition(b"\r\n\r\n")
    return {
        "headers": headers,
        "http_headers": _parse_header_fields(raw_http_header),
        "payload": payload,
    }


def _parse_header_fields(raw_header: bytes) -> dict[str, str]:
    """Parse the ``name: value`` lines after the start line. Duplicate names keep the last value."""
    fields, name = {}, None
    for line in raw_header.decode(errors="replace").split("\n")[1:]:
        if name and line.startswith((" ", "\t")):
            fields[name] += " " + line.strip(" \t\r")
        elif ":" in line:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip(" \t\r")
    return fields


@contextmanager
def _atomic_write(out_dir: str, name: str) -> Iterator[BinaryIO]:
    """Write to a temporary file and rename it on success, so readers never see partial output."""
    filesystem, folder = _open_location(out_dir)
    temp_path = f"{folder}/_{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_CHUNK_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, f"{folder}/{name}")


def _open_location(location: str) -> tuple[fs.FileSystem, str]:
    scheme, _, path = location.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, '/:@')}"
    )
