"""Recompress single-stream gzip WARC files for random access by record.

A single gzip stream is not splittable, so one task must read it sequentially. The normaliser
decompresses it once, writes each record as a separate gzip member, and stores the offsets in a
sidecar index. The result is a standard ``.warc.gz`` with the same records, readable in parallel.
"""

from __future__ import annotations

import gzip
import json
import re
import zlib
from collections.abc import Iterator
from io import BufferedReader, BytesIO
from typing import BinaryIO, NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from sheetmart.execution import flat_map, materialize, spread
from sheetmart.llm.arrays import slice_by_weight
from sheetmart.llm.tasks import (
    SLICE_BYTES,
    Columns,
    map_partitions,
    settle,
    iter_sorted_groups,
)
from sheetmart.sources.filesystem import FileSystem
from sheetmart.sources.task_files import new_file, open_file

INDEX_SUFFIX = ".index.jsonl"

_INDEX_SCHEMA = (
    "archive string, offset bigint, length bigint, record_type string, record_id string, "
    "target_uri string, error string"
)
_RECORD_SCHEMA = "archive string, offset bigint, fields map<string, string>, http_headers string, payload binary"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WINDOW = 31
_CHUNK_BYTES, _MAX_HEADER_BYTES = 2**20, 2**26
_MAX_TASKS = 100_000
_RECORD_BYTES_PER_INDEX_BYTE = 100


class _IndexEntry(NamedTuple):
    archive: str | None
    offset: int | None = None
    length: int | None = None
    record_type: str | None = None
    record_id: str | None = None
    target_uri: str | None = None
    error: str | None = None


class _MalformedWarcError(Exception):
    """Raised when the decompressed data is not a valid sequence of WARC records."""


def normalise_archives(
    archives: DataFrame, output_dir: str, level: int = 6
) -> DataFrame:
    """Rewrite the WARC file at each ``path`` into the new directory ``output_dir`` and index it.

    Returns one row per record: the source ``path``, the new ``archive``, the gzip member's
    ``offset`` and ``length``, ``record_type``, ``record_id`` and ``target_uri``. Each archive's
    index is also written to a JSON Lines sidecar. A task streams one file and buffers one
    compressed record at a time. Writes are atomic and names deterministic, so retries are safe.

    Inputs may be single-stream gzip, multi-member gzip or uncompressed. For a corrupt file, the
    records before the corruption are kept and an ``error`` row is added. A missing file also yields
    an ``error`` row. An empty file or DataFrame yields no rows. Null paths, duplicate paths and
    other columns are ignored.
    """
    output_dir = FileSystem(archives.sparkSession, output_dir).make_empty_folder(
        output_dir
    )
    paths = settle(archives.select("path").dropna().distinct())
    repartitioned = paths.repartition(min(max(paths.count(), 1), _MAX_TASKS))
    sources = repartitioned.withColumn("source", col("path"))
    index = flat_map(
        sources,
        "source",
        lambda path: _normalise_archive(path, output_dir, level),
        _INDEX_SCHEMA,
    )
    return materialize(index)


def read_index(spark: SparkSession, directory: str) -> DataFrame:
    """Read the sidecar indexes in a directory of normalised archives."""
    reader = spark.read.schema(_INDEX_SCHEMA).option(
        "pathGlobFilter", f"*{INDEX_SUFFIX}"
    )
    prefix = lit(f"{FileSystem(spark, directory).absolute(directory)}/")
    return reader.json(directory).withColumn("archive", concat(prefix, "archive"))


def read_records(index: DataFrame) -> DataFrame:
    """Read only the records referenced by ``index``.

    Returns ``archive``, ``offset``, the WARC ``fields`` keyed by lowercase name, the
    ``http_headers`` if the record contains an HTTP message, and the ``payload`` that follows.
    """
    members = index.select("archive", "offset", "length").dropna()
    members = spread(members, _RECORD_BYTES_PER_INDEX_BYTE)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for archive, archive_batches in iter_sorted_groups(batches, "archive"):
            with open_file(archive) as file:
                for batch in archive_batches:
                    for span in slice_by_weight(
                        batch["length"].to_numpy(), SLICE_BYTES
                    ):
                        yield _fetch_members(file, batch[span])

    return map_partitions(
        members.sortWithinPartitions("archive", "offset"),
        read_partition,
        _RECORD_SCHEMA,
    )


def _normalise_archive(
    source_path: str, output_dir: str, level: int
) -> Iterator[_IndexEntry]:
    # Hash the path to avoid collisions between files with the same name in different directories.
    stem = source_path.rpartition("/")[2].removesuffix(".gz").removesuffix(".warc")
    name = f"{xxhash.xxh3_64_hexdigest(source_path.encode())}-{stem}.warc.gz"
    try:
        file = open_file(source_path)
    except FileNotFoundError:
        yield _IndexEntry(None, error="the file is missing")
        return
    archive = f"{output_dir}/{name}"
    with file, new_file(archive + INDEX_SUFFIX) as sidecar, new_file(archive) as output:
        for entry in _rewrite_records(_open_decompressed(file), output, name, level):
            sidecar.write(json.dumps(entry._asdict()).encode() + b"\n")
            yield entry._replace(archive=archive)


def _open_decompressed(file: pa.NativeFile) -> BinaryIO:
    is_gzip = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    file.seek(0)
    return gzip.GzipFile(fileobj=file, mode="rb") if is_gzip else BufferedReader(file)


def _rewrite_records(
    stream: BinaryIO, output: pa.NativeFile, name: str, level: int
) -> Iterator[_IndexEntry]:
    offset = 0
    try:
        while header := _read_header(stream):
            fields = _parse_fields(header)
            member = _deflate_record(header, stream, _block_length(fields), level)
            output.write(member)
            metadata = map(
                fields.get, ("warc-type", "warc-record-id", "warc-target-uri")
            )
            yield _IndexEntry(name, offset, len(member), *metadata)
            offset += len(member)
    except (_MalformedWarcError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
        yield _IndexEntry(name, error=str(exc))


def _read_header(stream: BinaryIO) -> bytes:
    """Read the next record header, including its closing blank line. Return empty bytes at EOF."""
    header = bytearray()
    while line := stream.readline(_MAX_HEADER_BYTES - len(header)):
        is_blank = not line.strip(b"\r\n")
        if not header and not is_blank and not line.startswith(b"WARC/"):
            raise _MalformedWarcError("a record doesn't start with a WARC version")
        if header or not is_blank:
            header += line
        if header and is_blank:
            return bytes(header)
    if header:
        raise _MalformedWarcError("a header doesn't end")
    return b""


def _parse_fields(header: bytes) -> dict[str, str]:
    unfolded = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace"))
    lines = (line.partition(":") for line in unfolded.split("\n"))
    return {name.lower(): value.strip(" \t\r") for name, colon, value in lines if colon}


def _block_length(fields: dict[str, str]) -> int:
    if not re.fullmatch("[0-9]{1,18}", length := fields.get("content-length", "")):
        raise _MalformedWarcError("a record has no valid Content-Length")
    return int(length)


def _deflate_record(
    header: bytes, stream: BinaryIO, remaining_bytes: int, level: int
) -> bytes:
    compressor = zlib.compressobj(level, wbits=_GZIP_WINDOW)
    parts = [compressor.compress(header)]
    while remaining_bytes:
        if not (chunk := stream.read(min(remaining_bytes, _CHUNK_BYTES))):
            raise _MalformedWarcError("a record is cut off")
        parts.append(compressor.compress(chunk))
        remaining_bytes -= len(chunk)
    return b"".join([*parts, compressor.compress(_BLANK_LINE), compressor.flush()])


def _fetch_members(file: pa.NativeFile, batch: pa.RecordBatch) -> Columns:
    members = map(
        file.read_at, batch["length"].to_pylist(), batch["offset"].to_pylist()
    )
    records = (
        _parse_record(zlib.decompress(member, _GZIP_WINDOW)) for member in members
    )
    parsed = dict(zip(("fields", "http_headers", "payload"), zip(*records)))
    return {"archive": batch["archive"], "offset": batch["offset"], **parsed}


def _parse_record(record: bytes) -> tuple[dict[str, str], str | None, bytes]:
    stream = BytesIO(record)
    fields = _parse_fields(_read_header(stream))
    block = stream.read(_block_length(fields))
    if not fields.get("content-type", "").startswith("application/http"):
        return fields, None, block
    http_headers, *payload = re.split(rb"\r?\n\r?\n", block, maxsplit=1)
    return fields, http_headers.decode("latin-1"), b"".join(payload)
