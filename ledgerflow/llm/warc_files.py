"""Streaming WARC 1.1 reader and writer. Both work on chunks instead of buffering whole records."""

from __future__ import annotations

import gzip
import hashlib
import io
import zlib
from base64 import b32decode, b32encode
from collections.abc import Iterable, Iterator
from itertools import chain, count
from typing import BinaryIO
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext

from ledgerflow.llm.arrays import to_record_batch, iter_tuples

FILE_SCHEMA = pa.schema({"path": pa.string(), "n_records": pa.int64()})
CHUNK_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "record_id": pa.string(),
        "chunk_no": pa.int64(),
        "is_last": pa.bool_(),
        "chunk": pa.binary(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
    }
)

_RECORD_END = b"\r\n\r\n"
_GZIP_LEVEL = 3
_GZIP_FRAMING = 31
_GZIP_MAGIC = b"\x1f\x8b"
_MAX_HEADER_BYTES = 2**24
_BATCH_BYTES, _BATCH_ROWS = 4 * 2**20, 2_000


class CorruptArchiveError(ValueError):
    """Raised when a file is truncated, is not valid WARC, or has a payload digest mismatch."""


def write_file(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Write one partition's chunks to a single file, with one gzip member per record.

    The file is written to a temporary path and renamed on completion, so a retried task replaces
    it in full. An empty partition writes an empty file, overwriting any earlier attempt's output.
    """
    file_system, base_path = _resolve_filesystem(folder)
    file_name = f"pages-{TaskContext.get().partitionId():06}.warc.gz"
    n_records = 0
    temp_path = f"{base_path}/_{file_name}.{uuid4().hex}"
    with file_system.open_output_stream(temp_path, None, buffer_size=2**20) as file:
        for fields, digest, http_header, is_last, chunk in iter_tuples(batches):
            if fields is not None:
                compressor = zlib.compressobj(_GZIP_LEVEL, wbits=_GZIP_FRAMING)
                digest_header = (
                    f"WARC-Payload-Digest: sha1:{b32encode(digest).decode()}"
                )
                header_block = "\r\n".join(
                    ["WARC/1.1", fields, digest_header, "", http_header]
                )
                file.write(compressor.compress(header_block.encode()))
            file.write(compressor.compress(chunk))
            if is_last:
                file.write(compressor.compress(_RECORD_END) + compressor.flush())
                n_records += 1
    file_system.move(temp_path, f"{base_path}/{file_name}")
    yield to_record_batch([(f"{folder}/{file_name}", n_records)], FILE_SCHEMA)


def read_files(
    paths: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the chunks of plain or gzipped WARC files in batches of bounded size."""
    rows, buffered_bytes = [], 0
    for row in chain.from_iterable(
        _read_file_chunks(path, chunk_bytes) for (path,) in iter_tuples(paths)
    ):
        rows.append(row)
        buffered_bytes += len(row["chunk"])
        if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(rows, CHUNK_SCHEMA)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, CHUNK_SCHEMA)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _read_file_chunks(path: str, chunk_bytes: int) -> Iterator[dict]:
    file_system, fs_path = _resolve_filesystem(path)
    with io.BufferedReader(file_system.open_input_stream(fs_path, None), 2**20) as file:
        stream = (
            gzip.GzipFile(fileobj=file) if file.peek(2)[:2] == _GZIP_MAGIC else file
        )
        try:
            while version_line := stream.readline(_MAX_HEADER_BYTES):
                if version_line.startswith(b"WARC/"):
                    yield from _read_record_chunks(stream, path, chunk_bytes)
                elif version_line.strip():
                    raise ValueError(f"a record begins with {version_line[:20]!r}")
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise CorruptArchiveError(f"{path}: {error}") from error


def _read_record_chunks(
    stream: BinaryIO, path: str, chunk_bytes: int
) -> Iterator[dict]:
    """Yield the chunks of one record's payload. An empty payload yields one empty chunk."""
    headers, _ = _read_header_fields(stream, _MAX_HEADER_BYTES)
    record_id = headers.get("warc-record-id")
    remaining = int(headers.get("content-length", -1))
    if remaining < 0:
        raise ValueError(f"record {record_id} has no length")
    if headers.get("content-type", "").startswith("application/http"):
        remaining -= _read_header_fields(stream, min(remaining, _MAX_HEADER_BYTES))[1]
    digest = hashlib.sha1(usedforsecurity=False)
    bytes_read = 0
    for chunk_no in count():
        chunk = stream.read(read_size := min(chunk_bytes, remaining))
        if len(chunk) < read_size:
            raise ValueError(f"record {record_id} is cut off")
        digest.update(chunk)
        bytes_read = bytes_read + read_size
        remaining = remaining - read_size
        if not remaining and _parse_payload_digest(headers) not in (
            None,
            digest.digest(),
        ):
            raise ValueError(
                f"the payload of record {record_id} does not match its digest"
            )
        yield {
            "path": path,
            "record_id": record_id,
            "chunk_no": chunk_no,
            "is_last": not remaining,
            "chunk": chunk,
            "bytes_so_far": bytes_read,
            "digest_so_far": digest.hexdigest(),
            "headers": None if remaining else headers,
        }
        if not remaining:
            return


def _read_header_fields(stream: BinaryIO, max_bytes: int) -> tuple[dict[str, str], int]:
    """Parse headers up to a blank line. Return them by lower-case name, with the bytes consumed."""
    fields, name, bytes_read = {}, "", 0
    while True:
        line = stream.readline(max_bytes - bytes_read)
        bytes_read += len(line)
        text = line.decode(errors="replace").rstrip("\r\n")
        if not text:
            return fields, bytes_read
        if text[0] in " \t" and fields:
            fields[name] += f" {text.strip()}"
        else:
            name, _, value = text.partition(":")
            fields[name := name.lower()] = value.strip(" \t")


def _parse_payload_digest(headers: dict[str, str]) -> bytes | None:
    """Return the declared payload SHA-1, or None if absent or the record lacks the full payload."""
    algorithm, _, value = headers.get("warc-payload-digest", "").partition(":")
    is_partial = headers.keys() & {"warc-truncated", "warc-segment-number"}
    if (
        algorithm.lower() != "sha1"
        or is_partial
        or headers.get("warc-type") == "revisit"
    ):
        return None
    return bytes.fromhex(value) if len(value) == 40 else b32decode(value, casefold=True)
