"""Read and write WARC web archives as DataFrames of record chunks.

A payload of any size is represented as a sequence of rows keyed by record id and chunk number. On
read, each row carries the payload's running length and SHA-1, so a record's last chunk describes
the whole payload and no reassembly is needed. Tasks stream the files through ``pyarrow.fs``.
"""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, count, expr, length, lit, when
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerflow.llm import warc_files
from ledgerflow.llm.runtime import prepare_workers, store
from ledgerflow.operators.joins import salted_join, union_all
from ledgerflow.operators.skew import HotKeys
from ledgerflow.sources.locations import Location

CHUNK_BYTES = 2**20

# The WARC 1.1 profile for a revisit record with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new or empty folder.

    Returns each file's ``path`` and ``n_records``. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the highest id is written as a response and the rest as revisits.

    Null html is written as an empty payload, and large payloads are streamed in chunks. A null url
    is written as ``about:blank``, and line breaks in urls are percent-encoded. Null ids rank
    lowest, and ties are broken by record id. The record id is derived from the row, so duplicate
    rows produce identical records. Empty input produces no records, and other columns are ignored.
    """
    prepare_workers(pages.sparkSession)
    target = Location.of(pages.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    target.make_folder()

    captures = _prepare_captures(pages)
    capture_metadata = store(captures.drop("payload"))
    originals = store(
        capture_metadata.where(col("n_bytes") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            expr("max(struct(page_id, record_id, url)) AS original"),
            count("*").alias("n"),
        )
        .where("n > 1")
        .drop("n")
    )
    hot_keys = HotKeys(capture_metadata, ["content"])
    records = salted_join(captures, originals, ["content"], "left", hot_keys)
    write_partition = partial(warc_files.write_file, folder=target.uri)
    chunks = _split_into_chunks(records, captured_at, chunk_bytes)
    return store(
        chunks.mapInArrow(write_partition, from_arrow_schema(warc_files.FILE_SCHEMA))
    )


def read_chunks(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the payload chunks of all plain or gzipped archives in a folder, one task per file.

    Each row has ``path``, ``record_id``, a zero-based ``chunk_no``, ``is_last``, ``chunk``,
    ``bytes_so_far`` and ``digest_so_far``. A record's last row also has its ``headers``. As in
    Spark, file names starting with a dot or underscore are skipped. A corrupt file fails the read.
    """
    prepare_workers(spark)
    source = Location.of(spark, folder)
    if not source.exists():
        raise FileNotFoundError(f"there is no folder {folder}")
    paths = [
        (source / name).uri
        for name in source.names()
        if not name.startswith((".", "_"))
    ]
    files = pa.table(
        {"task": pa.array(range(len(paths)), "int32"), "path": pa.array(paths, "str")}
    )
    read_partition = partial(warc_files.read_files, chunk_bytes=chunk_bytes)
    return (
        spark.createDataFrame(files)
        .repartitionById(max(len(paths), 1), "task")
        .select("path")
        .mapInArrow(read_partition, from_arrow_schema(warc_files.CHUNK_SCHEMA))
    )


def list_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record in the output of :func:`read_chunks`, with revisits resolved.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to``, ``url`` and ``record_id``. A revisit takes its payload size and digest from the
    original record and has that record's page id in ``refers_to``; all three are null if the
    original is missing from the archives.
    """
    records = store(
        chunks.where("is_last").selectExpr(
            "try_cast(headers['page-id'] AS long) AS page_id",
            "bytes_so_far AS payload_bytes",
            "digest_so_far AS payload_digest",
            "headers['warc-type'] AS record_type",
            "bigint(NULL) AS refers_to",
            "headers['warc-target-uri'] AS url",
            "record_id",
            "headers['warc-refers-to'] AS original_id",
        )
    )
    is_revisit = expr("record_type <=> 'revisit'")
    originals = (
        records.where(~is_revisit)
        .groupBy(col("record_id").alias("original_id"))
        .agg(
            expr(
                "max(struct(page_id AS refers_to, payload_bytes, payload_digest)) AS payload"
            )
        )
        .select("original_id", "payload.*")
    )
    revisits = records.where(is_revisit).drop(
        "refers_to", "payload_bytes", "payload_digest"
    )
    resolved = salted_join(revisits, originals, ["original_id"], "left")
    return union_all([records.where(~is_revisit), resolved]).drop("original_id")


def _prepare_captures(pages: DataFrame) -> DataFrame:
    """Normalise pages and add the payload size, a content hash and a name-based UUID.

    The content hash is SHA-256 because SHA-1 is vulnerable to collision attacks.
    """
    uuid_hash_sql = "md5(concat_ws(' ', page_id, url, hex(content)))"
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return (
        pages.selectExpr(
            "page_id",
            r"replace(replace(coalesce(url, 'about:blank'), '\r', '%0D'), '\n', '%0A') AS url",
            "binary(coalesce(html, '')) AS payload",
        )
        .selectExpr(
            "*", "length(payload) AS n_bytes", "unhex(sha2(payload, 256)) AS content"
        )
        .selectExpr(
            "*",
            f"regexp_replace({uuid_hash_sql}, '{uuid_pattern}', '<urn:uuid:$1-$2-3$3-8$4-$5>') AS record_id",
        )
    )


def _split_into_chunks(
    records: DataFrame, captured_at: datetime, chunk_bytes: int
) -> DataFrame:
    """Explode each record into ordered chunks. The first carries the headers and payload digest."""
    is_revisit = expr("coalesce(original.record_id != record_id, false)")
    http_header = concat(
        lit(
            "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
        ),
        col("n_bytes").cast("string"),
        lit("\r\n\r\n"),
    )
    stored_bytes = when(is_revisit, 0).otherwise(col("n_bytes")).cast("long")
    warc_headers: dict[str, Column] = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": col("url"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, col("original.record_id")),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("original.url")),
        "Page-ID": col("page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_header) + stored_bytes,
    }
    header_lines = (
        concat(lit(f"{name}: "), value.cast("string"))
        for name, value in warc_headers.items()
    )
    return (
        records.select(
            concat_ws("\r\n", *header_lines).alias("fields"),
            http_header.alias("http_head"),
            stored_bytes.alias("size"),
            "payload",
        )
        .selectExpr(
            "*", f"explode(sequence(0L, greatest(size - 1, 0), {chunk_bytes})) AS start"
        )
        .selectExpr(
            "IF(start = 0, fields, NULL) AS fields",
            "IF(start = 0, unhex(sha1(payload)), NULL) AS digest",
            "IF(start = 0, http_head, NULL) AS http_head",
            f"start + {chunk_bytes} >= size AS is_last",
            f"substring(payload, start + 1, least({chunk_bytes}, size - start)) AS chunk",
        )
    )
