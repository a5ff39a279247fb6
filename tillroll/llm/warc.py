"""Read and write web pages as dictionary-compressed WARC archives.

Spark finds pages with duplicate payloads, tasks train a dictionary per archive, and Spark's built-in writer
commits the files. Any file system is therefore supported, and task retries leave no duplicate output.
"""

import base64
import hashlib
import re
import uuid
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.batches import BATCH_BYTES, map_partitions, utf8
from tillroll.llm.steps import settle
from tillroll.llm.warc_format import (
    SKIPPABLE_MAGIC,
    compress_archive,
    format_record,
    parse_record,
    read_archive,
    skippable_header,
)
from tillroll.operators.joins import lookup_join
from tillroll.runtime.folders import HadoopDirectory

SUFFIX = ".warc.zst"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:invalid"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")
_RECORDS_SCHEMA = (
    "archive STRING, offset BIGINT, compressed_bytes BIGINT, record_id STRING, record_type STRING, "
    "refers_to_record STRING, page_id BIGINT, url STRING, payload BINARY"
)


def write_archives(
    pages: DataFrame,
    location: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    archive_bytes: int = 32 << 20,
    dictionary_bytes: int = 110 << 10,
    level: int = 6,
) -> None:
    """Write one record per page to archives in the new directory ``location``. The payload is the full ``html``.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the largest ``page_id``
    is written as a response and the others as revisit records that refer to it. An archive is closed once its
    records reach ``archive_bytes``. Records are timestamped with ``captured_at``, which defaults to now.

    A null ``html`` is treated as empty. Null ids sort first, and pages tied for the largest id are all responses.
    Duplicate rows produce duplicate records. Whitespace and control characters in a ``url`` are percent-encoded,
    and a null ``url`` round-trips as null. Other columns are ignored. Empty input produces an archive with no records.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def build_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        records = (
            _build_record(date, **page)
            for batch in batches
            for page in batch.to_pylist()
        )
        for group in _batch_by_size(records, len, archive_bytes):
            # The text writer appends a newline to each row, which becomes the content of a trailing skippable frame.
            yield [
                [
                    compress_archive(group, dictionary_bytes, level)
                    + skippable_header(SKIPPABLE_MAGIC, 1)
                ]
            ]

    archives_df = map_partitions(
        _join_originals(pages, min_revisit_bytes), "archive BINARY", build_archives
    )
    writer = archives_df.select(F.col("archive").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(location, compression="none", lineSep="\n")
    output_dir = HadoopDirectory(pages.sparkSession, location)
    for name in output_dir.names():
        (output_dir / name).rename_to(output_dir / (name.removesuffix(".txt") + SUFFIX))


def _join_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Join each page to the ``original`` that it duplicates, if any. The lookup side holds only duplicate digests."""
    pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("binary"),
        utf8("html").alias("payload"),
    )
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    is_large = F.length("payload") >= min_revisit_bytes
    latest_page = F.max(F.struct("page_id", "url")).alias("original")
    groups_df = (
        pages.filter(is_large)
        .groupBy(F.col("digest").alias("group"))
        .agg(latest_page, F.count("*").alias("copies"))
    )
    originals_df = settle(groups_df.filter("copies > 1").drop("copies"))
    # Small pages, such as empty ones, never match. Give each its own join key to avoid skew.
    join_key = F.when(is_large, F.col("digest")).otherwise(
        F.xxhash64("page_id", "url").cast("string")
    )
    joined_df = lookup_join(
        pages.withColumn("group", join_key), originals_df, ["group"]
    ).drop("group")
    is_original = F.col("original.page_id").eqNullSafe(F.col("page_id"))
    return joined_df.withColumn("original", F.when(~is_original, F.col("original")))


def _build_record(
    date: str,
    page_id: int | None,
    url: bytes | None,
    payload: bytes,
    digest: str,
    original: dict | None,
) -> bytes:
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(digest, page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(url),
        "WARC-Payload-Digest": _payload_digest(payload),
        "Page-ID": page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(digest, **original),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return format_record(headers, http_header.encode() + (b"" if original else payload))


def _record_id(digest: str, page_id: int | None, url: bytes | None) -> str:
    """Derive a deterministic record ID from the page, so a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{_encode_target_uri(url)} {page_id} {digest}').urn}>"


def _encode_target_uri(url: bytes | None) -> str:
    if url is None:
        return _PLACEHOLDER_URL
    return _UNSAFE_IN_HEADER.sub(
        lambda match: quote(match[0]), url.decode(errors="replace")
    )


def _payload_digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def read_archives(spark: SparkSession, location: str) -> DataFrame:
    """Read the response and revisit records from the archives in ``location``. Each archive is read by one task.

    Each row has ``archive``, ``offset``, ``compressed_bytes``, ``record_id``, ``record_type``, ``page_id`` and
    ``url``, plus either ``payload`` or ``refers_to_record``, the ID of the record that holds the payload.
    A corrupt archive fails the job.
    """
    files_df = spark.read.load(
        HadoopDirectory(spark, location).require().uri,
        "binaryFile",
        pathGlobFilter=f"*{SUFFIX}",
    )

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        rows = (
            row
            for batch in batches
            for file in batch.to_pylist()
            for row in _parse_archive_rows(**file)
        )
        for group in _batch_by_size(
            rows, lambda row: len(row[-1] or b"") + row[2], BATCH_BYTES
        ):
            yield list(zip(*group, strict=True))

    return map_partitions(
        files_df.select("path", "content"), _RECORDS_SCHEMA, parse_archives
    )


def _parse_archive_rows(path: str, content: bytes) -> Iterator[tuple]:
    for offset, size, record in read_archive(content):
        headers, block = parse_record(record)
        record_type = headers["warc-type"]
        url = headers.get("warc-target-uri")
        if record_type in ("response", "revisit"):
            page_id = int(headers["page-id"]) if "page-id" in headers else None
            payload = (
                block.partition(b"\r\n\r\n")[2] if record_type == "response" else None
            )
            metadata = (
                headers["warc-record-id"],
                record_type,
                headers.get("warc-refers-to"),
            )
            yield path, offset, size, *metadata, page_id, (
                None if url == _PLACEHOLDER_URL else url
            ), payload


def index_records(records: DataFrame) -> DataFrame:
    """Replace ``payload`` in the output of ``read_archives`` with ``payload_bytes`` and a hex SHA-1 ``payload_digest``.

    A revisit takes both from the response it references, whose ``page_id`` becomes its ``refers_to``. If that
    response is missing from ``records``, all three are null.
    """
    payload_columns = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha1("payload"),
    }
    index_df = settle(records.withColumns(payload_columns).drop("payload"))
    responses_df = index_df.filter("record_type = 'response'")
    originals_df = responses_df.select(
        F.col("record_id").alias("refers_to_record"),
        F.col("page_id").alias("refers_to"),
        *payload_columns,
    ).dropDuplicates(["refers_to_record"])
    revisits_df = lookup_join(
        index_df.filter("record_type = 'revisit'").drop(*payload_columns),
        originals_df,
        ["refers_to_record"],
    )
    return responses_df.unionByName(revisits_df, allowMissingColumns=True)


def _batch_by_size(
    items: Iterator, size_of: Callable[..., int], limit: int
) -> Iterator[list]:
    """Group items into batches, yielding each batch as soon as its total size reaches ``limit``."""
    batch, size = [], 0
    for item in items:
        batch.append(item)
        size += size_of(item)
        if size >= limit:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
