"""Tests that WARC archives round-trip exactly and follow the Zstandard layout that other tools expect."""

import hashlib
import io
import struct
from datetime import UTC, datetime

import pytest
import zstandard

from tests.comparing import collect_sorted_rows
from tests.llm.building import generate_text, add_conflicting_columns
from tillroll.llm.warc import index_records, read_archives, write_archives
from tillroll.llm.warc_format import compress_archive, format_record, read_archive
from tillroll.runtime.frames import create_arrow_dataframe


def pages(spark, rows):
    return create_arrow_dataframe(
        spark, rows, "page_id BIGINT, url STRING, html STRING"
    )


def test_revisit_records_and_edge_case_pages_round_trip(spark, tmp_path, spread_out):
    html_at_threshold = "é" * 500
    html_below_threshold = "x" * 999
    null_id_html = "n" * 2_000
    cases = [
        ((1, "http://a/", html_at_threshold), "revisit", 30),
        ((None, "http://b/", html_at_threshold), "revisit", 30),
        ((30, "http://c/", html_at_threshold), "response", None),
        ((30, "http://c/", html_at_threshold), "response", None),
        ((4, "http://d/", html_below_threshold), "response", None),
        ((5, "http://e/", html_below_threshold), "response", None),
        ((6, None, None), "response", None),
        ((7, "http://ü/", ""), "response", None),
        (
            (8, "http://f/", "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\0"),
            "response",
            None,
        ),
        ((9, "http://g/", generate_text("long", 600_000)), "response", None),
        ((None, "http://h/", null_id_html), "response", None),
        ((None, "http://i/", null_id_html), "response", None),
    ]
    archive_dir = str(tmp_path / "archives")
    write_archives(
        add_conflicting_columns(
            pages(spark, [case[0] for case in cases]), "payload", "digest"
        ),
        archive_dir,
    )
    records_df = read_archives(spark, archive_dir)
    columns = (
        "page_id",
        "url",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    index_df = index_records(records_df).select(*columns)
    expected = [
        (
            page_id,
            url,
            len(payload := (html or "").encode()),
            hashlib.sha1(payload).hexdigest(),
            record_type,
            refers_to,
        )
        for (page_id, url, html), record_type, refers_to in cases
    ]
    assert sorted(map(tuple, index_df.collect()), key=str) == sorted(expected, key=str)
    assert collect_sorted_rows(
        records_df.filter("record_type = 'revisit'"), "payload"
    ) == [(None,), (None,)]


def test_archives_start_with_dictionary_and_records_decompress_independently(
    spark, tmp_path
):
    template = f"<html><head>{generate_text('head', 150)}</head><p>{{}}</p>{generate_text('foot', 100)}</html>"
    rows = [
        (
            page_id,
            f"http://shop/a b\r\n{page_id}",
            template.format(generate_text(page_id, 20)),
        )
        for page_id in range(600)
    ]
    captured_at = datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)
    archive_dir = str(tmp_path / "archives")
    write_archives(
        pages(spark, rows).coalesce(1),
        archive_dir,
        captured_at=captured_at,
        archive_bytes=600_000,
    )
    index_entries = collect_sorted_rows(
        read_archives(spark, archive_dir),
        "archive",
        "offset",
        "compressed_bytes",
        "page_id",
    )
    files = sorted((tmp_path / "archives").glob("*.warc.zst"))
    assert len(files) == 2 and sorted(entry[3] for entry in index_entries) == list(
        range(600)
    )

    for file in files:
        archive = file.read_bytes()
        magic, size = struct.unpack_from("<II", archive)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(archive[8 : 8 + size])
        )
        assert magic == 0x184D2A5D and dictionary.dict_id()
        decompressor = zstandard.ZstdDecompressor(dictionary)
        file_entries = [
            entry[1:] for entry in index_entries if entry[0].endswith(file.name)
        ]
        records = [
            decompressor.decompress(archive[offset : offset + length])
            for offset, length, _ in file_entries
        ]
        assert decompressor.stream_reader(
            io.BytesIO(archive), read_across_frames=True
        ).read() == b"".join(records)
        assert (
            len(archive)
            < sum(len(zstandard.compress(record, 6)) for record in records) / 2
        )
        for record, (_, _, page_id) in zip(records, file_entries, strict=True):
            assert record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
            assert (
                f"Date: 2024-05-06T07:08:09Z\r\nWARC-Target-URI: http://shop/a%20b%0D%0A{page_id}".encode()
                in record
            )
            assert record.endswith(f"\r\n\r\n{rows[page_id][2]}\r\n\r\n".encode())


def test_rejects_truncated_or_corrupted_archive():
    # The archive is deliberately truncated or corrupted in each case below.
    archive = compress_archive(
        [format_record({"WARC-Type": "resource"}, generate_text(0, 500).encode())],
        4096,
        3,
    )
    for corrupted in (
        archive[:-9],
        archive[:-9] + bytes([archive[-9] ^ 1]) + archive[-8:],
        archive[:20],
    ):
        with pytest.raises((ValueError, zstandard.ZstdError)):
            list(read_archive(corrupted))


def test_handles_empty_input(spark, tmp_path):
    write_archives(pages(spark, []), str(tmp_path / "archives"))
    assert (
        index_records(read_archives(spark, str(tmp_path / "archives"))).collect() == []
    )
