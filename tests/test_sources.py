"""Tests for the Excel, CSV and Parquet readers. The corrupt files and malformed records are synthetic."""

import csv
import io
import random
from datetime import datetime

import pytest

from tests.building import RawCell, lines, workbook
from tests.comparing import collect_sorted_rows
from tillroll.plans.profiling import validate_columns
from tillroll.runtime.frames import create_arrow_dataframe
from tillroll.sources import exports
from tillroll.sources.lines import LINE_COLUMNS, SOURCE_HEADERS, union_inputs
from tillroll.sources.parquet import read_parquet_lines
from tillroll.sources.workbooks import validate_workbooks, read_workbooks
from tillroll.warehouse import intake
from tillroll.warehouse.schema import MALFORMED_RECORDS

CELLS = [100, "007", " Mug & Co ", 2, 45292.5, 1.5, 17, "Norland"]
LINE = ("100", "007", " Mug & Co ", 2, datetime(2024, 1, 1, 12), 1.5, "17", "Norland")
HEADER = ",".join(SOURCE_HEADERS)


def write_input_folder(tmp_path, files: dict[str, bytes | str]) -> str:
    folder = tmp_path / "input"
    folder.mkdir()
    for name, content in files.items():
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


@pytest.mark.parametrize(
    "read", [read_workbooks, exports.read_exports, read_parquet_lines]
)
def test_missing_input_raises_file_not_found(spark, tmp_path, read):
    with pytest.raises(FileNotFoundError):
        read(spark, str(tmp_path / "absent"))


def test_sheets_are_aligned_by_header_and_numbered_in_tab_order(spark, tmp_path):
    reordered_sheet = [
        ["Notes", *reversed(SOURCE_HEADERS), "Price"],
        ["x", *reversed(CELLS), 99],
    ]
    workbook_bytes = workbook(
        [SOURCE_HEADERS, CELLS, [], CELLS],
        [],
        reordered_sheet,
        [SOURCE_HEADERS[:2], CELLS],
        [[], SOURCE_HEADERS, CELLS],
    )
    result = read_workbooks(
        spark, write_input_folder(tmp_path, {"a b+é%41.xlsx": workbook_bytes})
    )
    file_statuses = collect_sorted_rows(
        result.files, "file_name", "status", "missing_titles", "sheet_count"
    )
    assert file_statuses == [("a b+é%41.xlsx", "passed", "", 5)]
    assert collect_sorted_rows(result.lines, "sheet_no", "row_no", *LINE_COLUMNS) == [
        (1, 2, *LINE),
        (1, 4, *LINE),
        (3, 2, *LINE),
        (4, 2, "100", "007", *[None] * 6),
    ]


def test_cells_are_converted_to_column_types(spark, tmp_path):
    rich_text_cell = RawCell(
        't="inlineStr"><is><r><t>Bold</t></r><r><t> mug</t></r><rPh><t>hint</t></rPh></is>'
    )
    cases = [
        ("invoice_no", RawCell("><v>536365.0</v>"), "536365"),
        ("invoice_no", RawCell("><v>1.2E+20</v>"), "120000000000000000000"),
        ("customer_id", 12345678901234567891, "12345678901234567891"),
        ("stock_code", 1.5, "1.5"),
        ("stock_code", "N/A", None),
        ("stock_code", "NA ", "NA "),
        ("stock_code", "", None),
        ("description", rich_text_cell, "Bold mug"),
        (
            "description",
            RawCell('t="str"><f>A1</f><v>From formula</v>'),
            "From formula",
        ),
        ("description", 7, None),
        ("country", RawCell('t="e"><v>#N/A</v>'), None),
        ("quantity", RawCell("><v>-3.0</v>"), -3),
        ("quantity", RawCell('t="b"><v>1</v>'), None),
        ("quantity", 2.5, None),
        ("quantity", 2**31, None),
        ("quantity", "2", None),
        ("unit_price", "1.5", None),
        ("unit_price", RawCell('s="1">'), None),
        ("invoice_date", 45292.999999, datetime(2024, 1, 2)),
        ("invoice_date", 1e300, None),
        ("invoice_date", "2024-01-01", None),
    ]
    rows = [
        list((dict(zip(LINE_COLUMNS, CELLS, strict=True)) | {column: cell}).values())
        for column, cell, _ in cases
    ]
    all_null_row = ["NA", None, 7]
    result = read_workbooks(
        spark,
        write_input_folder(
            tmp_path, {"a.xlsx": workbook([SOURCE_HEADERS, *rows, all_null_row])}
        ),
    )
    actual = result.lines.orderBy("row_no").collect()
    assert [row[column] for row, (column, _, _) in zip(actual, cases, strict=True)] == [
        value for _, _, value in cases
    ]


def test_supports_1904_date_system(spark, tmp_path):
    workbook_bytes = workbook(
        [["InvoiceDate"], [1.5]], settings='<workbookPr date1904="1"/>'
    )
    result = read_workbooks(
        spark, write_input_folder(tmp_path, {"a.xlsx": workbook_bytes})
    )
    assert collect_sorted_rows(result.lines, "invoice_date") == [
        (datetime(1904, 1, 2, 12),)
    ]


def test_invalid_workbooks_are_reported_and_excluded_from_raw_lines(
    spark, tmp_path, caplog
):
    valid_workbook = workbook(
        [SOURCE_HEADERS[:4], CELLS[:4]], [SOURCE_HEADERS[4:], CELLS[4:]]
    )
    files = {
        "cut.xlsx": valid_workbook[:-40],
        "good.xlsx": valid_workbook,
        "open_ended.xlsx": workbook([SOURCE_HEADERS, *[CELLS] * 10_500], sheet_end=""),
        "renamed.xlsx": workbook(
            [["invoice", *SOURCE_HEADERS[1:-1], "Country "], CELLS]
        ),
        "text.xlsx": b"no workbook",
        "zero.xlsx": b"",
    }
    result = read_workbooks(spark, write_input_folder(tmp_path, files))
    assert collect_sorted_rows(
        result.files, "file_name", "status", "missing_titles", "sheet_count"
    ) == [
        ("cut.xlsx", "unreadable", None, None),
        ("good.xlsx", "passed", "", 2),
        ("open_ended.xlsx", "unreadable", None, None),
        ("renamed.xlsx", "missing_columns", "Country,Invoice", 1),
        ("text.xlsx", "unreadable", None, None),
        ("zero.xlsx", "unreadable", None, None),
    ]
    assert collect_sorted_rows(result.lines, "file_name") == [
        ("good.xlsx",),
        ("good.xlsx",),
        ("renamed.xlsx",),
    ]
    assert collect_sorted_rows(
        result.raw_lines(), "src_pos", "file_name", "sheet_no"
    ) == [(1, "good.xlsx", 1), (2, "good.xlsx", 2)]
    assert "4 workbook(s) have status unreadable" in caplog.text


def test_corrupt_workbooks_do_not_fail_the_job(spark):
    valid_workbook = workbook([SOURCE_HEADERS, CELLS])
    mutations = [
        (offset, byte)
        for offset, original_byte in enumerate(valid_workbook)
        for byte in {12, 14, original_byte ^ 0xFF}
    ]
    files = [
        (
            f"{offset}-{byte}",
            valid_workbook[:offset] + bytes([byte]) + valid_workbook[offset + 1 :],
        )
        for offset, byte in mutations
    ]
    files.append(
        (
            "far",
            workbook(
                [SOURCE_HEADERS],
                sheet_end='<row r="4294967296"/></sheetData></worksheet>',
            ),
        )
    )
    validation_df = validate_workbooks(
        create_arrow_dataframe(spark, files, "path STRING, content BINARY")
    )
    status_by_path = dict(collect_sorted_rows(validation_df, "path", "status"))
    assert len(status_by_path) == len(files) and status_by_path["far"] == "unreadable"


def test_reads_files_with_hidden_or_special_character_names(spark, tmp_path, caplog):
    names = [".c", "_a", "_b=1", "_x+y%41 [1]", "export 10:30", "plain"]
    for extension, content in (
        ("xlsx", workbook([SOURCE_HEADERS, CELLS])),
        ("csv", f"{HEADER}\n,,,,,,,"),
    ):
        (tmp_path / extension).mkdir()
        write_input_folder(
            tmp_path / extension,
            {f"{name}.{extension}": content for name in names}
            | {"_SUCCESS": "", "_zero": ""},
        )
        (tmp_path / extension / "input" / "_temporary").mkdir()
    expected = sorted(
        [("_zero", "unreadable"), *((f"{name}.xlsx", "passed") for name in names)]
    )
    assert (
        collect_sorted_rows(
            read_workbooks(spark, str(tmp_path / "xlsx")).files, "file_name", "status"
        )
        == expected
    )
    records_df = exports.read_exports(spark, str(tmp_path / "csv" / "input"))
    assert collect_sorted_rows(records_df, "file_name", "record_no") == [
        (f"{name}.csv", 1) for name in names
    ]
    assert (
        exports.read_exports(spark, str(tmp_path / "csv" / "input" / "_a.csv")).count()
        == 1
    )
    assert "Left out the hidden folder" in caplog.text


def test_single_workbook_validation_error_lists_missing_columns(spark, tmp_path):
    folder = write_input_folder(tmp_path, {"a.xlsx": workbook([SOURCE_HEADERS[1:-1]])})
    with pytest.raises(
        ValueError, match="a.xlsx is missing expected columns: Country, Invoice"
    ):
        read_workbooks(spark, f"{folder}/a.xlsx").require_valid()


def test_every_archived_workbook_has_a_validation_status(spark, medium_dir):
    validation_df = validate_columns(spark, medium_dir)
    assert collect_sorted_rows(validation_df, "file_name") == collect_sorted_rows(
        spark.read.parquet(f"{medium_dir}/workbooks.parquet"), "file_name"
    )
    for status, missing_headers in collect_sorted_rows(
        validation_df, "status", "missing_titles"
    ):
        assert status == {None: "unreadable", "": "passed"}.get(
            missing_headers, "missing_columns"
        )


def test_exports_round_trip_across_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    rng = random.Random(5)

    def random_text() -> str | None:
        return "".join(rng.choices("0a ,\"\\#'\té和\r\x00", k=rng.randrange(5))) or None

    files, expected = {}, []
    for name, line_terminator, prefix in (
        ("a b+é%41.csv", "\r\n", "﻿"),
        ("b.csv", "\n", "\n"),
    ):
        buffer = io.StringIO(newline="")
        buffer.write(prefix + HEADER + line_terminator)
        for record_no in range(1, 301):
            record = (
                random_text(),
                random_text(),
                random_text(),
                rng.randint(-9, 9),
                datetime(2024, 9, 29, 2, 30),
                0.25,
                random_text(),
                random_text(),
            )
            quoting = csv.QUOTE_ALL if rng.random() < 0.3 else csv.QUOTE_MINIMAL
            csv.writer(
                buffer,
                lineterminator=line_terminator * rng.randint(1, 2),
                quoting=quoting,
            ).writerow(record)
            expected.append((name, record_no, *record, "ok", None))
        files[name] = buffer.getvalue().rstrip("\r\n")
    records_df = exports.read_exports(
        spark,
        write_input_folder(tmp_path, files | {"header.csv": HEADER, "zero.csv": ""}),
    )
    assert collect_sorted_rows(records_df.drop("path")) == expected
    positions = collect_sorted_rows(
        exports.raw_lines(records_df), "file_name", "record_no", "src_pos"
    )
    assert [row[-1] for row in positions] == list(range(1, 601))


def test_malformed_records_are_flagged_and_quarantined_once(warehouse, tmp_path):
    def make_record(quantity="+2", timestamp="2024-01-01 12:00:00", price=".5") -> str:
        return f"1,007,Mug,{quantity},{timestamp},{price},17,Norland"

    bad_value_records = [
        *(make_record(quantity=value) for value in ("2.0", " 2", "2147483648", "two")),
        *(
            make_record(timestamp=value)
            for value in ("2023-02-29 00:00:00", "2024-01-01", "2024-01-01 24:00:00")
        ),
        *(make_record(price=value) for value in ('"1,5"', "NaN", "1.5d")),
    ]
    bad_shape_records = [
        "1,2",
        make_record() + ",",
        " ",
        ",,,,,,",
        "," * 30_000,
        '"",' * 30_000,
    ]
    folder = write_input_folder(
        tmp_path,
        {
            "a.csv": "\n".join(
                [
                    HEADER,
                    make_record(),
                    ",,,,,,,",
                    *bad_value_records,
                    *bad_shape_records,
                ]
            )
        },
    )
    for _ in range(2):
        actual = collect_sorted_rows(
            intake.ingest_exports(warehouse, folder),
            "record_no",
            "status",
            *LINE_COLUMNS,
        )
    statuses_and_null_counts = [(row[1], row.count(None)) for row in actual]
    assert (
        statuses_and_null_counts
        == [("ok", 0), ("ok", 8)] + [("bad_value", 1)] * 10 + [("bad_shape", 8)] * 6
    )
    quarantined = collect_sorted_rows(
        warehouse.table(MALFORMED_RECORDS).read(), "record_no", "raw_text"
    )
    assert quarantined == list(enumerate(bad_value_records + bad_shape_records, 3))
    with pytest.raises(ValueError, match="Record 3 of a.csv"):
        intake.ingest_exports(warehouse, folder, strict=True)


def test_parquet_without_positions_is_ordered_by_file_and_row(spark, tmp_path):
    for name, quantities in (("b", [3, 4]), ("a", [1, 2])):
        lines_df = lines(
            spark, *({"quantity": quantity} for quantity in quantities)
        ).drop("src_pos")
        lines_df.toPandas().to_parquet(
            tmp_path / f"{name}.parquet", coerce_timestamps="us"
        )
    assert collect_sorted_rows(
        read_parquet_lines(spark, str(tmp_path)), "src_pos", "quantity"
    ) == [(1, 1), (2, 2), (3, 3), (4, 4)]


def test_union_inputs_matches_columns_by_name_and_preserves_order(spark):
    first_df = lines(
        spark, {"src_pos": 70, "quantity": 1}, {"src_pos": 90, "quantity": 2}
    )
    second_df = lines(spark, {"src_pos": -5, "quantity": 3}).select(
        "quantity", "src_pos"
    )
    actual = collect_sorted_rows(
        union_inputs([first_df, second_df]), "src_pos", "quantity", "country"
    )
    assert [row[1:] for row in actual] == [(1, "Norland"), (2, "Norland"), (3, None)]
