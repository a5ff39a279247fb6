"""Test data builders. All names, ids and amounts are synthetic."""

import io
import zipfile
from collections.abc import Mapping, Sequence
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.runtime.frames import create_arrow_dataframe
from tillroll.sources.dataset import SCHEMAS
from tillroll.streaming.lines import RAW_LINES_SCHEMA

ALL_SCHEMAS = {"invoice_lines": RAW_LINES_SCHEMA, **SCHEMAS}
NOON = datetime(2024, 3, 6, 12)

_VALID_ROW_DEFAULTS = {
    "invoice_lines": {
        "delivery_no": 1,
        "invoice_no": "100",
        "stock_code": "007",
        "description": "BLUE MUG",
        "quantity": 2,
        "invoice_date": NOON,
        "unit_price": 1.5,
        "customer_id": "1",
        "country": "Norland",
    },
    "stored_orders": {
        "invoice_no": "100",
        "customer_id": "1",
        "invoice_date": NOON,
        "country": "Norland",
    },
    "stored_order_items": {
        "order_id": 1,
        "stock_code": "007",
        "quantity": 2,
        "unit_price": Decimal("1.50"),
    },
}


def table(spark: SparkSession, name: str, *rows: Mapping) -> DataFrame:
    """Build a DataFrame for the named table. Omitted columns get valid defaults or null; serial ids start at 1."""
    schema = StructType.fromDDL(ALL_SCHEMAS[name])
    has_serial_id = schema[0].dataType.simpleString() == "bigint"
    records = [
        {
            schema.names[0]: row_number if has_serial_id else None,
            **_VALID_ROW_DEFAULTS.get(name, {}),
            **row,
        }
        for row_number, row in enumerate(rows, 1)
    ]
    return create_arrow_dataframe(
        spark,
        [[row.get(column) for column in schema.names] for row in records],
        ALL_SCHEMAS[name],
    )


def lines(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return table(spark, "invoice_lines", *rows)


def make_long_description_lines(
    spark: SparkSession, output_dir: Path | str, num_rows: int = 20_000
) -> DataFrame:
    """Build unique, Parquet-backed invoice lines, ten per invoice, each with a description of 1,024 hex digits."""
    src_pos = F.col("src_pos")
    description = F.concat(
        *(F.sha2(F.concat_ws("-", src_pos, F.lit(part)), 512) for part in range(8))
    )
    overrides = {
        "invoice_no": F.expr("string(src_pos div 10)"),
        "stock_code": F.hex(src_pos % 10),
    }
    df = (
        spark.range(0, num_rows, 1, 2)
        .toDF("src_pos")
        .crossJoin(F.broadcast(lines(spark, {}).drop("src_pos")))
    )
    df.withColumns(overrides | {"description": description}).write.parquet(
        str(output_dir)
    )
    return spark.read.parquet(str(output_dir))


def orders(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return table(spark, "stored_orders", *rows)


def items(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return table(spark, "stored_order_items", *rows)


def write_data_folder(data_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> Path:
    """Write every table to ``data_dir`` as Parquet; omitted tables are empty. Requires an active SparkSession."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in ALL_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        pq.write_table(
            pa.Table.from_pylist(list(tables.get(name, ())), schema),
            data_dir / f"{name}.parquet",
        )
    return data_dir


class RawCell(str):
    """Raw XML inserted after a cell's address, for cells that plain values cannot express."""


_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def _links(*relationships: tuple[str, str]) -> str:
    entries = (
        f'<Relationship Id="r{n}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for n, (rel_type, target) in enumerate(relationships)
    )
    return f"<Relationships>{''.join(entries)}</Relationships>"


def workbook(
    *sheets: Sequence[Sequence],
    settings: str = "",
    sheet_end: str = "</sheetData></worksheet>",
) -> bytes:
    """Build an .xlsx file with one sheet per list of rows. Worksheet files are numbered in reverse tab order."""
    shared_strings: dict[str, int] = {}

    def render_cell(address: str, value) -> str:
        if value is None:
            return ""
        if isinstance(value, RawCell):
            return f'<c r="{address}" {value}</c>'
        if isinstance(value, str):
            return f'<c r="{address}" t="s"><v>{shared_strings.setdefault(value, len(shared_strings))}</v></c>'
        return f'<c r="{address}"><v>{value}</v></c>'

    def render_row(row_number: int, values: Sequence) -> str:
        cells = "".join(
            render_cell(f"{chr(ord('A') + column)}{row_number}", value)
            for column, value in enumerate(values)
        )
        return f'<row r="{row_number}">{cells}</row>' if cells else ""

    sheet_paths = [
        f"worksheets/sheet{len(sheets) - index}.xml" for index in range(len(sheets))
    ]
    members = {}
    for path, rows in zip(sheet_paths, sheets, strict=True):
        body = "".join(
            render_row(row_number, values) for row_number, values in enumerate(rows, 1)
        )
        members[f"xl/{path}"] = (
            f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{body}{sheet_end}'
        )
    tabs = "".join(
        f'<sheet name="Tab {index}" r:id="r{index}"/>' for index in range(len(sheets))
    )
    shared_strings_xml = "".join(
        f'<si><t xml:space="preserve">{escape(text)}</t></si>'
        for text in shared_strings
    )
    members |= {
        "_rels/.rels": _links(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">{settings}<sheets>{tabs}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": _links(
            *(("worksheet", sheet_path) for sheet_path in sheet_paths),
            ("sharedStrings", "/xl/texts.xml"),
        ),
        "xl/texts.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings_xml}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path, xml in members.items():
            archive.writestr(zipfile.ZipInfo(path), xml, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()
