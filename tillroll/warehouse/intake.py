"""Read raw lines from source files, recording rejected files and malformed records in the warehouse."""

from pyspark.sql import DataFrame

from tillroll.sources import exports
from tillroll.sources.parquet import read_parquet_lines
from tillroll.sources.workbooks import read_workbooks
from tillroll.warehouse.schema import MALFORMED_RECORDS, REJECTED_FILES
from tillroll.warehouse.store import Warehouse


def ingest_workbooks(
    warehouse: Warehouse, location: str, strict: bool = False
) -> DataFrame:
    """Return the lines of valid workbooks. Quarantine invalid workbooks, or raise if ``strict``."""
    workbooks = read_workbooks(warehouse.spark, location)
    if strict:
        workbooks.require_valid()
    warehouse.table(REJECTED_FILES).insert_missing(workbooks.failed_files())
    return workbooks.raw_lines()


def ingest_exports(
    warehouse: Warehouse, location: str, strict: bool = False
) -> DataFrame:
    """Return all text export records. Quarantine malformed ones with their raw text, or raise if ``strict``."""
    records = exports.read_exports(warehouse.spark, location)
    malformed = exports.get_malformed_records(records)
    if strict and (first := malformed.orderBy("file_name", "record_no").first()):
        raise ValueError(
            f"Record {first.record_no} of {first.file_name} is malformed: {first.status}"
        )
    warehouse.table(MALFORMED_RECORDS).insert_missing(malformed)
    return records


def ingest_files(
    warehouse: Warehouse, location: str, file_format: str, strict: bool = False
) -> DataFrame:
    """Read raw lines from a file or folder in ``xlsx``, ``csv`` or ``parquet`` format."""
    match file_format:
        case "xlsx":
            return ingest_workbooks(warehouse, location, strict)
        case "csv":
            return exports.raw_lines(ingest_exports(warehouse, location, strict))
        case "parquet":
            return read_parquet_lines(warehouse.spark, location)
    raise ValueError(f"Unknown input format: {file_format}")
