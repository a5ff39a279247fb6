"""Read a directory of .xlsx workbooks as invoice lines, with a validation result for each file.

Workbooks are not splittable, so parallelism is per file. Python tasks only stream cells from the XML;
Spark handles type casting, validation and line ordering.
"""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import date
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.functions.dates import timestamp_ntz_lit
from tillroll.runtime.scratch import materialize
from tillroll.sources import xlsx
from tillroll.sources.files import (
    read_binary_files,
    find_empty_files,
    file_name,
    read_all_files,
)
from tillroll.sources.lines import (
    LINE_COLUMNS,
    SOURCE_HEADERS,
    MissingColumnsError,
    with_source_positions,
)

log = logging.getLogger(__name__)

PASSED = "passed"
MISSING_COLUMNS = "missing_columns"
UNREADABLE = "unreadable"
# Cell values that are treated as null.
NULL_MARKERS = ("", "NA", "N/A")

# Each record is either a sheet row or, if sheet_no is null, a file's final summary record.
_CELLS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "sheet_no": pa.int32(),
        "row_no": pa.int32(),
        "texts": pa.list_(pa.string()),
        "numbers": pa.list_(pa.string()),
        "counts_from_1904": pa.bool_(),
        "titles": pa.list_(pa.string()),
        "sheet_count": pa.int32(),
        "problem": pa.string(),
    }
)

# Serialize the xlsx module with the task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)


@dataclass(frozen=True)
class Workbooks:
    """``files`` has one row per file with its ``status``; ``lines`` has the rows of all readable files."""

    files: DataFrame
    lines: DataFrame

    def failed_files(self) -> DataFrame:
        return self.files.filter(F.col("status") != PASSED)

    def accepted_lines(self) -> DataFrame:
        """Return the lines from files that passed validation."""
        return self.lines.filter(F.col("status") == PASSED).drop("status")

    def raw_lines(self) -> DataFrame:
        """Return the accepted lines with ``src_pos`` assigned by file name, sheet and row."""
        return with_source_positions(
            self.accepted_lines(), ["file_name", "path", "sheet_no"], "row_no"
        )

    def require_valid(self) -> None:
        """Raise an error for the first file that failed validation."""
        failure = self.failed_files().orderBy("file_name").first()
        if failure and failure.status == UNREADABLE:
            raise ValueError(
                f"{failure.file_name} is not a complete workbook: {failure.problem}"
            )
        if failure:
            raise MissingColumnsError(
                failure.file_name, failure.missing_titles.split(",")
            )


def read_workbooks(spark: SparkSession, location: str) -> Workbooks:
    """Read a workbook or a directory of workbooks, and log how many files failed validation."""

    def read_files(directory: str) -> DataFrame:
        files_df = read_binary_files(spark, directory)
        return files_df.union(find_empty_files(files_df))

    workbooks = parse_workbooks(read_all_files(spark, location, read_files))
    failures_df = (
        workbooks.failed_files().groupBy("status").agg(F.count("*"), F.min("file_name"))
    )
    for status, count, first_file in failures_df.collect():
        log.warning(
            "%d workbook(s) have status %s, the first being %s",
            count,
            status,
            first_file,
        )
    return workbooks


def parse_workbooks(files_df: DataFrame) -> Workbooks:
    """Parse the ``content`` of each ``path`` in ``files_df`` once. A corrupt file does not affect the others."""
    cells_df = materialize(_cells(files_df))
    validation_df = _get_validation_results(cells_df)
    # Corruption may only be detected after some of a file's rows have been emitted.
    readable_df = validation_df.filter(F.col("status") != UNREADABLE).select(
        "path", "file_name", "status"
    )
    lines_df = cells_df.filter(F.col("sheet_no").isNotNull()).select(
        "path", "sheet_no", "row_no", *_typed_columns()
    )
    return Workbooks(
        validation_df,
        lines_df.dropna(how="all", subset=list(LINE_COLUMNS)).join(readable_df, "path"),
    )


def validate_workbooks(files_df: DataFrame) -> DataFrame:
    """Return the same validation results as ``parse_workbooks`` without materializing any lines."""
    return _get_validation_results(_cells(files_df))


def _cells(files_df: DataFrame) -> DataFrame:
    return files_df.select("path", "content").mapInArrow(
        _make_cell_reader(), from_arrow_schema(_CELLS_SCHEMA)
    )


def _get_validation_results(cells_df: DataFrame) -> DataFrame:
    missing = F.array_join(F.array_except(F.lit(sorted(SOURCE_HEADERS)), "titles"), ",")
    return cells_df.filter(F.col("sheet_no").isNull()).select(
        file_name().alias("file_name"),
        F.when(missing == "", PASSED)
        .when(missing != "", MISSING_COLUMNS)
        .otherwise(UNREADABLE)
        .alias("status"),
        missing.alias("missing_titles"),
        "sheet_count",
        "problem",
        "path",
    )


def _make_cell_reader(
    batch_size: int = 10_000,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the ``mapInArrow`` function. It is nested so that it is pickled by value rather than by reference."""

    def read_file(path: str, content: bytes) -> Iterator[dict]:
        try:
            workbook = xlsx.Workbook(content)
            for sheet_no, row_no, texts, numbers in workbook.rows(SOURCE_HEADERS):
                yield {
                    "path": path,
                    "sheet_no": sheet_no,
                    "row_no": row_no,
                    "texts": texts,
                    "numbers": numbers,
                    "counts_from_1904": workbook.counts_from_1904,
                }
            yield {
                "path": path,
                "titles": list(workbook.titles_seen),
                "sheet_count": len(workbook.sheets),
            }
        except MemoryError:
            raise
        except Exception as error:
            # The content is already in memory, so any zip or XML error means a corrupt file, not an I/O failure.
            yield {"path": path, "problem": repr(error)}

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (file for batch in batches for file in zip(*batch.columns, strict=True))
        rows = (
            row
            for path, content in files
            for row in read_file(path.as_py(), content.as_py())
        )
        while chunk := list(islice(rows, batch_size)):
            yield pa.RecordBatch.from_pylist(chunk, _CELLS_SCHEMA)

    return read_files


def _typed_columns() -> list[Column]:
    """Return typed expressions for the eight invoice line columns. Cells of the wrong type become null."""

    def parse_text(index: int) -> Column:
        return F.when(~F.col("texts")[index].isin(*NULL_MARKERS), F.col("texts")[index])

    def parse_double(index: int) -> Column:
        return F.nanvl(F.col("numbers")[index].try_cast("double"), F.lit(None))

    def parse_id(index: int) -> Column:
        digits = F.col("numbers")[index].try_cast("decimal(38,0)").cast("string")
        return F.coalesce(
            parse_text(index),
            F.when(parse_double(index) % 1 == 0, digits),
            parse_double(index).cast("string"),
        )

    def parse_int(index: int) -> Column:
        return F.when(parse_double(index) % 1 == 0, parse_double(index).try_cast("int"))

    def parse_timestamp(index: int) -> Column:
        excel_epoch = date(1899, 12, 30)
        days = parse_double(index) + F.when(
            F.col("counts_from_1904"), (date(1904, 1, 1) - excel_epoch).days
        ).otherwise(0)
        in_range = days.between(
            (date.min - excel_epoch).days, (date.max - excel_epoch).days
        )
        return F.when(
            in_range,
            timestamp_ntz_lit(excel_epoch)
            + F.expr("INTERVAL 1 SECOND") * F.floor(days * 86_400 + 0.5),
        )

    parsers = (
        parse_id,
        parse_id,
        parse_text,
        parse_int,
        parse_timestamp,
        parse_double,
        parse_id,
        parse_text,
    )
    return [
        parse(index).alias(name)
        for index, (name, parse) in enumerate(zip(LINE_COLUMNS, parsers, strict=True))
    ]
