"""Read CSV exports with the declared invoice line schema, retaining all malformed records."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.joins import lookup_join
from tillroll.runtime.scratch import materialize
from tillroll.sources.files import (
    RAW_LOCAL_FS_OPTIONS,
    file_name,
    normalize_file_uri,
    read_all_files,
)
from tillroll.sources.lines import LINE_COLUMNS, LINE_TYPES, with_source_positions

OK = "ok"
BAD_VALUE = "bad_value"
BAD_SHAPE = "bad_shape"

# Required value formats. Spark's casts alone would also accept "1e3", "NaN" or a date without a time.
VALUE_PATTERNS = {
    "quantity": r"[+-]?\d+",
    "invoice_date": r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
    "unit_price": r"[+-]?(\d+\.?\d*|\.\d+)",
}
# The CSV parser aborts on lines with too many fields, so only lines with exactly eight are parsed.
_FIELD_PATTERN = '(?>"(?:[^"]++|"")*+"[^,]*+|[^,]*+)'
_RECORD_PATTERN = (
    rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(LINE_COLUMNS) - 1}}}\z"
)
_CSV_SCHEMA = ", ".join(f"{name} STRING" for name in (*LINE_COLUMNS, "misshapen"))
_CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "columnNameOfCorruptRecord": "misshapen",
}


def read_exports(spark: SparkSession, location: str) -> DataFrame:
    """Read the CSV exports at or below ``location``, returning one row per record.

    Each row has ``file_name``, ``record_no``, the invoice line columns, ``status`` and ``path``.
    Malformed records also retain their ``raw_text``. Large files are read in splits, and each split's
    record numbers are offset by the record count of the preceding splits.
    """
    line = F.when(
        F.col("value").endswith("\r"), F.left("value", F.length("value") - 1)
    ).otherwise(F.col("value"))

    def read_records(directory: str) -> DataFrame:
        text_df = spark.read.load(
            directory,
            "text",
            "value STRING",
            lineSep="\n",
            recursiveFileLookup=True,
            **RAW_LOCAL_FS_OPTIONS,
        )
        return text_df.filter(line != "").select(
            normalize_file_uri(F.col("_metadata.file_path")).alias("path"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("serial"),
            line.alias("raw_text"),
            F.from_csv(
                F.when(line.rlike(_RECORD_PATTERN), line), _CSV_SCHEMA, _CSV_OPTIONS
            ).alias("fields"),
        )

    typed_df = materialize(
        _cast_and_validate(read_all_files(spark, location, read_records))
    )

    preceding_splits = (
        Window.partitionBy("path")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    split_offsets_df = (
        typed_df.groupBy("path", "split")
        .agg(F.min("serial").alias("first"), F.count("*").alias("count"))
        .select(
            "path",
            "split",
            (
                F.zeroifnull(F.sum("count").over(preceding_splits)) - F.col("first")
            ).alias("shift"),
        )
    )
    # The header is record 0.
    return (
        lookup_join(typed_df, split_offsets_df, ["path", "split"], "inner")
        .withColumn("record_no", F.col("serial") + F.col("shift"))
        .filter(F.col("record_no") > 0)
        .select(
            file_name().alias("file_name"),
            "record_no",
            *LINE_COLUMNS,
            "status",
            "raw_text",
            "path",
        )
    )


def get_malformed_records(records_df: DataFrame) -> DataFrame:
    """Return the records with an invalid value or structure, including their raw text."""
    return records_df.filter(F.col("status") != OK).select(
        "file_name", "record_no", "status", "raw_text"
    )


def raw_lines(records_df: DataFrame) -> DataFrame:
    """Return the valid records with ``src_pos`` assigned by file name and record number."""
    return with_source_positions(
        records_df.filter(F.col("status") == OK), ["file_name", "path"], "record_no"
    )


def _cast_and_validate(records_df: DataFrame) -> DataFrame:
    is_well_formed = F.col("fields").isNotNull() & F.col("fields.misshapen").isNull()

    def parse_field(name: str) -> Column:
        field = F.when(is_well_formed, F.nullif(F.col("fields")[name], F.lit("")))
        if name not in VALUE_PATTERNS:
            return field
        return F.when(
            field.rlike(rf"\A(?:{VALUE_PATTERNS[name]})\z"),
            field.try_cast(LINE_TYPES[name]),
        )

    value_errors = (
        F.when((F.col("fields")[name] != "") & F.col(name).isNull(), BAD_VALUE)
        for name in VALUE_PATTERNS
    )
    return (
        records_df.withColumns({name: parse_field(name) for name in LINE_COLUMNS})
        .withColumn(
            "status",
            F.coalesce(F.when(~is_well_formed, BAD_SHAPE), *value_errors, F.lit(OK)),
        )
        .withColumn("raw_text", F.when(F.col("status") != OK, F.col("raw_text")))
        .drop("fields")
    )
