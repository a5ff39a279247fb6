"""Schema, validation and source ordering for raw invoice lines."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import SALTS_COLUMN, salted_lookup_join, salt_bitmask
from tillroll.operators.ordering import add_running_aggregates
from tillroll.runtime.scratch import materialize

# Each column's source header, canonical name and data type.
SOURCE_COLUMNS = (
    ("Invoice", "invoice_no", "STRING"),
    ("StockCode", "stock_code", "STRING"),
    ("Description", "description", "STRING"),
    ("Quantity", "quantity", "INT"),
    ("InvoiceDate", "invoice_date", "TIMESTAMP_NTZ"),
    ("Price", "unit_price", "DOUBLE"),
    ("Customer ID", "customer_id", "STRING"),
    ("Country", "country", "STRING"),
)
SOURCE_HEADERS = tuple(header for header, _, _ in SOURCE_COLUMNS)
LINE_TYPES = {name: dtype for _, name, dtype in SOURCE_COLUMNS}
LINE_COLUMNS = tuple(LINE_TYPES)
DELIVERY_COLUMN = "delivery_no"


class MissingColumnsError(ValueError):
    """Raised when an input is missing columns required for cleaning."""

    def __init__(self, source: str, missing: Iterable[str]):
        super().__init__(f"{source} is missing expected columns: {', '.join(missing)}")


def validate_source_schema(raw_df: DataFrame) -> DataFrame:
    """Check that the eight source columns exist, then rename and cast them. No data is read.

    Each column must exactly match its source header or canonical name; extra columns pass through. NaN prices
    become null, because Spark would otherwise treat them as very large numbers.
    """
    columns = set(raw_df.columns)
    missing = [
        f"{header} ({name})"
        for header, name, _ in SOURCE_COLUMNS
        if not columns & {header, name}
    ]
    if missing:
        raise MissingColumnsError("The input", missing)
    renamed_df = raw_df.withColumnsRenamed(
        {header: name for header, name, _ in SOURCE_COLUMNS if name not in columns}
    )
    actual_types = dict(renamed_df.dtypes)
    casts = {
        name: F.col(name).cast(dtype)
        for name, dtype in LINE_TYPES.items()
        if actual_types[name] != dtype.lower()
    }
    return renamed_df.withColumns(casts).withColumn(
        "unit_price", F.nanvl("unit_price", F.lit(None))
    )


def delivery_columns(df: DataFrame) -> list[str]:
    """Return the extra key columns: ``["delivery_no"]`` if ``df`` has that column, otherwise an empty list."""
    return [DELIVERY_COLUMN] if DELIVERY_COLUMN in df.columns else []


def union_inputs(input_dfs: Sequence[DataFrame]) -> DataFrame:
    """Union inputs by column name, filling missing columns with null and renumbering ``src_pos`` across them."""
    if len(input_dfs) == 1:
        return input_dfs[0]
    indexed_dfs = [
        df.withColumn("_input", F.lit(index)) for index, df in enumerate(input_dfs)
    ]
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), indexed_dfs
    )
    return with_source_positions(union_df, ["_input"], "src_pos").drop("_input")


def with_source_positions(
    lines_df: DataFrame, group_cols: Sequence[str], position_col: str
) -> DataFrame:
    """Assign a global ``src_pos`` ordered by ``group_cols``, such as file and sheet, then by ``position_col``.

    Only the groups are sorted. Each group gets an offset, which is added to the positions within it.
    The result is materialized because cleaning and loading read their input several times.
    """
    bounds_df = lines_df.groupBy(*group_cols).agg(
        F.min(position_col).alias("_first"),
        F.max(position_col).alias("_last"),
        salt_bitmask(position_col),
    )
    span = F.col("_last").cast("long") - F.col("_first") + 1
    cumulative_df = add_running_aggregates(bounds_df, [], group_cols, {"_end": span})
    offsets_df = cumulative_df.select(
        *group_cols, SALTS_COLUMN, (F.col("_end") - F.col("_last")).alias("_offset")
    )
    joined_df = salted_lookup_join(
        lines_df, offsets_df, group_cols, "inner", serial=position_col
    )
    return materialize(
        joined_df.withColumn("src_pos", F.col("_offset") + F.col(position_col)).drop(
            "_offset"
        )
    )
