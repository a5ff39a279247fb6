"""Data profiling for raw lines: row counts, types, nulls, ranges, samples and heavy hitters."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillroll.sources.lines import LINE_COLUMNS


def _aggregate_per_column(
    lines: DataFrame,
    columns: Sequence[str],
    build_aggs: Callable[[str], dict[str, Column]],
) -> DataFrame:
    """Compute the aggregates returned by ``build_aggs`` for each column, in a single scan."""
    column_stats = (
        F.struct(
            F.lit(name).alias("column_name"),
            *(expr.alias(alias) for alias, expr in build_aggs(name).items()),
        )
        for name in columns
    )
    return lines.agg(F.array(*column_stats).alias("rows")).select(F.inline("rows"))


def profile(lines: DataFrame, columns: Sequence[str] = LINE_COLUMNS) -> DataFrame:
    """Return each column's data type and null counts, plus the min and max of numeric columns."""

    def build_aggs(name: str) -> dict[str, Column]:
        data_type = lines.schema[name].dataType
        numeric_value = (
            F.col(name) if isinstance(data_type, NumericType) else F.lit(None)
        ).cast("double")
        return {
            "column_no": F.lit(columns.index(name) + 1),
            "data_type": F.lit(data_type.simpleString()),
            "row_count": F.count("*"),
            "null_count": F.count("*") - F.count(name),
            "non_null_count": F.count(name),
            "min_value": F.min(numeric_value),
            "max_value": F.max(numeric_value),
        }

    return _aggregate_per_column(lines, columns, build_aggs)


def _first_rows(df: DataFrame, order_col: str, limit: int, rank_col: str) -> DataFrame:
    """Return the first ``limit`` rows by ``order_col``, numbered. Only those rows enter the unpartitioned window."""
    limited = df.orderBy(order_col).limit(limit)
    return limited.select(
        F.row_number().over(Window.orderBy(order_col)).alias(rank_col), "*"
    )


def preview(lines: DataFrame, limit: int = 10) -> DataFrame:
    """Return the first ``limit`` lines in file order."""
    return _first_rows(
        lines.select("src_pos", *LINE_COLUMNS), "src_pos", limit, "row_no"
    )


def first_distinct_values(
    lines: DataFrame,
    columns: Sequence[str] = ("invoice_no", "stock_code"),
    limit: int = 20,
) -> DataFrame:
    """The first distinct values of each text column in order of appearance. Null is a value."""

    def sample_column(name: str) -> DataFrame:
        values = lines.groupBy(F.col(name).alias("sample_value")).agg(
            F.min("src_pos").alias("first_src_pos")
        )
        return _first_rows(values, "first_src_pos", limit, "place").select(
            F.lit(name).alias("column_name"), "*"
        )

    return reduce(DataFrame.unionByName, map(sample_column, columns))


def format_samples(lines: DataFrame) -> str:
    """Format the first lines and the first distinct invoice numbers and stock codes as report text."""
    sections = {
        "First lines": preview(lines).orderBy("row_no"),
        "First distinct values": first_distinct_values(lines).orderBy(
            "column_name", "place"
        ),
    }
    return "\n\n".join(
        f"{title}\n{df.toPandas().to_string(index=False)}"
        for title, df in sections.items()
    )


def estimate_distinct(
    lines: DataFrame, columns: Sequence[str] = LINE_COLUMNS, precision: int = 15
) -> DataFrame:
    """Estimate each column's distinct count with HyperLogLog. The standard error is about 0.6% by default."""

    def build_aggs(name: str) -> dict[str, Column]:
        # Hash the values first, because HLL sketches support few types and ignore empty strings.
        hashed = F.when(F.col(name).isNotNull(), F.xxhash64(name))
        return {
            "value_count": F.count(name),
            "distinct_estimate": F.hll_sketch_estimate(
                F.hll_sketch_agg(hashed, precision)
            ),
        }

    return _aggregate_per_column(lines, columns, build_aggs)


def find_heavy_hitters(
    lines: DataFrame,
    columns: Sequence[str] = ("customer_id", "stock_code", "country"),
    min_support: float = 0.005,
) -> DataFrame:
    """Find the values of string columns that occur in at least a ``min_support`` fraction of all lines.

    A frequent-items sketch yields at most ``2 / min_support`` candidates per column, with no false
    negatives. A second scan counts only those, so the long tail of values is never shuffled.
    """
    candidates = lines.stat.freqItems(list(columns), min_support / 2).first()
    occurrences = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.when(F.col(name).isin(values), F.col(name)).alias("key_value"),
        )
        for name, values in zip(columns, candidates, strict=True)
    )
    return (
        lines.select(F.inline(F.array(*occurrences)))
        .groupBy("column_name", "key_value")
        .agg(F.count("*").alias("estimated_lines"))
        .withColumn(
            "all_lines",
            F.sum("estimated_lines").over(Window.partitionBy("column_name")),
        )
        .filter(
            F.col("key_value").isNotNull()
            & (F.col("estimated_lines") / F.col("all_lines") >= min_support)
        )
        .drop("all_lines")
    )
