"""Jobs that run the full cleaning pipeline, or a single step, on the raw invoice lines."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import cleaning
from tillroll.sources.dataset import Dataset
from tillroll.sources.lines import LINE_COLUMNS
from tillroll.warehouse import Warehouse


def _read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).lines.select("src_pos", *LINE_COLUMNS)


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all seven cleaning steps to the raw lines."""
    return cleaning.clean(_read_raw_lines(spark, data_dir))


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rejected lines and their reasons to the quarantine table, then read them back."""
    quarantine = Warehouse.scratch(spark).removed_lines
    quarantine.append(
        cleaning.removed_lines(cleaning.classify(_read_raw_lines(spark, data_dir)))
    )
    return quarantine.read()


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count input, removed and output rows for each cleaning step."""
    return cleaning.audit(_read_raw_lines(spark, data_dir))


def drop_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw lines that belong to cancelled invoices."""
    return cleaning.drop_invalid(
        _read_raw_lines(spark, data_dir), only=["cancellation"]
    )


def drop_anonymous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw lines with no customer ID."""
    return cleaning.drop_invalid(_read_raw_lines(spark, data_dir), only=["no_customer"])


def drop_nonpositive_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw lines with a zero or negative quantity."""
    return cleaning.drop_invalid(_read_raw_lines(spark, data_dir), only=["quantity"])


def drop_nonpositive_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw lines with a zero or negative price."""
    return cleaning.drop_invalid(_read_raw_lines(spark, data_dir), only=["price"])


def drop_non_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw lines for postage, discounts and other fees."""
    return cleaning.drop_invalid(_read_raw_lines(spark, data_dir), only=["non_product"])


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw lines, keeping the first occurrence."""
    return cleaning.drop_duplicates(_read_raw_lines(spark, data_dir))


def strip_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim whitespace from the raw lines' string columns, except the invoice number."""
    return cleaning.strip_text(_read_raw_lines(spark, data_dir))


def title_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the raw lines' descriptions to title case."""
    return cleaning.title_case_descriptions(_read_raw_lines(spark, data_dir))
