"""Jobs that normalize cleaned invoice lines into customers, products, orders and order items."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import normalize
from tillroll.operators.cleaning import clean, title_case_descriptions
from tillroll.runtime.scratch import materialize
from tillroll.sources.dataset import Dataset


def _read_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(Dataset(spark, data_dir).lines, recase=False)


def build_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer with the first recorded country and first purchase date."""
    return normalize.build_customers(_read_clean_lines(spark, data_dir))


def build_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per stock code with the latest description and median price."""
    return title_case_descriptions(
        normalize.build_products(_read_clean_lines(spark, data_dir))
    )


def build_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per invoice with the first non-null customer, timestamp and country."""
    return normalize.build_orders(_read_clean_lines(spark, data_dir))


def build_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per cleaned line with its unit price rounded to two decimals and its line total."""
    return normalize.build_order_items(_read_clean_lines(spark, data_dir))


def normalize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize cleaned lines into the four tables and count total and complete (no nulls) rows in each."""

    def count_rows(table_name: str, df: DataFrame) -> DataFrame:
        is_complete = F.least(*(F.col(column).isNotNull() for column in df.columns))
        counts = F.count("*").alias("row_count"), F.count_if(is_complete).alias(
            "complete_rows"
        )
        return df.agg(F.lit(table_name).alias("table_name"), *counts)

    tables = normalize.normalize(materialize(_read_clean_lines(spark, data_dir)))
    return reduce(
        DataFrame.union,
        (count_rows(table_name, df) for table_name, df in tables.items()),
    )
