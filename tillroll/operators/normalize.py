"""Normalise cleaned lines into customers, products, orders and order items.

``group_cols`` lists extra grouping columns, such as the delivery. Each group is normalised independently.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import line_total, stored_price
from tillroll.operators.ordering import mark_median_bounds, median_from_bounds
from tillroll.runtime.scratch import checkpoint


def first_non_null(name: str) -> Column:
    """Return an aggregate for the column's first non-null value in file order."""
    return F.min_by(name, F.when(F.col(name).isNotNull(), F.col("src_pos"))).alias(name)


def build_customers(lines: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Build one row per customer, with the first country in file order and the earliest purchase date."""
    return (
        lines.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id", *group_cols)
        .agg(
            first_non_null("country"),
            F.to_date(F.min("invoice_date")).alias("first_purchase"),
        )
    )


def build_products(lines: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Build one row per stock code, with the median price and latest description. Null dates count as latest."""
    key = ["stock_code", *group_cols]
    version = F.struct(
        F.col("invoice_date").isNull().alias("undated"),
        "invoice_date",
        "src_pos",
        "description",
    )
    prices = checkpoint(
        lines.filter(F.col("stock_code").isNotNull())
        .groupBy(*key, "unit_price")
        .agg(
            F.count("*").alias("count"),
            F.max(F.when(F.col("description").isNotNull(), version)).alias("naming"),
        )
    )
    median_bounds = mark_median_bounds(prices.drop("naming"), key, "unit_price")
    return (
        median_bounds.dropna(how="all", subset=["lower_middle", "upper_middle"])
        .unionByName(prices, allowMissingColumns=True)
        .groupBy(*key)
        .agg(
            F.max("naming")["description"].alias("description"),
            median_from_bounds().alias("unit_price"),
        )
    )


def build_orders(
    lines: DataFrame, group_cols: Sequence[str] = (), also: Sequence[Column] = ()
) -> DataFrame:
    """Build one row per invoice, with its customer, timestamp, country and any extra aggregates in ``also``.

    Each column independently takes its first non-null value in file order, so an order may combine several lines.
    """
    return (
        lines.filter(F.col("invoice_no").isNotNull())
        .groupBy("invoice_no", *group_cols)
        .agg(
            first_non_null("customer_id"),
            first_non_null("invoice_date"),
            first_non_null("country"),
            *also
        )
    )


def add_line_totals(lines: DataFrame) -> DataFrame:
    """Round prices to cents and compute ``line_total`` from the rounded price."""
    return lines.withColumn("unit_price", stored_price(F.col("unit_price"))).withColumn(
        "line_total", line_total()
    )


def build_order_items(lines: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Build one row per line, with prices at warehouse precision. A product may repeat within an invoice."""
    return add_line_totals(
        lines.select(
            "src_pos", "invoice_no", "stock_code", "quantity", "unit_price", *group_cols
        )
    )


def normalize(lines: DataFrame) -> dict[str, DataFrame]:
    """Return all four tables, keyed by name. Each one scans ``lines``, so materialise it first."""
    return {
        "customers": build_customers(lines),
        "products": build_products(lines),
        "orders": build_orders(lines),
        "order_items": build_order_items(lines),
    }
