"""Order items joined to their orders, the base dataset for most marts and reports."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import month_start
from tillroll.functions.money import line_total, line_amount
from tillroll.warehouse.schema import TableSpec
from tillroll.warehouse.store import Warehouse

ORDER_FACTS = TableSpec(
    "order_facts",
    {
        "item_id": "BIGINT",
        "month_start": "DATE",
        "invoice_no": "STRING",
        "invoice_date": "TIMESTAMP_NTZ",
        "customer_id": "STRING",
        "country": "STRING",
        "first_purchase": "DATE",
        "stock_code": "STRING",
        "description": "STRING",
        "quantity": "INT",
        "unit_price": "DECIMAL(10,2)",
        "line_total": "DECIMAL(12,2)",
    },
    partition_by="month_start",
    comment="Order lines with their customer and product, by month",
)


def sales(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Join items with a non-null stock code to their orders."""
    return items.filter(F.col("stock_code").isNotNull()).join(orders, "order_id")


def compute_order_totals(
    orders: DataFrame, items: DataFrame, keep_empty: bool = True
) -> DataFrame:
    """Add total ``units`` and ``order_value`` to each order. Both are null for orders without items."""
    totals = items.groupBy("order_id").agg(
        F.sum("quantity").alias("units"), F.sum(line_amount()).alias("order_value")
    )
    return orders.join(totals, "order_id", "left" if keep_empty else "inner")


def order_facts(
    customers: DataFrame, products: DataFrame, orders: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Denormalize items that have an order. Customers are joined to orders first, as orders are far fewer than items."""
    order_headers = orders.join(
        customers.select("customer_id", "first_purchase"), "customer_id", "left"
    )
    return (
        order_items.join(
            products.select("stock_code", "description"), "stock_code", "left"
        )
        .join(order_headers, "order_id")
        .withColumns(
            {"month_start": month_start("invoice_date"), "line_total": line_total()}
        )
        .select(*ORDER_FACTS.columns)
    )


def join_item_details(
    customers: DataFrame, products: DataFrame, orders: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Join each stored item to its order, customer and product details for load validation."""
    order_headers = orders.join(
        customers.select("customer_id", "first_purchase"), "customer_id", "left"
    )
    catalogue = products.select(
        "stock_code",
        "description",
        F.col("unit_price").alias("list_price"),
        "is_active",
    )
    return (
        order_items.join(order_headers, "order_id")
        .join(catalogue, "stock_code", "left")
        .select(
            *(
                "item_id",
                "order_id",
                "invoice_no",
                "invoice_date",
                "customer_id",
                "country",
                "first_purchase",
            ),
            *(
                "stock_code",
                "description",
                "list_price",
                "is_active",
                "quantity",
                "unit_price",
                "line_total",
            ),
        )
    )


def publish_order_facts(
    warehouse: Warehouse, facts: DataFrame, months: Sequence[date] = ()
) -> DataFrame:
    """Overwrite only the partitions for ``months`` (default: all months in ``facts``) and return the full table."""
    table = warehouse.table(ORDER_FACTS)
    selected_facts = (
        facts.filter(F.col("month_start").isin(*months)) if months else facts
    )
    table.replace_partitions(
        selected_facts.hint("rebalance", "month_start"), also=months
    )
    return table.read()
