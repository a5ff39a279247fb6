"""Units and revenue per product and week. Weeks start on Monday."""

import uuid
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import week_start
from tillroll.functions.money import AMOUNT_TYPE, total, line_amount
from tillroll.marts.sales import sales
from tillroll.operators import normalize
from tillroll.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    clean,
    get_distinct_returns,
    drop_invalid,
)
from tillroll.operators.joins import salted_lookup_join, salt_bitmask
from tillroll.runtime.scratch import checkpoint
from tillroll.runtime.tally import row_count
from tillroll.warehouse.schema import TableSpec
from tillroll.warehouse.store import Warehouse

KEY = ("stock_code", "week_start")
RUNNING_DEMAND = TableSpec(
    "running_demand",
    {
        "stock_code": "STRING",
        "week_start": "DATE",
        "units_sold": "BIGINT",
        "revenue": "DECIMAL(28,2)",
        "first_merge": "STRING",
        "last_merge": "STRING",
    },
    key=("week_start", "stock_code"),
    partition_by="week_start",
    comment="Weekly demand that is added to rather than rebuilt, with the merges that touched each row",
)
MERGED_ITEMS = TableSpec(
    "running_demand_items",
    {"order_id": "BIGINT", "item_id": "BIGINT", "merge_id": "STRING"},
    comment="The merge that added each item to running_demand",
)


def aggregate_weekly_totals(dated_items: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Sum units and revenue by ``stock_code`` and the week of ``invoice_date``."""
    return dated_items.groupBy(
        "stock_code", week_start("invoice_date").alias("week_start")
    ).agg(
        *extra_aggs,
        F.sum("quantity").alias("units_sold"),
        total(line_amount()).alias("revenue")
    )


def compute_weekly_sales(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return one row per product and week with at least one sale."""
    return aggregate_weekly_totals(sales(orders, items))


def compute_weekly_sales_from_lines(
    raw_lines: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Compute weekly demand directly from raw lines, using each invoice's first timestamp in file order."""
    # Duplicates have the same timestamp as the original line, so invoice dates can be derived before deduplication.
    by_invoice = drop_invalid(raw_lines, rules).groupBy("invoice_no")
    invoice_dates = by_invoice.agg(
        normalize.first_non_null("invoice_date"), salt_bitmask()
    ).dropna()
    items = normalize.build_order_items(clean(raw_lines, rules)).dropna(
        subset=["stock_code", "line_total"]
    )
    return aggregate_weekly_totals(
        salted_lookup_join(items, invoice_dates, ["invoice_no"], "inner")
    )


def cast_to_mart_types(weekly_sales: DataFrame) -> DataFrame:
    """Downcast the totals to the mart's column types. Values that overflow become null."""
    return weekly_sales.withColumns(
        {
            "units_sold": F.col("units_sold").try_cast("int"),
            "revenue": F.col("revenue").try_cast(AMOUNT_TYPE),
        }
    )


def build_demand_mart(
    warehouse: Warehouse, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Rebuild ``demand_weekly`` with null forecasts and return it."""
    warehouse.demand_weekly.replace(
        cast_to_mart_types(compute_weekly_sales(orders, items))
    )
    return warehouse.demand_weekly.read()


def merge_new_orders(warehouse: Warehouse, orders: DataFrame, items: DataFrame) -> str:
    """Incrementally merge unprocessed items of ``orders`` into ``running_demand`` and return the merge ID.

    Each item is counted exactly once, even if it arrives late. Only week partitions with new items are
    rewritten. Item IDs are logged before the totals are updated, but are treated as processed only after
    their merge commits to the mart, so an interrupted job is safe to rerun.
    """
    mart = warehouse.table(RUNNING_DEMAND)
    merge_log = warehouse.table(MERGED_ITEMS)
    processed_items = merge_log.read().filter(F.col("merge_id").isin(mart.tags()))
    merge_id, metrics = uuid.uuid4().hex, row_count()
    unprocessed_items = items.join(
        processed_items, ["order_id", "item_id"], "left_anti"
    )
    new_sales = checkpoint(
        sales(orders.select("order_id", "invoice_date"), unprocessed_items), metrics
    )
    if metrics["rows"]:
        merge_id_col = F.lit(merge_id)
        merge_log.append(new_sales.withColumn("merge_id", merge_id_col))
        updates = aggregate_weekly_totals(new_sales).withColumns(
            {"first_merge": merge_id_col, "last_merge": merge_id_col}
        )
        mart.merge(
            updates,
            {"units_sold": add, "revenue": add, "first_merge": F.coalesce},
            tag=merge_id,
        )
    return merge_id


def compute_net_weekly_sales(
    orders: DataFrame, items: DataFrame, cancellations: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute weekly units net of returns for items in ``products``. Returns count in the week they occurred."""
    week = week_start("invoice_date").alias("week_start")
    units = F.col("quantity").cast("long")
    sold = sales(orders, items).select(
        "stock_code", week, units.alias("sold"), F.lit(0).alias("returned")
    )
    returned = get_distinct_returns(cancellations).select(
        "stock_code", week, F.lit(0), -units
    )
    return (
        sold.union(returned)
        .groupBy(*KEY)
        .agg(
            F.sum("sold").alias("units_sold"), F.sum("returned").alias("units_returned")
        )
        .join(products, "stock_code", "left_semi")
        .withColumn("net_units", F.col("units_sold") - F.col("units_returned"))
    )
