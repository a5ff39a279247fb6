"""Revenue reports by country and period. Orders with a null country are grouped under the empty string."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import month_start, quarter_start
from tillroll.functions.money import TOTAL_TYPE, rounded_ratio, total, line_amount
from tillroll.functions.text import null_to_empty
from tillroll.marts.sales import compute_order_totals, sales
from tillroll.operators.cleaning import DEFAULT_RULES, CleaningRules, clean
from tillroll.operators.normalize import add_line_totals
from tillroll.operators.ordering import top_per_group
from tillroll.runtime.scratch import checkpoint

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A double preserves cent precision for amounts up to this value.
_MAX_EXACT_DOUBLE_AMOUNT = 1e13


def compute_revenue_rollup(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate orders, exact distinct customers, units and revenue over a cube of country and month."""
    per_customer = (
        compute_order_totals(orders, items, keep_empty=False)
        .groupBy(
            null_to_empty("country").alias("country"),
            month_start("invoice_date").alias("month"),
            "customer_id",
        )
        .agg(
            F.count("*").alias("orders"),
            F.sum("units").alias("units"),
            F.sum("order_value").alias("revenue"),
        )
    )
    grains = F.lit(["country_month", "country", "month", "total"])
    cube = per_customer.cube("country", "month").agg(
        F.get(grains, F.grouping_id().cast("int")).alias("grain"),
        F.sum("orders").alias("order_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        F.sum("units").alias("units"),
        total("revenue").alias("revenue"),
    )
    return cube.select(
        "grain",
        null_to_empty("country").alias("country"),
        null_to_empty(F.date_format("month", "yyyy-MM")).alias("sale_month"),
        "order_count",
        "customer_count",
        "units",
        "revenue",
        rounded_ratio(F.col("revenue"), F.col("order_count"), 2)
        .cast(TOTAL_TYPE)
        .alias("avg_order_value"),
    )


def rank_top_products(
    orders: DataFrame, items: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` products by revenue for each country and quarter."""
    group_cols = [
        null_to_empty("country").alias("country"),
        quarter_start("invoice_date").alias("quarter_start"),
    ]
    totals = (
        sales(orders.select("order_id", *group_cols), items)
        .groupBy("country", "quarter_start", "stock_code")
        .agg(F.sum("quantity").alias("units"), total(line_amount()).alias("revenue"))
    )
    top_products = top_per_group(
        totals, ["country", "quarter_start"], [F.desc("revenue"), "stock_code"], top_n
    )
    return top_products.join(products, "stock_code", "left").select(
        "country",
        "quarter_start",
        "place",
        "stock_code",
        "description",
        "units",
        "revenue",
    )


def compute_order_value_quantiles(
    orders: DataFrame,
    items: DataFrame,
    quantiles: Mapping[str, float] = QUANTILES,
    accuracy: int = 2_000,
) -> DataFrame:
    """Return approximate quantiles per country, each an actual order value with rank error <= ``1 / accuracy``."""
    order_values = compute_order_totals(orders, items, keep_empty=False).select(
        null_to_empty("country").alias("country"),
        "order_value",
        F.col("order_value").cast("double").alias("estimate"),
    )
    approx_quantiles = F.percentile_approx(
        "estimate", list(quantiles.values()), accuracy
    )
    estimates = checkpoint(
        order_values.groupBy("country")
        .agg(F.count("*").alias("order_count"), approx_quantiles.alias("estimates"))
        .select(
            "country",
            "order_count",
            F.posexplode("estimates").alias("slot", "estimate"),
        )
    )
    value = F.col("estimate").cast(TOTAL_TYPE)
    is_lossy = F.abs("estimate") >= _MAX_EXACT_DOUBLE_AMOUNT
    if not estimates.filter(is_lossy).isEmpty():
        exact = (
            order_values.filter(is_lossy)
            .groupBy("country", "estimate")
            .agg(F.min("order_value").alias("exact"))
        )
        estimates = estimates.join(exact, ["country", "estimate"], "left")
        value = F.coalesce(F.col("exact").cast(TOTAL_TYPE), value)
    return estimates.groupBy("country", "order_count").agg(
        *(
            F.max(F.when(F.col("slot") == index, value)).alias(name)
            for index, name in enumerate(quantiles)
        )
    )


def compute_guest_share(
    raw_lines: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the share of otherwise valid sales that cleaning drops for a null customer ID, by month and country."""
    lines = add_line_totals(clean(raw_lines, replace(rules, keep_guests=True)))
    is_guest = F.col("customer_id").isNull()
    return (
        lines.dropna(subset=["line_total", "invoice_date"])
        .groupBy(
            month_start("invoice_date").alias("month_start"),
            null_to_empty("country").alias("country"),
        )
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(is_guest).alias("guest_lines"),
            total("line_total").alias("revenue"),
            total(F.when(is_guest, F.col("line_total"))).alias("guest_revenue"),
        )
        .withColumn(
            "revenue_share",
            F.try_divide(F.col("guest_revenue").cast("double"), "revenue"),
        )
    )
