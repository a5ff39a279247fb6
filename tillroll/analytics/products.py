"""Product reports: ABC classification, pricing, distinct buyers and stock code aliases."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import quarter_start, week_start
from tillroll.functions.money import PRICE_TYPE, rounded_ratio, total, line_amount
from tillroll.functions.text import ascii_upper
from tillroll.marts.demand import compute_weekly_sales
from tillroll.marts.sales import sales
from tillroll.operators.cleaning import title_case_descriptions
from tillroll.operators.components import connected_components
from tillroll.operators.joins import lookup_join
from tillroll.operators.ordering import add_running_aggregates
from tillroll.runtime.scratch import checkpoint
from tillroll.warehouse.schema import TableSpec

BUYER_SKETCHES = TableSpec(
    "buyer_sketches",
    {"stock_code": "STRING", "week_start": "DATE", "buyers": "BINARY"},
    key=("week_start", "stock_code"),
    partition_by="week_start",
    comment="A HyperLogLog sketch of each product's buyers in each week",
)


def assign_abc_classes(
    items: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products by revenue and assign ABC classes by the cumulative share of higher-ranked products."""
    revenues = (
        items.filter(F.col("stock_code").isNotNull())
        .groupBy("stock_code")
        .agg(total(line_amount()).alias("revenue"))
        .filter(F.col("revenue") > 0)
    )
    running_sums = {"place": F.lit(1), "so_far": F.col("revenue")}
    ranked = add_running_aggregates(
        revenues, [], [F.desc("revenue"), "stock_code"], running_sums, totals=True
    )
    running_total, grand_total = (
        F.col(name).cast("decimal(33,2)") for name in ("so_far", "so_far_total")
    )
    prior_total_x100 = (running_total - F.col("revenue")) * 100
    return ranked.select(
        "stock_code",
        "revenue",
        "place",
        (running_total.cast("double") / grand_total.cast("double")).alias(
            "running_share"
        ),
        F.when(prior_total_x100 < grand_total * a_percent, "A")
        .when(prior_total_x100 < grand_total * b_percent, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def build_price_history(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each product's most frequent daily line-item price. Ties go to the highest."""
    daily_prices = (
        sales(orders, items)
        .groupBy("stock_code", F.to_date("invoice_date").alias("day"), "unit_price")
        .count()
        .groupBy("stock_code", "day")
        .agg(F.max(F.struct("count", "unit_price"))["unit_price"].alias("unit_price"))
    )
    window = Window.partitionBy("stock_code").orderBy("day")
    price_changes = daily_prices.withColumns(
        {
            "is_change": ~F.lag("unit_price")
            .over(window)
            .eqNullSafe(F.col("unit_price")),
            "day_no": F.row_number().over(window),
            "days": F.count("*").over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    ).filter("is_change")
    return price_changes.select(
        "stock_code",
        F.col("day").alias("valid_from"),
        F.lead("day").over(window).alias("valid_to"),
        "unit_price",
        (
            F.coalesce(F.lead("day_no").over(window), F.col("days") + 1)
            - F.col("day_no")
        ).alias("selling_days"),
    )


def estimate_price_elasticity(
    orders: DataFrame, items: DataFrame, min_weeks: int = 8
) -> DataFrame:
    """Estimate each product's elasticity as the least-squares slope of log weekly units on log weekly mean price."""
    paid_items = items.filter((F.col("quantity") > 0) & (F.col("unit_price") > 0))
    mean_price = rounded_ratio(F.col("revenue"), F.col("units_sold"), 2).cast(
        PRICE_TYPE
    )
    return (
        compute_weekly_sales(orders, paid_items)
        .withColumn("price", mean_price)
        .groupBy("stock_code")
        .agg(
            F.count("*").alias("weeks"),
            (F.min("price") < F.max("price")).alias("price_moved"),
            F.regr_slope(F.ln("units_sold"), F.ln("price")).alias("slope"),
        )
        .filter((F.col("weeks") >= min_weeks) & F.col("price_moved"))
        .select(
            "stock_code",
            "weeks",
            F.col("slope").try_cast("decimal(18,4)").alias("elasticity"),
        )
    )


def buyer_sketches(
    orders: DataFrame, items: DataFrame, precision: int = 14
) -> DataFrame:
    """Build the rows for ``BUYER_SKETCHES``. Each HyperLogLog sketch uses a few bytes per buyer, up to 8 KB."""
    return (
        sales(orders.filter(F.col("customer_id").isNotNull()), items)
        .groupBy("stock_code", week_start("invoice_date").alias("week_start"))
        .agg(F.hll_sketch_agg(F.xxhash64("customer_id"), precision).alias("buyers"))
    )


def estimate_quarterly_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per product and quarter by merging the weekly sketches."""
    return sketches.groupBy(
        "stock_code", quarter_start("week_start").alias("quarter_start")
    ).agg(
        F.count("*").alias("selling_weeks"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyers_estimate"),
    )


def group_stock_codes(lines: DataFrame) -> DataFrame:
    """Group stock codes that differ only in case or share a description. ``lines`` must already be trimmed."""
    counts = (
        lines.filter(F.col("stock_code").isNotNull())
        .groupBy("stock_code", "description")
        .count()
    )
    code_descriptions = checkpoint(title_case_descriptions(counts))

    def make_key(kind: str, value: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), value.alias("value"))

    match_keys = F.array(
        make_key("code", ascii_upper("stock_code")),
        make_key("name", F.nullif("description", F.lit(""))),
    )
    keyed_codes = code_descriptions.select(
        F.col("stock_code").alias("a"), F.inline(match_keys)
    )
    # Link each code to the smallest code with the same match key, which connects them without generating all pairs.
    min_codes = keyed_codes.groupBy("kind", "value").agg(F.min("a").alias("b"))
    components = connected_components(
        lookup_join(keyed_codes, min_codes, ["kind", "value"], "inner")
    )

    codes = checkpoint(
        code_descriptions.groupBy("stock_code")
        .agg(F.sum("count").alias("lines"))
        .join(components.toDF("stock_code", "component"), "stock_code", "left")
        .select(
            "stock_code",
            F.coalesce("component", "stock_code").alias("group_code"),
            "lines",
        )
    )
    sizes = codes.groupBy("group_code").agg(
        F.count("*").alias("group_size"), F.sum("lines").alias("group_lines")
    )
    return lookup_join(codes.drop("lines"), sizes, ["group_code"], "inner")
