"""Hierarchical forecast reconciliation across the store, family and product levels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.models.forecasting import smooth
from tillroll.operators.joins import lookup_join
from tillroll.runtime.scratch import materialize

STORE = "store"
FAMILY = "family"
PRODUCT = "product"
_NODE_KEY = ("grain", "family_code", "stock_code")


def reconcile(weekly_sales: DataFrame, families: DataFrame) -> DataFrame:
    """Forecast next week's ``base_units`` per series by exponential smoothing, and add top-down ``reconciled_units``.

    Aggregates are less noisy, so the store forecast is left unchanged. It is allocated to families, and then
    to each family's products, in proportion to their base forecasts, or equally if all are 0.
    Codes that are rolled up at a given grain are set to the empty string.
    """
    empty_code = F.lit("")
    family_code = F.col("family_code")
    stock_code = F.col("stock_code")

    def build_node(grain: str, *codes: Column) -> Column:
        return F.struct(
            *(
                value.alias(name)
                for name, value in zip(_NODE_KEY, (F.lit(grain), *codes), strict=True)
            )
        )

    nodes = F.array(
        build_node(STORE, empty_code, empty_code),
        build_node(FAMILY, family_code, empty_code),
        build_node(PRODUCT, family_code, stock_code),
    )
    series = (
        weekly_sales.join(families.select("stock_code", "family_code"), "stock_code")
        .withColumn("node", F.explode(nodes))
        .groupBy(F.col("node").alias("stock_code"), "week_start")
        .agg(F.sum("units_sold").alias("units_sold"))
    )
    base_units = F.greatest("next_units", F.lit(0.0)).alias("base_units")
    forecasts = materialize(
        smooth(series, min_weeks=1).select("stock_code.*", base_units)
    )

    store_forecast = forecasts.filter(F.col("grain") == STORE).withColumn(
        "reconciled_units", F.col("base_units")
    )
    family_forecasts = materialize(
        _allocate_to_children(
            store_forecast, forecasts.filter(F.col("grain") == FAMILY), "stock_code"
        )
    )
    product_forecasts = _allocate_to_children(
        family_forecasts, forecasts.filter(F.col("grain") == PRODUCT), "family_code"
    )
    return store_forecast.union(family_forecasts).union(product_forecasts)


def _allocate_to_children(
    parents: DataFrame, children: DataFrame, join_key: str
) -> DataFrame:
    """Allocate each parent's reconciled forecast to the children that share its ``join_key``."""
    child_totals = children.groupBy(join_key).agg(
        F.sum("base_units").alias("all_base"), F.count("*").alias("siblings")
    )
    allocation_totals = child_totals.join(
        parents.select(join_key, "reconciled_units"), join_key
    )
    share = F.coalesce(F.try_divide("base_units", "all_base"), 1 / F.col("siblings"))
    joined = lookup_join(children, allocation_totals, [join_key], "inner")
    return joined.select(
        *_NODE_KEY,
        "base_units",
        (share * F.col("reconciled_units")).alias("reconciled_units")
    )
