"""Match cancellations, which do not reference their original invoice, to earlier purchases."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import strip
from tillroll.marts.sales import sales
from tillroll.operators.cleaning import get_distinct_returns
from tillroll.operators.joins import lookup_join
from tillroll.operators.ordering import add_running_aggregates
from tillroll.runtime.scratch import checkpoint

CUSTOMER_PRODUCT_KEY = ("customer_id", "stock_code")
# Purchases have a null src_pos, so they sort before cancellations with the same timestamp.
TIME_ORDER = ("invoice_date", "src_pos", "item_id")


def match_returns(
    orders: DataFrame, items: DataFrame, cancellations: DataFrame
) -> DataFrame:
    """Match each cancellation line to the customer's latest purchase of the product at or before that time.

    This as-of join unions both sides into one timeline and forward-fills the latest purchase,
    which avoids generating all cancellation-purchase pairs.
    """
    returns = cancellations.select(
        "src_pos",
        *(strip(name).alias(name) for name in CUSTOMER_PRODUCT_KEY),
        "invoice_date",
    )
    purchase = F.struct("invoice_date", "item_id", "order_id", "unit_price").alias(
        "purchase"
    )
    purchases = _get_purchases_for_returns(returns, orders, items).select(
        *CUSTOMER_PRODUCT_KEY, "invoice_date", "item_id", purchase
    )
    timeline = returns.unionByName(purchases, allowMissingColumns=True)
    matched = add_running_aggregates(
        timeline,
        CUSTOMER_PRODUCT_KEY,
        TIME_ORDER,
        {"purchase": F.col("purchase")},
        fold=F.max,
    )
    return matched.filter(F.col("src_pos").isNotNull()).select(
        "src_pos",
        "purchase.item_id",
        "purchase.order_id",
        F.col("purchase.unit_price").alias("paid_price"),
        F.datediff(F.to_date("invoice_date"), F.to_date("purchase.invoice_date")).alias(
            "days_later"
        ),
    )


def allocate_returns(
    orders: DataFrame, items: DataFrame, cancellations: DataFrame
) -> DataFrame:
    """Allocate returned units to purchases in FIFO order and return the affected purchases.

    Returned units in excess of prior purchases are dropped. No iteration is needed: the total excess
    equals the largest deficit in the running balance of purchases minus returns, and the remaining
    units are allocated to the oldest purchases first.
    """
    units = F.col("quantity").cast("long")
    event_cols = [*CUSTOMER_PRODUCT_KEY, "invoice_date", "quantity"]
    returns = get_distinct_returns(
        cancellations.dropna(subset=list(CUSTOMER_PRODUCT_KEY))
    ).select(*event_cols, "src_pos")
    purchases = _get_purchases_for_returns(
        returns, orders, items.filter(F.col("quantity") > 0)
    ).select(*event_cols, "item_id")
    timeline = purchases.unionByName(returns, allowMissingColumns=True)
    quantities = {
        "bought": _clamp_non_negative(units),
        "given_back": _clamp_non_negative(-units),
    }
    running_totals = checkpoint(
        add_running_aggregates(timeline, CUSTOMER_PRODUCT_KEY, TIME_ORDER, quantities)
    )

    excess_units = _clamp_non_negative(F.max(F.col("given_back") - F.col("bought")))
    allocated = running_totals.groupBy(*CUSTOMER_PRODUCT_KEY).agg(
        (F.max("given_back") - excess_units).alias("placed")
    )
    returned_units = F.least(units, F.col("placed") - (F.col("bought") - units))
    return (
        lookup_join(
            running_totals.filter(F.col("item_id").isNotNull()),
            allocated,
            CUSTOMER_PRODUCT_KEY,
            "inner",
        )
        .filter(returned_units > 0)
        .select(
            "item_id",
            *CUSTOMER_PRODUCT_KEY,
            "quantity",
            returned_units.cast("int").alias("returned_units"),
            (units - returned_units).cast("int").alias("net_quantity"),
        )
    )


def _get_purchases_for_returns(
    returns: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Filter sales to the small set of customer-product pairs that have a return."""
    purchases = sales(orders.select("order_id", "customer_id", "invoice_date"), items)
    return checkpoint(
        lookup_join(
            purchases,
            returns.select(*CUSTOMER_PRODUCT_KEY).distinct(),
            CUSTOMER_PRODUCT_KEY,
            "left_semi",
        )
    )


def _clamp_non_negative(value: Column) -> Column:
    return F.greatest(value, F.lit(0))
