"""Point-in-time customer features and churn labels.

Features use only orders and cancellations from before the snapshot date; only the label uses later data.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import timestamp_ntz_lit
from tillroll.functions.money import AMOUNT_TYPE, PRICE_TYPE, SHARE_TYPE, rounded_ratio
from tillroll.functions.text import strip
from tillroll.marts.sales import compute_order_totals
from tillroll.warehouse.store import Warehouse

CHURN_DAYS = 90
FEATURES = (
    "recency_days",
    "frequency",
    "monetary_value",
    "avg_order_value",
    "return_rate",
    "days_active",
)


def last_order_day(orders: DataFrame) -> Column:
    """Return the latest order date as a scalar subquery."""
    return orders.agg(F.to_date(F.max("invoice_date"))).scalar()


def compute_rfm(orders: DataFrame, items: DataFrame, snapshot: date) -> DataFrame:
    """Compute RFM metrics, average order value and days active for customers with orders before ``snapshot``."""
    history = (
        compute_order_totals(_filter_before(orders, snapshot), items)
        .groupBy("customer_id")
        .agg(
            F.to_date(F.min("invoice_date")).alias("first_day"),
            F.to_date(F.max("invoice_date")).alias("last_day"),
            F.count_distinct("invoice_no").alias("purchases"),
            F.sum("order_value").alias("spend"),
        )
    )
    return history.select("customer_id", *_rfm_columns(F.lit(snapshot)))


def compute_return_rates(
    orders: DataFrame, cancellations: DataFrame, snapshot: date
) -> DataFrame:
    """Compute the fraction of invoices that are cancellations for each customer with an order."""

    def count_invoices(df: DataFrame, alias: str) -> DataFrame:
        return (
            _filter_before(df, snapshot)
            .groupBy("customer_id")
            .agg(F.count_distinct("invoice_no").alias(alias))
        )

    return (
        count_invoices(orders, "purchases")
        .join(
            count_invoices(_strip_customer_ids(cancellations), "cancellations"),
            "customer_id",
            "left",
        )
        .fillna({"cancellations": 0})
        .select("*", _return_rate())
    )


def compute_churn_labels(
    orders: DataFrame, snapshots: Sequence[date], churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Label existing customers as churned if they place no order in the ``churn_days`` starting at each snapshot.

    The label is null until ``orders`` covers the full churn window.
    """
    snapshots = sorted(set(snapshots))
    order_days = _filter_before(orders, snapshots[-1] + timedelta(churn_days)).select(
        "customer_id", _invoice_day().alias("order_day")
    )
    history = _aggregate_history_as_of(
        order_days.withColumn("day", F.col("order_day")), snapshots, amounts=()
    )
    return history.select(
        "customer_id", "snapshot_date", _churn_label(orders, churn_days)
    )


def features(
    orders: DataFrame,
    items: DataFrame,
    cancellations: DataFrame,
    snapshots: Sequence[date],
    churn_days: int = CHURN_DAYS,
) -> DataFrame:
    """Compute the six features and the churn label for multiple snapshots, at roughly the cost of one."""
    snapshots = sorted(set(snapshots))

    def build_invoice_events(df: DataFrame, alias: str) -> DataFrame:
        first_seen = (
            _filter_before(df, snapshots[-1])
            .groupBy("customer_id", "invoice_no")
            .agg(F.min(_invoice_day()).alias("day"))
        )
        return first_seen.select("customer_id", "day", F.lit(1).alias(alias))

    spend_events = compute_order_totals(
        _filter_before(orders, snapshots[-1] + timedelta(churn_days)), items
    ).select(
        "customer_id",
        _invoice_day().alias("day"),
        _invoice_day().alias("order_day"),
        F.col("order_value").alias("spend"),
    )
    events = spend_events.unionByName(
        build_invoice_events(orders, "purchases"), allowMissingColumns=True
    ).unionByName(
        build_invoice_events(_strip_customer_ids(cancellations), "cancellations"),
        allowMissingColumns=True,
    )
    return (
        _aggregate_history_as_of(
            events, snapshots, amounts=("spend", "purchases", "cancellations")
        )
        .select(
            "*",
            *_rfm_columns(F.col("snapshot_date")),
            _return_rate(),
            _churn_label(orders, churn_days),
        )
        .select("customer_id", "snapshot_date", *FEATURES, "churn_label")
    )


def build_feature_mart(
    warehouse: Warehouse,
    orders: DataFrame,
    items: DataFrame,
    cancellations: DataFrame,
    snapshots: Sequence[date],
) -> DataFrame:
    """Overwrite only the given snapshot partitions of ``customer_features`` and return the full mart."""
    mart = warehouse.customer_features
    mart.replace_partitions(
        features(orders, items, cancellations, snapshots), also=snapshots
    )
    return mart.read()


def _invoice_day() -> Column:
    return F.to_date("invoice_date")


def _filter_before(df: DataFrame, cutoff: date) -> DataFrame:
    return df.filter(
        F.col("customer_id").isNotNull()
        & (F.col("invoice_date") < timestamp_ntz_lit(cutoff))
    )


def _strip_customer_ids(cancellations: DataFrame) -> DataFrame:
    """Trim customer IDs, which may still be padded because cancellations are split off before text cleaning."""
    return cancellations.withColumn("customer_id", strip("customer_id"))


def _aggregate_history_as_of(
    events: DataFrame, snapshots: Sequence[date], amounts: Sequence[str]
) -> DataFrame:
    """Compute cumulative ``amounts`` and the first, last and next ``order_day`` per customer and snapshot.

    Events are pre-aggregated into the periods between snapshots, so a customer's window has at most one
    row per snapshot regardless of order count. Period n ends at snapshot n (zero-based).
    """
    snapshot_dates = F.array(*map(F.lit, snapshots))
    period_cases = (
        F.when(F.col("day") < snapshot, index)
        for index, snapshot in enumerate(snapshots)
    )
    periods = events.groupBy(
        "customer_id", F.coalesce(*period_cases, F.lit(len(snapshots))).alias("period")
    ).agg(
        F.min("order_day").alias("first"),
        F.max("order_day").alias("last"),
        *(F.sum(a).alias(a) for a in amounts),
    )
    customer_window = Window.partitionBy("customer_id").orderBy("period")
    cumulative_window = customer_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    history = periods.select(
        "customer_id",
        "period",
        F.lead("period", default=len(snapshots))
        .over(customer_window)
        .alias("next_period"),
        F.min("first").over(cumulative_window).alias("first_day"),
        F.max("last").over(cumulative_window).alias("last_day"),
        F.min("first")
        .over(customer_window.rowsBetween(1, Window.unboundedFollowing))
        .alias("next_day"),
        *(
            F.zeroifnull(F.sum(name).over(cumulative_window)).alias(name)
            for name in amounts
        ),
    )
    effective_dates = F.slice(
        snapshot_dates, F.col("period") + 1, F.col("next_period") - F.col("period")
    )
    return history.filter(F.col("first_day").isNotNull()).withColumn(
        "snapshot_date", F.explode(effective_dates)
    )


def _rfm_columns(snapshot: Column) -> list[Column]:
    spend = F.zeroifnull("spend")
    return [
        F.datediff(snapshot, "last_day").alias("recency_days"),
        F.col("purchases").try_cast("int").alias("frequency"),
        spend.try_cast(AMOUNT_TYPE).alias("monetary_value"),
        rounded_ratio(spend, F.col("purchases"), 2)
        .try_cast(PRICE_TYPE)
        .alias("avg_order_value"),
        F.datediff("last_day", "first_day").alias("days_active"),
    ]


def _return_rate() -> Column:
    invoice_count = F.col("cancellations") + F.col("purchases")
    return (
        rounded_ratio(F.col("cancellations"), invoice_count, 4)
        .cast(SHARE_TYPE)
        .alias("return_rate")
    )


def _churn_label(orders: DataFrame, churn_days: int) -> Column:
    window_end = F.date_add("snapshot_date", churn_days - 1)
    is_churned = F.coalesce(F.col("next_day") > window_end, F.lit(True))
    return F.when(last_order_day(orders) >= window_end, is_churned).alias("churn_label")
