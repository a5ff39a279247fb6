"""Data quality jobs that check incoming and stored data against the warehouse constraints."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import quality
from tillroll.operators.cleaning import clean
from tillroll.sources.dataset import Dataset
from tillroll.warehouse.schema import ORDER_ITEMS, ORDERS, SALES_TABLES


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the NOT NULL violations that loading the raw lines would cause."""
    return quality.find_missing_required_values(
        clean(Dataset(spark, data_dir).lines, recase=False)
    )


def check_value_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cleaned values that exceed their column's length limit or numeric range."""
    max_lengths = ORDERS.text_limits | ORDER_ITEMS.text_limits
    return quality.find_out_of_bounds_values(
        clean(Dataset(spark, data_dir).lines), max_lengths
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan foreign keys in the stored tables and prediction logs."""
    dataset = Dataset(spark, data_dir)
    foreign_keys = [
        (f"stored_{spec.name}", *fk)
        for spec in SALES_TABLES
        for fk in spec.parents.items()
    ]
    foreign_keys += [
        ("churn_predictions", "customer_id", "customers"),
        ("demand_predictions", "stock_code", "products"),
    ]
    violations = (
        quality.find_orphan_keys(
            dataset.table(child), child, column, dataset.table(f"stored_{parent}")
        )
        for child, column, parent in foreign_keys
    )
    return reduce(DataFrame.union, violations)


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the stored tables and prediction logs."""
    dataset = Dataset(spark, data_dir)
    keys = [(f"stored_{spec.name}", spec.key) for spec in SALES_TABLES] + [
        ("stored_orders", ("invoice_no",)),
        ("churn_predictions", ("customer_id", "snapshot_date")),
        ("demand_predictions", ("stock_code", "week_start")),
    ]
    return reduce(
        DataFrame.union,
        (
            quality.find_duplicate_keys(dataset.table(name), name, key)
            for name, key in keys
        ),
    )


def invoice_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices whose lines have conflicting customers, timestamps or countries."""
    return quality.find_invoice_conflicts(clean(Dataset(spark, data_dir).lines))


def reconcile_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile redelivered invoices line by line against the stored order items."""
    dataset = Dataset(spark, data_dir)
    return quality.reconcile_invoices(dataset.lines, dataset.orders, dataset.items)


def delivery_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of removed lines per delivery and flag spikes."""
    return quality.compute_delivery_alerts(Dataset(spark, data_dir).lines)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored order items priced far from their product's median price."""
    return quality.find_price_outliers(Dataset(spark, data_dir).items)
