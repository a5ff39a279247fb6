"""Sales and returns reporting jobs."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.analytics import returns, revenue
from tillroll.marts import sales
from tillroll.sources.dataset import Dataset
from tillroll.warehouse import Warehouse


def publish_order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a denormalized fact table with one row per order line, partitioned by month, and read it back."""
    facts = sales.order_facts(**Dataset(spark, data_dir).sales_tables())
    return sales.publish_order_facts(Warehouse.scratch(spark), facts)


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, customers, units and revenue by country and month, with subtotals."""
    dataset = Dataset(spark, data_dir)
    return revenue.compute_revenue_rollup(dataset.orders, dataset.items)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by revenue per country and quarter."""
    dataset = Dataset(spark, data_dir)
    return revenue.rank_top_products(dataset.orders, dataset.items, dataset.products)


def approx_order_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and the 90th and 99th percentiles of order value per country."""
    dataset = Dataset(spark, data_dir)
    return revenue.compute_order_value_quantiles(dataset.orders, dataset.items)


def guest_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of guest sales (no customer ID) per month and country."""
    return revenue.compute_guest_share(Dataset(spark, data_dir).lines)


def match_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each cancellation line to the customer's latest purchase of the same product."""
    dataset = Dataset(spark, data_dir)
    return returns.match_returns(dataset.orders, dataset.items, dataset.cancellations)


def allocate_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate returned units to purchases in FIFO order and return the affected purchases."""
    dataset = Dataset(spark, data_dir)
    return returns.allocate_returns(
        dataset.orders, dataset.items, dataset.cancellations
    )
