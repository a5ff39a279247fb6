"""Product jobs: ABC classification, pricing, buyer counts, stock code aliases and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.analytics import baskets, products
from tillroll.operators.cleaning import clean
from tillroll.sources.dataset import Dataset
from tillroll.warehouse import Warehouse


def product_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative revenue share."""
    return products.assign_abc_classes(Dataset(spark, data_dir).items)


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each product's price history as validity intervals."""
    data = Dataset(spark, data_dir)
    return products.build_price_history(data.orders, data.items)


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of weekly demand for each product."""
    data = Dataset(spark, data_dir)
    return products.estimate_price_elasticity(data.orders, data.items)


def approx_product_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write weekly sketches and use them to estimate distinct buyers per product and quarter."""
    data = Dataset(spark, data_dir)
    sketches = Warehouse.scratch(spark).table(products.BUYER_SKETCHES)
    sketches.replace_partitions(products.buyer_sketches(data.orders, data.items))
    return products.estimate_quarterly_buyers(sketches.read())


def product_code_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stock codes that identify the same product under different numbers or spellings."""
    return products.group_stock_codes(
        clean(Dataset(spark, data_dir).lines, recase=False)
    )


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in at least five orders, with confidence and lift."""
    return baskets.find_basket_pairs(Dataset(spark, data_dir).items)


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find itemsets of two to four products that are frequently ordered together."""
    return baskets.find_frequent_itemsets(Dataset(spark, data_dir).items)


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into connected components of the co-purchase graph."""
    return baskets.find_product_families(Dataset(spark, data_dir).items)
