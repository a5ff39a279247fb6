"""Weekly demand jobs: mart builds, incremental updates and forecasting."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.analytics.baskets import find_product_families
from tillroll.functions.dates import timestamp_ntz_lit
from tillroll.marts import demand, predictions
from tillroll.models import forecasting, hierarchy, pooled_demand
from tillroll.sources.dataset import Dataset
from tillroll.warehouse import Warehouse


def _load_weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    data = Dataset(spark, data_dir)
    return demand.compute_weekly_sales(data.orders, data.items)


def raw_to_weekly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units and revenue per product and week directly from raw invoice lines."""
    return demand.compute_weekly_sales_from_lines(Dataset(spark, data_dir).lines)


def demand_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the demand mart from stored orders, with units and revenue per product and week."""
    data = Dataset(spark, data_dir)
    mart = demand.build_demand_mart(Warehouse.scratch(spark), data.orders, data.items)
    return mart.select("demand_id", "stock_code", "week_start", "units_sold", "revenue")


def merge_demand_weekly(
    spark: SparkSession, data_dir: str, cutoff: date = date(2023, 10, 1)
) -> DataFrame:
    """Build weekly demand as of ``cutoff``, merge in later loads and label each row with its merge outcome."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    in_initial_load = F.col("created_at").isNull() | (
        F.col("created_at") < timestamp_ntz_lit(cutoff)
    )
    demand.merge_new_orders(warehouse, data.orders.filter(in_initial_load), data.items)
    merge_id = demand.merge_new_orders(warehouse, data.orders, data.items)
    outcome = F.when(F.col("first_merge") == merge_id, "inserted").when(
        F.col("last_merge") == merge_id, "updated"
    )
    mart = warehouse.table(demand.RUNNING_DEMAND).read()
    return mart.withColumn("outcome", outcome.otherwise("unchanged")).drop(
        "first_merge", "last_merge"
    )


def net_demand_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly units per product, net of returns."""
    data = Dataset(spark, data_dir)
    return demand.compute_net_weekly_sales(
        data.orders, data.items, data.cancellations, data.products
    )


def apply_demand_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert logged forecasts into the demand mart and return the updated mart."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    demand.build_demand_mart(warehouse, data.orders, data.items)
    predictions.apply_demand_forecasts(
        warehouse, data.demand_predictions, data.model_runs, data.products
    )
    return warehouse.demand_weekly.read().drop("demand_id")


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly units per product with an eight-week moving average forecast and prediction interval."""
    mart = forecasting.build_forecast_mart(
        Warehouse.scratch(spark), _load_weekly_sales(spark, data_dir)
    )
    return mart.drop("demand_id", "revenue")


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each product's eight-week moving average forecast against a naive previous-week baseline."""
    return forecasting.backtest(
        forecasting.moving_mean_forecast(
            _load_weekly_sales(spark, data_dir).drop("revenue")
        )
    )


def demand_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next week's units using exponential smoothing with the best-fitting alpha per product."""
    return forecasting.smooth(_load_weekly_sales(spark, data_dir))


def reconcile_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile next week's unit forecasts across the product, product family and store levels."""
    return hierarchy.reconcile(
        _load_weekly_sales(spark, data_dir),
        find_product_families(Dataset(spark, data_dir).items),
    )


def demand_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each product's demand as smooth, erratic, intermittent or lumpy."""
    return forecasting.classify_demand_patterns(_load_weekly_sales(spark, data_dir))


def learned_demand_forecast(
    spark: SparkSession, data_dir: str, first_week: date = date(2023, 12, 4)
) -> DataFrame:
    """Forecast four weeks of demand with prediction intervals, using one model trained on all products."""
    return pooled_demand.forecast(
        Warehouse.scratch(spark), _load_weekly_sales(spark, data_dir), first_week
    )
