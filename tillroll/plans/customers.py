"""Customer jobs: the feature mart, its components, and retention and value reports."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.analytics import customers
from tillroll.marts import customer_features as features
from tillroll.marts import predictions
from tillroll.plans.settings import JULY, SNAPSHOT, SNAPSHOTS
from tillroll.runtime.scratch import checkpoint
from tillroll.sources.dataset import Dataset
from tillroll.warehouse import Warehouse


def customer_features(
    spark: SparkSession, data_dir: str, snapshots: Sequence[date] = SNAPSHOTS
) -> DataFrame:
    """Build the feature mart with six features and a churn label per customer and snapshot."""
    data = Dataset(spark, data_dir)
    return features.build_feature_mart(
        Warehouse.scratch(spark), data.orders, data.items, data.cancellations, snapshots
    )


def customer_rfm(
    spark: SparkSession, data_dir: str, snapshot: date = SNAPSHOT
) -> DataFrame:
    """Compute recency, frequency, monetary value, average order value and days active per customer."""
    data = Dataset(spark, data_dir)
    return features.compute_rfm(data.orders, data.items, snapshot)


def customer_return_rate(
    spark: SparkSession, data_dir: str, snapshot: date = SNAPSHOT
) -> DataFrame:
    """Compute the fraction of each customer's invoices that are cancellations."""
    data = Dataset(spark, data_dir)
    return features.compute_return_rates(data.orders, data.cancellations, snapshot)


def churn_label(
    spark: SparkSession, data_dir: str, snapshots: Sequence[date] = SNAPSHOTS
) -> DataFrame:
    """Label customers as churned if they placed no orders in the 90 days starting at each snapshot."""
    return features.compute_churn_labels(Dataset(spark, data_dir).orders, snapshots)


def apply_churn_scores(
    spark: SparkSession, data_dir: str, snapshots: Sequence[date] = SNAPSHOTS
) -> DataFrame:
    """Apply logged predictions to the feature mart and return each churn score with its source run."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.customer_features.replace_partitions(
        features.compute_churn_labels(data.orders, snapshots)
    )
    applied = predictions.apply_churn_scores(
        warehouse, data.churn_predictions, data.model_runs
    )
    scores = warehouse.customer_features.read().select(
        "customer_id", "snapshot_date", "churn_score"
    )
    return scores.join(
        applied.drop("churn_score"), ["customer_id", "snapshot_date"], "left"
    )


def customer_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's order history, revenue, distinct product count and top product."""
    data = Dataset(spark, data_dir)
    return customers.build_customer_overview(data.customers, data.orders, data.items)


def rfm_segments(
    spark: SparkSession, data_dir: str, snapshot: date = SNAPSHOT
) -> DataFrame:
    """Assign RFM scores and a segment to each customer."""
    return customers.assign_rfm_segments(
        checkpoint(customer_rfm(spark, data_dir, snapshot))
    )


def segment_migration(
    spark: SparkSession, data_dir: str, since: date = JULY, snapshot: date = SNAPSHOT
) -> DataFrame:
    """Compute customers' RFM segment transitions between two snapshots."""
    previous_rfm, current_rfm = (
        checkpoint(customer_rfm(spark, data_dir, as_of)) for as_of in (since, snapshot)
    )
    return customers.compute_segment_migration(previous_rfm, current_rfm)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first purchase month."""
    data = Dataset(spark, data_dir)
    return customers.compute_cohort_retention(data.orders, data.items)


def repurchase_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve for days until the next purchase."""
    return customers.compute_repurchase_survival(Dataset(spark, data_dir).orders)


def active_customers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active (trailing 30 and 90 days), new and lapsed customers per day."""
    return customers.count_daily_active_customers(Dataset(spark, data_dir).orders)


def revenue_at_risk(
    spark: SparkSession, data_dir: str, snapshot: date = date(2023, 9, 1)
) -> DataFrame:
    """Return the top 100 customers per country by expected revenue loss from churn."""
    data = Dataset(spark, data_dir)
    return customers.rank_revenue_at_risk(
        data.churn_predictions, data.customers, data.orders, data.items, snapshot
    )
