"""Jobs that train, explain, evaluate and monitor models."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import month_starts
from tillroll.marts import customer_features
from tillroll.models import (
    churn,
    customer_value,
    cycle,
    drift,
    evaluation,
    explain,
    recommending,
    registry,
    segments,
)
from tillroll.plans.settings import APRIL, JULY, SNAPSHOT, SNAPSHOTS
from tillroll.runtime.scratch import checkpoint
from tillroll.sources.dataset import Dataset
from tillroll.warehouse import Warehouse


def _build_feature_warehouse(
    spark: SparkSession, data_dir: str, snapshots: Sequence[date]
) -> Warehouse:
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    customer_features.build_feature_mart(
        warehouse, data.orders, data.items, data.cancellations, snapshots
    )
    return warehouse


def churn_score(
    spark: SparkSession,
    data_dir: str,
    train_date: date = JULY,
    snapshot: date = SNAPSHOT,
) -> DataFrame:
    """Predict each current customer's churn probability with a model trained on an earlier snapshot."""
    warehouse = _build_feature_warehouse(spark, data_dir, [train_date, snapshot])
    model = churn.load_model(warehouse, churn.train(warehouse, train_date))
    return churn.score_snapshots(warehouse, model, [snapshot]).select(
        "customer_id", "snapshot_date", "churn_score"
    )


def tune_churn_model(
    spark: SparkSession,
    data_dir: str,
    train_date: date = APRIL,
    val_date: date = JULY,
    snapshot: date = SNAPSHOT,
) -> DataFrame:
    """Score the validation and current snapshots with the best of six linear and tree-based churn models."""
    warehouse = _build_feature_warehouse(
        spark, data_dir, [train_date, val_date, snapshot]
    )
    run, model = churn.tune(warehouse, train_date, val_date)
    return model.score(
        warehouse.customer_features.read(partitions=[val_date, snapshot])
    ).select(
        "customer_id",
        "snapshot_date",
        F.col("score").alias("churn_score"),
        F.lit(run.parameters["candidate"]).alias("candidate"),
        F.lit(run.metrics["validation_auc"]).cast("double").alias("validation_auc"),
    )


def explain_churn_scores(
    spark: SparkSession,
    data_dir: str,
    train_date: date = JULY,
    snapshot: date = SNAPSHOT,
) -> DataFrame:
    """Decompose each random forest churn score into feature contributions and identify the main reason."""
    warehouse = _build_feature_warehouse(spark, data_dir, [train_date, snapshot])
    model_path = registry.model_location(
        warehouse, churn.train(warehouse, train_date, churn.FOREST_CONFIG)
    )
    return explain.explain(
        warehouse.customer_features.read(partitions=[snapshot]), model_path
    )


def retrain_on_drift(
    spark: SparkSession, data_dir: str, drift_threshold: float = 0.5
) -> DataFrame:
    """Run the monthly model cycle from May onward and report drift, retraining decisions and scores."""
    months = month_starts(date(2023, 5, 1), SNAPSHOTS[-1])
    return cycle.run_cycle(
        _build_feature_warehouse(spark, data_dir, SNAPSHOTS), months, drift_threshold
    ).drop("run_id")


def customer_clusters(
    spark: SparkSession, data_dir: str, snapshot: date = SNAPSHOT
) -> DataFrame:
    """Cluster customers into five segments using RFM features."""
    data = Dataset(spark, data_dir)
    rfm = customer_features.compute_rfm(data.orders, data.items, snapshot)
    return segments.cluster_customers(Warehouse.scratch(spark), rfm)


def forecast_customer_value(
    spark: SparkSession, data_dir: str, snapshot: date = SNAPSHOT
) -> DataFrame:
    """Forecast each customer's purchase count and spend for the 90 days starting at the snapshot."""
    data = Dataset(spark, data_dir)
    return customer_value.forecast_value(
        Warehouse.scratch(spark), data.orders, data.items, snapshot
    )


def recommend_products(
    spark: SparkSession, data_dir: str, snapshot: date = SNAPSHOT
) -> DataFrame:
    """Recommend ten products per customer, excluding any they purchased before the snapshot."""
    data = Dataset(spark, data_dir)
    return recommending.recommend(
        Warehouse.scratch(spark), data.orders, data.items, snapshot
    )


def churn_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and AUC for each logged churn run and record them in the run log."""
    data = Dataset(spark, data_dir)
    labeled_predictions = evaluation.label_churn_predictions(
        data.churn_predictions, data.orders
    )
    metrics = checkpoint(
        evaluation.compute_classifier_metrics(labeled_predictions, ["run_id"])
    )
    parameters = {
        "churn_days": customer_features.CHURN_DAYS,
        "threshold": evaluation.CHURN_THRESHOLD,
    }
    registry.log_evaluations(Warehouse.scratch(spark), metrics, "churn", parameters)
    return metrics


def demand_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics and interval coverage for each logged forecast run and record them in the run log."""
    data = Dataset(spark, data_dir)
    metrics = checkpoint(
        evaluation.compute_demand_metrics(
            data.demand_predictions, data.orders, data.items
        )
    )
    registry.log_evaluations(
        Warehouse.scratch(spark),
        metrics,
        "demand",
        {"weeks": "finished, Monday to Sunday"},
    )
    return metrics


def churn_lift_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calibration and lift by score decile for each logged churn run."""
    data = Dataset(spark, data_dir)
    return evaluation.compute_lift_deciles(
        evaluation.label_churn_predictions(data.churn_predictions, data.orders)
    )


def score_drift_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index (PSI) of each model's logged scores against its first snapshot."""
    data = Dataset(spark, data_dir)
    reports = drift.score_drift(data.churn_predictions, data.model_runs)
    return drift.file_reports(Warehouse.scratch(spark), reports, F.col("model_name"))


def feature_drift_psi(
    spark: SparkSession, data_dir: str, snapshots: Sequence[date] = SNAPSHOTS
) -> DataFrame:
    """Compute the monthly PSI of each customer feature against the first snapshot."""
    warehouse = _build_feature_warehouse(spark, data_dir, snapshots)
    reports = drift.feature_drift(warehouse.customer_features.read(), min(snapshots))
    return drift.file_reports(
        warehouse, reports, F.concat(F.lit("feature:"), "feature")
    )


def best_model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's top three finished runs, with metrics and parameters parsed from JSON."""
    return registry.best_runs(Dataset(spark, data_dir).model_runs)
