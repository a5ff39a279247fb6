"""Evaluate logged predictions against actual customer churn and product sales."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import is_monday
from tillroll.marts.customer_features import CHURN_DAYS, last_order_day
from tillroll.marts.demand import compute_weekly_sales
from tillroll.marts.predictions import latest_forecasts, latest_scores
from tillroll.operators.joins import lookup_join
from tillroll.operators.ordering import add_running_aggregates

CHURN_THRESHOLD = 0.5


def label_churn_predictions(
    predictions: DataFrame, orders: DataFrame, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Return the latest score per run, customer and snapshot with a ``churned`` label, for known outcomes only.

    Orders are bucketed into blocks of ``churn_days``. A snapshot's churn window spans at most two blocks,
    so an equi-join to one block's last order and the next block's first order determines the label.
    """
    order_day = F.unix_date(F.to_date("invoice_date"))
    blocks = orders.groupBy(
        "customer_id", F.floor(order_day / churn_days).alias("block")
    ).agg(F.min(order_day).alias("first"), F.max(order_day).alias("last"))
    block_offset = F.col("ahead")
    boundary_orders = (
        blocks.withColumn("ahead", F.explode(F.lit([0, 1])))
        .groupBy("customer_id", (F.col("block") - block_offset).alias("block"))
        .agg(
            F.max(F.when(block_offset == 0, F.col("last"))).alias("last"),
            F.min(F.when(block_offset == 1, F.col("first"))).alias("next"),
        )
    )
    start_day = F.unix_date("snapshot_date")
    mature_predictions = predictions.filter(
        F.date_add("snapshot_date", churn_days - 1) <= last_order_day(orders)
    )
    scores = latest_scores(
        mature_predictions, ["run_id", "customer_id", "snapshot_date"]
    )
    has_order = (F.col("last") >= start_day) | (F.col("next") < start_day + churn_days)
    return lookup_join(
        scores.withColumn("block", F.floor(start_day / churn_days)),
        boundary_orders,
        ["customer_id", "block"],
    ).select(*scores.columns, (~F.coalesce(has_order, F.lit(False))).alias("churned"))


def compute_classifier_metrics(
    labelled_scores: DataFrame, keys: Sequence[str], threshold: float = CHURN_THRESHOLD
) -> DataFrame:
    """Compute confusion counts, precision, recall and exact ROC AUC of ``score`` against ``churned``."""
    positives = F.col("churned")
    negatives = F.col("stayed")
    counts_by_score = labelled_scores.groupBy(*keys, "score").agg(
        F.count_if(positives).alias("churned"), F.count_if(~positives).alias("stayed")
    )
    cumulative_counts = add_running_aggregates(
        counts_by_score, keys, ["score"], {"stayed_up_to": negatives}
    )
    predicted_churn = F.col("score") >= threshold

    def sum_if(condition: Column, value: Column) -> Column:
        return F.sum(F.when(condition, value).otherwise(0))

    tp = sum_if(predicted_churn, positives)
    fp = sum_if(predicted_churn, negatives)
    fn = sum_if(~predicted_churn, positives)
    concordant_pairs = F.sum(positives * (F.col("stayed_up_to") - negatives / 2))
    return cumulative_counts.groupBy(*keys).agg(
        F.sum(positives + negatives).alias("predictions"),
        tp.alias("true_positives"),
        fp.alias("false_positives"),
        fn.alias("false_negatives"),
        F.try_divide(tp, tp + fp).alias("precision_score"),
        F.try_divide(tp, tp + fn).alias("recall_score"),
        F.try_divide(
            concordant_pairs, F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("auc"),
    )


def compute_lift_deciles(labelled_scores: DataFrame) -> DataFrame:
    """Compute calibration and lift per run and score decile, with the highest scores in decile 1."""
    order_by = [F.desc("score"), "customer_id", "snapshot_date"]
    deciles = (
        add_running_aggregates(
            labelled_scores, ["run_id"], order_by, {"place": F.lit(1)}, totals=True
        )
        .groupBy(
            "run_id",
            F.expr("10 * (place - 1) div place_total + 1").cast("int").alias("decile"),
        )
        .agg(
            F.count("*").alias("predictions"),
            F.count_if("churned").alias("churned"),
            F.avg("score").alias("mean_score"),
        )
    )
    run_window = Window.partitionBy("run_id")
    churn_rate = F.col("churned") / F.col("predictions")
    total_churned = F.sum("churned").over(run_window)
    return deciles.withColumns(
        {
            "churn_rate": churn_rate,
            "lift": F.try_divide(
                churn_rate, total_churned / F.sum("predictions").over(run_window)
            ),
            "captured_share": F.try_divide(
                F.sum("churned").over(run_window.orderBy("decile")), total_churned
            ),
        }
    )


def compute_demand_metrics(
    predictions: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Compute each run's errors and interval coverage from its latest forecast per product and complete week."""
    key = ["run_id", "stock_code", "week_start"]
    is_complete_week = is_monday("week_start") & (
        F.date_add("week_start", 6) <= last_order_day(orders)
    )
    forecasts = latest_forecasts(
        predictions.dropna(subset=[*key, "predicted_units"]).filter(is_complete_week),
        key,
    )
    actual = F.zeroifnull("units_sold")
    lower = F.col("forecast_lower")
    upper = F.col("forecast_upper")
    error = (F.col("forecast_units") - actual).cast("double")
    in_interval = F.when(
        lower.isNotNull() & upper.isNotNull(), actual.between(lower, upper)
    )
    return (
        lookup_join(
            forecasts, compute_weekly_sales(orders, items), ["stock_code", "week_start"]
        )
        .groupBy("run_id")
        .agg(
            F.count("*").alias("predictions"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
            F.avg(error).alias("bias"),
            F.avg(in_interval.cast("int")).alias("coverage"),
        )
    )
