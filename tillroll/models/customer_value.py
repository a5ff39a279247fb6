"""Forecast each customer's order count and spend using models trained on previous quarters."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import timestamp_ntz_lit
from tillroll.functions.money import total
from tillroll.marts.sales import compute_order_totals
from tillroll.models.registry import Run, log_runs, model_location
from tillroll.models.regression import weighted_sum, fit_huber_regression
from tillroll.runtime.frames import create_arrow_dataframe
from tillroll.runtime.parallel import run_in_parallel
from tillroll.runtime.scratch import checkpoint
from tillroll.runtime.tally import WriteMetrics
from tillroll.warehouse.store import Warehouse

# Lookback window of each feature, in periods before the snapshot.
LOOKBACK_PERIODS = (1, 2, 4, 8)
MEASURES = ("orders", "spend")
# Residuals above this multiple of the error scale are treated as outliers.
_HUBER_DELTA = 4
# Added to the seasonal ratio's numerator and denominator to shrink it towards 1 when there are few orders.
_PRIOR_ORDERS = 100
_MODEL_SCHEMA = "orders MAP<STRING, DOUBLE>, spend MAP<STRING, DOUBLE>, usual_order DOUBLE, season DOUBLE"


def forecast_value(
    warehouse: Warehouse,
    orders: DataFrame,
    items: DataFrame,
    snapshot: date,
    period_days: int = 90,
) -> DataFrame:
    """Forecast existing customers' ``expected_orders`` and ``expected_spend`` for ``period_days`` from ``snapshot``.

    History is split into periods of that length, counted back from the snapshot. Each customer-period is a
    training example for two regressions on the customer's trailing averages. Both are regularized towards a
    naive forecast that repeats the last period, whose spend is ``baseline_spend``. Both are seasonally adjusted
    by the ratio of actual to predicted orders one year earlier. The model is saved and the run is logged.
    """
    past_orders = orders.filter(
        F.col("customer_id").isNotNull()
        & (F.col("invoice_date") < timestamp_ntz_lit(snapshot))
    )
    age = (
        F.floor(
            (F.datediff(F.lit(snapshot), F.to_date("invoice_date")) - 1) / period_days
        )
        + 1
    )
    totals = WriteMetrics(orders=F.sum("orders"), spend=F.sum(F.abs("spend")))
    measures = F.count_distinct("invoice_no").alias("orders"), total(
        "order_value"
    ).alias("spend")
    periods = checkpoint(
        compute_order_totals(past_orders, items)
        .groupBy("customer_id", age.alias("age"))
        .agg(*measures),
        totals,
    )
    avg_order_value = float(totals["spend"] or 1) / (totals["orders"] or 1)
    examples = checkpoint(_build_examples(periods, avg_order_value))

    train_df = examples.filter("origin > 0")
    weights = run_in_parallel(
        warehouse.spark, [lambda name=name: _fit(train_df, name) for name in MEASURES]
    )
    mae_exprs = (
        F.avg(F.abs(F.col("spend") - pred)) * avg_order_value
        for pred in (_predict(weights[1]), F.col("spend_1"))
    )
    summary = train_df.agg(
        _seasonal_factor(weights[0], round(365 / period_days)), F.count("*"), *mae_exprs
    )
    metrics = (
        summary.toDF("season", "train_rows", "spend_mae", "baseline_mae")
        .first()
        .asDict()
    )
    seasonal_factor = metrics["season"]
    run = Run(
        "customer_value",
        metrics,
        {"snapshot": snapshot, "period_days": period_days, "weights": weights},
    )
    model_df = create_arrow_dataframe(
        warehouse.spark, [(*weights, avg_order_value, seasonal_factor)], _MODEL_SCHEMA
    )
    model_df.write.json(model_location(warehouse, run.run_id))
    log_runs(warehouse, [run])
    return examples.filter("origin = 0").select(
        "customer_id",
        "baseline_spend",
        (_predict(weights[0]) * seasonal_factor).alias("expected_orders"),
        (_predict(weights[1]) * seasonal_factor * avg_order_value).alias(
            "expected_spend"
        ),
    )


def _build_examples(periods: DataFrame, avg_order_value: float) -> DataFrame:
    """Build one row per customer and forecast ``origin``, with that period's targets and the trailing averages.

    Spend is normalized by average order value. Each customer's history array has at most one entry per
    period, so its size is bounded by the date range.
    """
    history = F.sort_array(F.collect_list(F.struct("age", *MEASURES))).alias("history")
    oldest_age = F.element_at("history", -1)["age"]
    origin = F.col("origin")

    def sum_measure(name: str, min_age: Column, max_age: Column) -> Column:
        values = F.filter(
            "history", lambda period: period["age"].between(min_age, max_age)
        )[name]
        amount = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
        return amount / avg_order_value if name == "spend" else amount

    trailing_averages = {
        f"{name}_{lookback}": sum_measure(name, origin + 1, origin + lookback)
        / F.least(F.lit(lookback), oldest_age - origin)
        for name in MEASURES
        for lookback in LOOKBACK_PERIODS
    }
    latest_period = F.col("history")[0]
    return (
        periods.groupBy("customer_id")
        .agg(history)
        .withColumn("origin", F.explode(F.sequence(F.lit(0), oldest_age - 1)))
        .withColumn(
            "baseline_spend",
            F.when(latest_period["age"] == 1, latest_period["spend"]).otherwise(0),
        )
        .withColumns(
            trailing_averages
            | {name: sum_measure(name, origin, origin) for name in MEASURES}
        )
        .drop("history")
    )


def _fit(train_df: DataFrame, target: str) -> dict[str, float]:
    """Fit a Huber regression. Orders use only order features; spend is noisier, so it uses both feature sets."""
    feature_cols = [
        f"{name}_{lookback}"
        for name in dict.fromkeys(("orders", target))
        for lookback in LOOKBACK_PERIODS
    ]
    scale = F.sqrt(F.greatest(*map(F.abs, feature_cols)) + 1)
    prior = dict.fromkeys(feature_cols, 0.0) | {f"{target}_1": 1.0}
    return fit_huber_regression(
        train_df, F.col(target), prior, 1 / (scale * scale), _HUBER_DELTA * scale
    )


def _seasonal_factor(weights: dict[str, float], origin: int) -> Column:
    """Return an aggregate expression for the smoothed ratio of actual to predicted orders in one period."""
    actual, expected = (
        F.when(F.col("origin") == origin, orders)
        for orders in (F.col("orders"), _predict(weights))
    )
    return F.round(
        (F.zeroifnull(F.sum(actual)) + _PRIOR_ORDERS)
        / (F.zeroifnull(F.sum(expected)) + _PRIOR_ORDERS),
        6,
    )


def _predict(weights: dict[str, float]) -> Column:
    return F.greatest(weighted_sum(weights), F.lit(0.0))
