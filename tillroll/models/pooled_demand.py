"""Pooled demand model trained across all products.

Most products have too few sales to estimate seasonality or a lookback window individually. A single
regression is therefore fitted on all earlier weeks to weight a product's moving averages and the
store-wide seasonal change over the same weeks of the previous year. Prediction intervals come from
the residuals of a separate fit that holds out the most recent weeks.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import accumulate
from statistics import fmean

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.models.forecasting import (
    HISTORY_WEEKS,
    INTERVAL_Z_SCORE,
    fill_missing_weeks,
    round_units,
)
from tillroll.models.registry import Run, log_runs, model_location
from tillroll.models.regression import weighted_sum, fit_huber_regression
from tillroll.runtime.frames import create_arrow_dataframe
from tillroll.runtime.parallel import run_in_parallel
from tillroll.runtime.scratch import checkpoint
from tillroll.warehouse.store import Warehouse

WINDOW_WEEKS = (2, HISTORY_WEEKS, 26)
# The weights are regularised towards a simple eight-week moving average.
PRIOR_WEIGHTS = {"baseline_units": 1.0} | {
    f"{kind}_{span}": 0.0 for kind in ("level", "swing") for span in WINDOW_WEEKS
}
# Residuals larger than this multiple of the error scale are treated as outliers.
_HUBER_DELTA = 20
# The largest value that fits in the mart's columns.
_MAX_UNITS = 2**31 - 1
_MODEL_SCHEMA = "weights MAP<STRING, DOUBLE>, lower_error DOUBLE, upper_error DOUBLE"


@dataclass(frozen=True)
class DemandModel:
    """Weights for the features in ``PRIOR_WEIGHTS``, and the scaled errors that define the prediction interval."""

    weights: Mapping[str, float]
    lower_error: float
    upper_error: float

    def forecast_columns(self) -> list[Column]:
        """Return expressions that compute the forecast and its bounds from the feature columns."""
        prediction = _predict(self.weights)
        errors = {
            "forecast_units": 0.0,
            "forecast_lower": self.lower_error,
            "forecast_upper": self.upper_error,
        }
        return [
            round_units(
                F.least(
                    prediction + error * _error_scale(prediction), F.lit(_MAX_UNITS)
                )
            ).alias(name)
            for name, error in errors.items()
        ]

    def save(self, spark: SparkSession, location: str) -> None:
        create_arrow_dataframe(
            spark, [(self.weights, self.lower_error, self.upper_error)], _MODEL_SCHEMA
        ).write.json(location)

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> DemandModel:
        return cls(*spark.read.schema(_MODEL_SCHEMA).json(location).first())


def forecast(
    warehouse: Warehouse,
    weekly_sales: DataFrame,
    first_week: date,
    horizon: int = 4,
    half_life_weeks: float = 52,
    coverage: float = 0.95,
) -> DataFrame:
    """Forecast ``horizon`` weeks starting at ``first_week`` (a Monday), training on all earlier weeks.

    Sample weights decay with age, halving every ``half_life_weeks``. The model is saved and logged,
    and the forecasts are upserted into ``demand_weekly`` and returned.
    """
    if first_week.weekday():
        raise ValueError(f"Weeks start on Monday, which {first_week} is not")
    spark = warehouse.spark
    cutoff_week = first_week - timedelta(weeks=1)
    weekly_sales = weekly_sales.filter(F.col("week_start") < first_week).select(
        "stock_code", "week_start", "units_sold"
    )
    examples = _build_examples(checkpoint(weekly_sales), cutoff_week, horizon)
    recency_weight = F.pow(
        0.5, F.datediff(F.lit(cutoff_week), "week_start") / (7 * half_life_weeks)
    )
    labelled = examples.filter(F.col("week_start") < first_week).withColumn(
        "freshness", recency_weight
    )
    is_holdout = F.col("week_start") >= first_week - timedelta(weeks=horizon)

    weights, (bounds, metrics) = run_in_parallel(
        spark,
        [
            lambda: _fit(labelled),
            lambda: _validate(
                labelled.filter(is_holdout),
                _fit(labelled.filter(~is_holdout)),
                coverage,
            ),
        ],
    )
    parameters = {
        "first_week": first_week,
        "horizon": horizon,
        "half_life_weeks": half_life_weeks,
        "coverage": coverage,
    }
    run = Run("demand_pooled", metrics, parameters | {"weights": weights})
    location = model_location(warehouse, run.run_id)
    DemandModel(weights, *bounds).save(spark, location)

    forecast_columns = DemandModel.load(spark, location).forecast_columns()
    future_examples = examples.filter(F.col("origin") == cutoff_week)
    forecasts = checkpoint(
        future_examples.select(
            "stock_code", "week_start", "baseline_units", *forecast_columns
        )
    )
    warehouse.demand_weekly.merge(forecasts)
    log_runs(warehouse, [run])
    return forecasts


def _build_examples(
    weekly_sales: DataFrame, cutoff_week: date, horizon: int
) -> DataFrame:
    """Build one row per product, ``origin`` and horizon step, with features as of the origin and ``actual`` units."""
    product_window = Window.partitionBy("stock_code").orderBy("week_start")

    def trailing_window(weeks: int) -> Window:
        return product_window.rowsBetween(1 - weeks, Window.currentRow)

    moving_averages = checkpoint(
        fill_missing_weeks(weekly_sales, cutoff_week).select(
            "stock_code",
            F.col("week_start").alias("origin"),
            (
                F.sum("units_sold").over(trailing_window(HISTORY_WEEKS)) / HISTORY_WEEKS
            ).alias("baseline_units"),
            *(
                F.avg("units_sold").over(trailing_window(span)).alias(f"level_{span}")
                for span in WINDOW_WEEKS
            ),
            F.array(
                *(
                    F.lead("units_sold", step).over(product_window)
                    for step in range(1, horizon + 1)
                )
            ).alias("future"),
        )
    )

    units_by_week = dict(
        weekly_sales.groupBy("week_start").agg(F.sum(F.abs("units_sold"))).collect()
    )
    num_weeks = (cutoff_week - min(units_by_week, default=cutoff_week)).days // 7 + 1
    store_units = {
        week: units_by_week.get(week, 0)
        for week in (cutoff_week - timedelta(weeks=lag) for lag in range(num_weeks))
    }
    seasonal_changes = create_arrow_dataframe(
        weekly_sales.sparkSession,
        [
            (
                origin,
                step,
                [
                    _seasonal_change(store_units, origin, step, span)
                    for span in WINDOW_WEEKS
                ],
            )
            for origin in store_units
            for step in range(1, horizon + 1)
        ],
        "origin DATE, ahead INT, swings ARRAY<DOUBLE>",
    )
    # Safe to broadcast: seasonal_changes has only num_weeks * horizon rows.
    return moving_averages.join(F.broadcast(seasonal_changes), "origin").withColumns(
        {
            "week_start": F.date_add("origin", F.col("ahead") * 7),
            "actual": F.element_at("future", F.col("ahead")),
            **{
                f"swing_{span}": F.col(f"level_{span}") * F.col("swings")[i]
                for i, span in enumerate(WINDOW_WEEKS)
            },
        }
    )


def _seasonal_change(
    store_units: Mapping[date, int], origin: date, step: int, span: int
) -> float:
    """Return the prior-year change in store units from the ``span`` weeks ending at the origin to the target period.

    The target period is the three weeks centred on the target week. The difference in means is divided by
    their sum, so it ranges from -1 to 1. It is 0 when prior-year data is missing.
    """

    def get_prior_year_units(offsets: Iterable[int]) -> list[int]:
        return [
            store_units[week]
            for offset in offsets
            if (week := origin + timedelta(weeks=offset - 52)) in store_units
        ]

    base_units = get_prior_year_units(range(1 - span, 1))
    target_units = get_prior_year_units(range(step - 1, step + 2))
    if not base_units or not target_units or not any(base_units + target_units):
        return 0.0
    return (fmean(target_units) - fmean(base_units)) / (
        fmean(target_units) + fmean(base_units)
    )


def _fit(examples: DataFrame) -> dict[str, float]:
    """Fit the regression weights.

    Variance grows with volume, so high-volume products get lower sample weights and a larger Huber threshold.
    """
    scale = _error_scale(F.greatest(*(F.abs(f"level_{span}") for span in WINDOW_WEEKS)))
    return fit_huber_regression(
        examples,
        F.col("actual"),
        PRIOR_WEIGHTS,
        F.col("freshness") / (scale * scale),
        _HUBER_DELTA * scale,
    )


def _predict(weights: Mapping[str, float]) -> Column:
    return F.greatest(
        weighted_sum({name: weights[name] for name in PRIOR_WEIGHTS}), F.lit(0.0)
    )


def _error_scale(expected: Column) -> Column:
    return F.sqrt(expected + 1)


def _validate(
    examples: DataFrame, weights: Mapping[str, float], coverage: float
) -> tuple[tuple[float, float], dict]:
    """Return the scaled error bounds that achieve ``coverage`` on the examples, and the model and baseline MAE."""
    prediction = _predict(weights)
    actual = F.col("actual")
    # Bins that widen by about 1% each limit the histogram to a few thousand rows, independent of partitioning.
    error_bin = F.sinh(
        F.round(F.asinh((actual - prediction) / _error_scale(prediction)), 2)
    )
    abs_error_sums = F.sum(F.abs(actual - prediction)), F.sum(
        F.abs(actual - F.col("baseline_units"))
    )
    histogram = sorted(
        examples.groupBy(error_bin).agg(F.count("*"), *abs_error_sums).collect()
    )
    if not histogram:
        return (-INTERVAL_Z_SCORE, INTERVAL_Z_SCORE), {"validation_rows": 0}
    bins, counts, model_errors, baseline_errors = zip(*histogram, strict=True)
    num_rows = sum(counts)

    def quantile(q: float) -> float:
        return next(
            error
            for error, cumulative_count in zip(bins, accumulate(counts), strict=True)
            if cumulative_count >= q * num_rows
        )

    bounds = min(quantile((1 - coverage) / 2), 0.0), max(
        quantile((1 + coverage) / 2), 0.0
    )
    return bounds, {
        "validation_rows": num_rows,
        "mae": sum(model_errors) / num_rows,
        "baseline_mae": sum(baseline_errors) / num_rows,
    }
