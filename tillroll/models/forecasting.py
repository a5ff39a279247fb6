"""Moving-average and exponential smoothing forecasts from each product's weekly sales history.

Windows and arrays hold one entry per week for a product, so they grow with history length, not sales volume.
"""

from datetime import date, timedelta
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.marts.demand import cast_to_mart_types
from tillroll.runtime.scratch import checkpoint
from tillroll.runtime.session import get_shuffle_partitions
from tillroll.runtime.tally import WriteMetrics
from tillroll.warehouse.store import Warehouse

HISTORY_WEEKS = 8
# Z-score for a two-sided 95% interval of the normal distribution.
INTERVAL_Z_SCORE = 1.96
ALPHAS = tuple(tenths / 10 for tenths in range(1, 10))


def fill_missing_weeks(weekly_sales: DataFrame, end_week: date | None) -> DataFrame:
    """Zero-fill weeks without sales, from each product's first sale through ``end_week`` (a Monday)."""
    next_sale_week = F.lead("week_start").over(
        Window.partitionBy("stock_code").orderBy("week_start")
    )
    gap_end = F.coalesce(F.date_sub(next_sale_week, 7), F.lit(end_week))
    day_offset = F.col("days_on")
    measure_columns = [
        name
        for name in weekly_sales.columns
        if name not in ("stock_code", "week_start")
    ]
    # Set the partition count explicitly: rows are exploded after this shuffle, so its size understates the work.
    return (
        weekly_sales.repartition(
            get_shuffle_partitions(weekly_sales.sparkSession), "stock_code"
        )
        .withColumn("gap", F.datediff(gap_end, "week_start"))
        .withColumn("days_on", F.explode(F.sequence(F.lit(0), "gap", F.lit(7))))
        .select(
            "stock_code",
            F.date_add("week_start", day_offset).alias("week_start"),
            *(
                F.when(day_offset == 0, F.col(name)).otherwise(0).alias(name)
                for name in measure_columns
            ),
        )
    )


def round_units(units: Column) -> Column:
    """Clip negative values to zero and round half up, returning null on integer overflow."""
    return F.floor(F.when(units < 0, 0.0).otherwise(units) + 0.5).try_cast("int")


def moving_mean_forecast(
    weekly_sales: DataFrame,
    weeks: int = HISTORY_WEEKS,
    z_score: float = INTERVAL_Z_SCORE,
) -> DataFrame:
    """Forecast every past week and the next one from the mean and standard deviation of the preceding ``weeks``."""
    weekly_sales, last_week = _checkpoint_with_last_week(weekly_sales)
    product_window = Window.partitionBy("stock_code").orderBy("week_start")
    lag_columns = [
        F.lag("units_sold", lag).over(product_window).alias(f"units_{lag}")
        for lag in range(1, weeks + 1)
    ]
    lagged_units = [F.col(f"units_{lag}").cast("double") for lag in range(1, weeks + 1)]
    mean = F.col("mean")
    stddev = F.sqrt(
        reduce(add, ((units - mean) * (units - mean) for units in lagged_units))
        / (weeks - 1)
    )
    is_past = F.col("week_start") <= F.lit(last_week)
    return (
        fill_missing_weeks(weekly_sales, last_week and last_week + timedelta(weeks=1))
        .select("*", *lag_columns)
        .withColumn("mean", reduce(add, lagged_units) / weeks)
        .withColumn("margin", z_score * stddev)
        .select(
            "stock_code",
            "week_start",
            *(
                F.when(is_past, F.col(name)).alias(name)
                for name in weekly_sales.columns[2:]
            ),
            F.col("units_1").alias("previous_units"),
            round_units(mean).alias("forecast_units"),
            round_units(mean - F.col("margin")).alias("forecast_lower"),
            round_units(mean + F.col("margin")).alias("forecast_upper"),
        )
    )


def build_forecast_mart(warehouse: Warehouse, weekly_sales: DataFrame) -> DataFrame:
    """Rebuild and return ``demand_weekly`` with a row for every week and the moving-average forecasts."""
    warehouse.demand_weekly.replace(
        checkpoint(cast_to_mart_types(moving_mean_forecast(weekly_sales)))
    )
    return warehouse.demand_weekly.read()


def backtest(forecasts: DataFrame) -> DataFrame:
    """Evaluate ``moving_mean_forecast`` per product, alongside a naive previous-week baseline."""
    actual = F.col("units_sold")
    error = (F.col("forecast_units") - actual).cast("double")
    in_interval = actual.between(F.col("forecast_lower"), F.col("forecast_upper"))
    return (
        forecasts.filter(
            actual.try_cast("int").isNotNull() & F.col("forecast_units").isNotNull()
        )
        .groupBy("stock_code")
        .agg(
            F.count("*").alias("weeks"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
            F.avg(F.abs(actual - F.col("previous_units"))).alias("naive_mae"),
            (F.count_if(in_interval) / F.count("*")).alias("coverage"),
        )
    )


def smooth(
    weekly_sales: DataFrame, alphas: tuple[float, ...] = ALPHAS, min_weeks: int = 8
) -> DataFrame:
    """Forecast next week's units by exponential smoothing, using each product's best alpha (the smallest on ties)."""
    weekly_sales, last_week = _checkpoint_with_last_week(
        weekly_sales.select("stock_code", "week_start", "units_sold")
    )
    sorted_history = F.sort_array(
        F.collect_list(
            F.struct("week_start", F.col("units_sold").cast("double").alias("units"))
        )
    )
    num_weeks = F.size("series")

    def fit(alpha: Column) -> Column:
        def update_state(state: Column, units: Column) -> Column:
            sse, level = state[0], state[1]
            return F.array(
                sse + (units - level) * (units - level),
                alpha * units + (1 - alpha) * level,
            )

        return F.aggregate(
            F.slice("series", 2, num_weeks),
            F.array(F.lit(0.0), F.col("series")[0]),
            update_state,
            lambda state: F.struct(
                state[0].alias("squares"), state[1].alias("level"), alpha.alias("alpha")
            ),
        )

    min_sse = F.array_min("fits.squares")
    return (
        fill_missing_weeks(weekly_sales, last_week)
        .groupBy("stock_code")
        .agg(sorted_history["units"].alias("series"))
        .filter(num_weeks >= min_weeks)
        .withColumn("fits", F.transform(F.lit(sorted(alphas)), fit))
        .withColumn(
            "best",
            F.filter(
                "fits", lambda candidate: candidate["squares"] <= min_sse * (1 + 1e-9)
            )[0],
        )
        .select(
            "stock_code",
            num_weeks.alias("weeks"),
            "best.alpha",
            F.sqrt(F.try_divide(F.col("best.squares"), num_weeks - 1)).alias("rmse"),
            F.col("best.level").alias("next_units"),
        )
    )


def classify_demand_patterns(
    weekly_sales: DataFrame, adi_threshold: float = 1.32, cv2_threshold: float = 0.49
) -> DataFrame:
    """Classify products by demand frequency and variability, following Syntetos, Boylan and Croston (2005).

    ``interval`` is the average demand interval (ADI): weeks since the first sale divided by weeks with sales.
    ``variation`` is the squared coefficient of variation (CV2) of units in weeks with sales.
    A moving average is only suitable for ``smooth`` demand.
    """
    positive_sales = weekly_sales.filter(F.col("units_sold") > 0).select(
        "stock_code", "week_start", "units_sold"
    )
    product_stats = checkpoint(
        positive_sales.groupBy("stock_code").agg(
            F.min("week_start").alias("first_week"),
            F.max("week_start").alias("last_week"),
            F.count("*").alias("selling_weeks"),
            F.round(F.var_pop("units_sold") / F.avg("units_sold") ** 2, 9).alias(
                "variation"
            ),
        )
    )
    num_weeks = (
        F.datediff(product_stats.agg(F.max("last_week")).scalar(), "first_week") / 7 + 1
    )
    is_sparse = F.col("interval") > adi_threshold
    is_variable = F.col("variation") > cv2_threshold
    pattern = (
        F.when(is_sparse & is_variable, "lumpy")
        .when(is_sparse, "intermittent")
        .when(is_variable, "erratic")
        .otherwise("smooth")
    )
    return product_stats.select(
        "stock_code",
        "selling_weeks",
        (num_weeks / F.col("selling_weeks")).alias("interval"),
        "variation",
    ).withColumn("pattern", pattern)


def _checkpoint_with_last_week(
    weekly_sales: DataFrame,
) -> tuple[DataFrame, date | None]:
    write_metrics = WriteMetrics(last_week=F.max("week_start"))
    return checkpoint(weekly_sales, write_metrics), write_metrics["last_week"]
